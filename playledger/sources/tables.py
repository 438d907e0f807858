"""Read tables from a folder with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.schema import TABLES
from playledger.star import Star


def get_table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    df = spark.read.schema(TABLES[name].ddl).parquet(get_table_location(folder, name))
    return df.select(*columns) if columns else df


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(spark, lambda name: read_table(spark, folder, name))


def get_default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch input size in bytes: 256 MB per core."""
    return spark.sparkContext.defaultParallelism * 256 * 2**20


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source.

    Each micro-batch reads at most ``batch_bytes`` of files, so a large backlog is processed and
    committed incrementally.
    """
    max_bytes = batch_bytes or get_default_batch_bytes(spark)
    reader = spark.readStream.schema(TABLES[name].ddl).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(get_table_location(folder, f"{{{name}}}"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
