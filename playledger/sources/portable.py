"""Warehouse snapshots for tools that support only integers, doubles and strings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.functions.dates import format_iso_timestamp
from playledger.schema import TABLES, WAREHOUSE_TABLES, Table
from playledger.session import run_concurrently
from playledger.sources.editions import VersionedOutput
from playledger.star import Star

PORTABLE_TYPES = {
    "bigint": "bigint",
    "int": "bigint",
    "boolean": "bigint",
    "decimal": "double",
    "string": "string",
    "date": "string",
    "timestamp_ntz": "string",
}

FORMATS = ("parquet", "orc", "json", "csv")

# Standard CSV with quotes escaped by doubling. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_portable_ddl(table: Table) -> str:
    return ", ".join(
        f"{field.name} {PORTABLE_TYPES[field.kind]}" for field in table.fields
    )


def to_portable(df: DataFrame, table: Table) -> DataFrame:
    """Cast decimals to double, booleans to 1 or 0, and dates and timestamps to ISO 8601 strings."""
    columns = [
        (
            format_iso_timestamp(field.name)
            if field.kind == "timestamp_ntz"
            else expr(f"CAST({field.name} AS {PORTABLE_TYPES[field.kind]})")
        )
        for field in table.fields
    ]
    return df.select(columns).toDF(*table.columns)


def export_portable_snapshot(
    star: Star, root: str, file_format: str = "parquet"
) -> str:
    """Replace the snapshot under ``root`` and return its directory, with a subdirectory per table.

    The manifest records the schemas, so that an empty table keeps its columns in any format.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    output = VersionedOutput(star.spark, str(root))
    version_dir = output.begin()
    snapshot_dir = output.files.location(version_dir)
    tables = {
        table.name: to_portable(star[table.name], table) for table in WAREHOUSE_TABLES
    }
    options = _CSV_OPTIONS if file_format == "csv" else {}

    def write_table(name: str) -> None:
        tables[name].write.save(f"{snapshot_dir}/{name}", file_format, **options)

    run_concurrently(star.spark, write_table, tables)
    schemas = {table.name: build_portable_ddl(table) for table in WAREHOUSE_TABLES}
    output.seal(version_dir, {"format": file_format, "schemas": schemas})
    return snapshot_dir


def _get_csv_read_options(table: Table) -> dict[str, object]:
    """Return the CSV reader options for ``table``.

    Spark reads any string equal to ``nullValue`` as null, so it must never occur in the data.
    Multiline files are not splittable, but the large tables contain no free text.
    """
    has_string_columns = any(field.kind == "string" for field in table.fields)
    return {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": has_string_columns,
    }


def read_portable_snapshot(spark: SparkSession, root: str) -> Star:
    """Read the current snapshot under ``root``, keeping its portable types."""
    output = VersionedOutput(spark, str(root))
    snapshot_dir = output.current()
    if snapshot_dir is None:
        raise FileNotFoundError(f"no finished snapshot under {root}")
    file_format = output.manifest()["format"]

    def read_table(name: str) -> DataFrame:
        table = TABLES[name]
        options = _get_csv_read_options(table) if file_format == "csv" else {}
        return spark.read.load(
            f"{snapshot_dir}/{name}", file_format, build_portable_ddl(table), **options
        )

    return Star(spark, read_table)
