"""Run this subpackage's Arrow functions inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from playledger.sources.files import FileSystemClient
from playledger.sources.scratch import ScratchSpace, allocate_temp_folder

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = __name__.partition(".")[0]
_ship_lock = Lock()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _ship_package_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    spark = SparkSession.active()
    fs = FileSystemClient(spark, allocate_temp_folder(spark))
    zip_name = f"{_PACKAGE}-{uuid4().hex}.zip"
    fs.write_bytes(zip_name, buffer.getvalue())
    context.addPyFile(fs.location(zip_name))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``SLICE_BYTES``, unless a limit is already configured.

    A default-sized batch is buffered off-heap several times on its way to Python. The setting is
    session-wide, so call this only from entry points, never from operators.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors."""
    with _ship_lock:
        _ship_package_once(spark.sparkContext)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``SLICE_BYTES`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column."""
    prepare_workers(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])

    return arrow_udf(process_texts, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's non-empty Arrow batches through ``func``."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(process_batches, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column.

    ``func`` may return any number of rows.
    """
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)


def iter_shards(
    batches: Iterable[pa.RecordBatch], key: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` into shards of about ``shard_bytes``, keeping groups intact."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * shard_bytes // (4 * batch.nbytes))
        for chunk in (
            batch[start : start + chunk_rows]
            for start in range(0, batch.num_rows, chunk_rows)
        ):
            keys = chunk[key].to_numpy()
            if buffered_bytes >= shard_bytes and keys[-1] != last_key:
                split_index = int(np.searchsorted(keys, last_key, side="right"))
                yield pa.concat_batches([*buffer, chunk[:split_index]])
                buffer = []
                buffered_bytes = 0
                chunk = chunk[split_index:]
            buffer.append(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def map_shards(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bytes: int = 2 * SLICE_BYTES,
) -> DataFrame:
    """Repartition by a numeric ``key`` and apply ``func`` to shards of complete groups.

    Each task processes its shards sequentially. The caller must keep each group small.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, iter_shards(batches, key, shard_bytes)),
        schema,
    )


@contextmanager
def staged_job(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a job that materializes every step and so never rereads a shuffle.

    Within the block, Spark deletes a step's shuffle files as soon as the step ends instead of
    waiting for garbage collection. This limits shuffle disk usage to one step at a time.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
