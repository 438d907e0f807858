"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Row

from playledger.session import get_shuffle_partitions

# Sorting this many rows of a warehouse table takes 100 to 200 MB of task memory.
ROWS_PER_SORT = 1_000_000

# Below this much input per core, a scan may have too few row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 64 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _scanned_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def range_partition(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition by range, adding partitions if the session default makes them too large to sort.

    The rows are counted first, unless their sources are too small for it to matter.
    """
    default_partitions = get_shuffle_partitions(rows.sparkSession)
    if _scanned_bytes(rows) > default_partitions * ROWS_PER_SORT:
        if (
            required_partitions := ceil(rows.count() / ROWS_PER_SORT)
        ) > default_partitions:
            return rows.repartitionByRange(required_partitions, *sort_columns)
    return rows.repartitionByRange(*sort_columns)


def repartition_if_small(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough parallelism.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) > cores * _SMALL_BYTES_PER_CORE:
        return rows
    return rows.repartition(cores, *unique_key)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


class WriteMetrics:
    """Aggregate metrics observed during a write, to avoid reading the output back."""

    def __init__(self, *aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows``. The result must be written exactly once."""
        self._of_no_rows = rows.limit(0).select(*self._aggregates)
        return rows.observe(self._observation, *self._aggregates)

    def result(self) -> Row:
        # Spark drops the observation when it optimizes away an empty plan.
        if not self._observation._jo.getRow().length():
            return self._of_no_rows.first()
        return Row(**self._observation.get)
