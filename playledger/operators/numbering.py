"""Globally ordered gapless ids and running totals, without a single-partition sort.

Rows are partitioned into ranges of roughly equal size. Each range is numbered independently, then
offset by the totals of the preceding ranges. The range bounds are fixed values, so task retries are
deterministic, and the result does not depend on the choice of bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playledger.operators.frames import ROWS_PER_SORT, estimated_bytes
from playledger.session import get_shuffle_partitions

_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000
# All quantile summaries are merged in a single task, so large inputs are sampled first.
_SAMPLING_THRESHOLD_BYTES = 64 * 2**20
_SAMPLES_PER_RANGE = 200


def compute_range_bounds(
    df: DataFrame, sort_expr: str, ranges_per_task: int = _RANGES_PER_TASK
) -> list[float]:
    """Compute quantile bounds that split a numeric expression into a few ranges per sort task."""
    values = df.selectExpr(f"CAST({sort_expr} AS double) AS value")
    row_count = (
        values.count() if estimated_bytes(values) > _SAMPLING_THRESHOLD_BYTES else 0
    )
    num_tasks = max(
        get_shuffle_partitions(df.sparkSession), ceil(row_count / ROWS_PER_SORT)
    )
    num_ranges = min(ranges_per_task * num_tasks, _MAX_RANGES)
    if row_count > (sample_size := _SAMPLES_PER_RANGE * num_ranges):
        values = values.sample(sample_size / row_count, seed=0)
    probabilities = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    (bounds,) = values.selectExpr(
        f"percentile_approx(value, array({probabilities}), {4 * num_ranges})"
    ).first()
    return sorted(set(bounds or [0.0]))


def with_range_id(df: DataFrame, sort_expr: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``_range``, the number of ascending bounds in ``cuts`` at or below ``sort_expr``."""
    keyed_df = df.selectExpr("*", f"CAST({sort_expr} AS double) AS _place")
    bucketizer = Bucketizer(
        splits=[-inf, *cuts, inf], inputCol="_place", outputCol="_bucket"
    )
    return bucketizer.transform(keyed_df).selectExpr(
        *df.columns, "CAST(_bucket AS int) AS _range"
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each SQL expression in ``totals``.

    ``order_by`` must be unique within a partition and start with a non-null numeric expression.
    ``df`` is read up to three times, so it should be materialized. Pass ``cuts`` to save one scan
    if ``compute_range_bounds`` has already been run on these rows or a superset of them.
    """
    bucketed_df = with_range_id(
        df, order_by[0], cuts or compute_range_bounds(df, order_by[0])
    )
    group_keys = [*partition_by, "_range"]

    # This window sees one row per range, so it stays small even without PARTITION BY.
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    offset_window = f"{partition_clause} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        bucketed_df.groupBy(group_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .selectExpr(
            *group_keys,
            *(
                f"sum({name}) OVER ({offset_window}) AS _before_{name}"
                for name in totals
            ),
        )
    )
    running_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    local_sums = (
        f"sum({expr}) OVER ({running_window}) AS {name}"
        for name, expr in totals.items()
    )
    global_sums = (f"{name} + coalesce(_before_{name}, 0) AS {name}" for name in totals)
    return (
        bucketed_df.selectExpr("*", *local_sums)
        .join(offsets, group_keys)
        .selectExpr(*df.columns, *global_sums)
    )


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add a bigint row number starting at 1 in each partition. See ``with_running_totals``."""
    return with_running_totals(df, {output_column: "1"}, order_by, partition_by, cuts)


def assign_next_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Assign consecutive ids to ``df``, starting after the maximum id in ``existing_df``."""
    max_id = existing_df.selectExpr(f"coalesce(max({id_column}), 0)").scalar()
    numbered_df = with_row_numbers(df, id_column, order_by, cuts=cuts)
    return numbered_df.withColumn(id_column, col(id_column) + max_id)
