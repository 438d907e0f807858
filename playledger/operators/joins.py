"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, pmod, xxhash64

from playledger.operators.frames import estimated_bytes, union_all
from playledger.session import get_shuffle_partitions
from playledger.sources.scratch import ScratchSpace
from playledger.star import Star

BROADCAST_LIMIT_SETTING = "spark.playledger.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20
_MAX_BROADCAST_ROWS = 1_000_000
# Avoiding a shuffle of the whole fact table justifies a larger broadcast.
DIMENSION_BROADCAST_FACTOR = 8

# Any key outside the 256 most frequent holds less than 0.4% of the rows.
_MAX_SALTED_KEYS = 256
_SKEW_SAMPLE_FRACTION = 0.01
_ROWS_PER_TILE = 2000

# Maps each name column in the output to its dimension table.
TABLE_BY_ROLE = {
    "platform": "platforms",
    "country": "countries",
    "genre": "genres",
    "publisher": "publishers",
    "developer": "developers",
}


def fits_broadcast(table: DataFrame, allowance: float = 1) -> bool:
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return estimated_bytes(table) <= allowance * int(limit)


def broadcast_if_small(table: DataFrame, allowance: float = 1) -> DataFrame:
    """Mark a table for broadcast if it is within ``allowance`` times the broadcast limit.

    This does not trigger a Spark job. Larger tables are shuffled, and adaptive query execution
    splits any skewed partitions.
    """
    return broadcast(table) if fits_broadcast(table, allowance) else table


def hash_join_hint(table: DataFrame) -> str:
    """Return the hint for joining a large input to a much smaller ``table`` without a sort."""
    return "broadcast" if fits_broadcast(table) else "shuffle_hash"


def broadcast_if_few_rows(table: DataFrame, max_rows: float) -> DataFrame:
    """Mark a narrow aggregate for broadcast if its known maximum row count is low enough.

    The optimizer cannot infer this bound and would shuffle the large side of the join first.
    """
    return broadcast(table) if max_rows <= _MAX_BROADCAST_ROWS else table


def join_dimension(
    sales: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join row-level sales to a dimension without eagerly reading either, as views require."""
    return sales.join(broadcast_if_small(table, DIMENSION_BROADCAST_FACTOR), on, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str = "*",
    keys_like: DataFrame | None = None,
    allowance: float = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with fewer rows per key (inner, left, semi or anti).

    A table within ``allowance`` times the broadcast limit is broadcast. Otherwise both sides are
    shuffled and hot keys are salted: their rows are distributed across all tasks by a hash of
    ``spread_by``, and the matching ``table`` rows are replicated for each salt. The choice of
    salted keys never affects the result. Hot keys are detected by sampling ``rows``, or
    ``keys_like`` if given as a cheaper proxy.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, allowance):
        return rows.join(broadcast(table), join_keys, how)

    key_hash = f"xxhash64({', '.join(join_keys)})"
    sample_df = (rows if keys_like is None else keys_like).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    key_counts = sample_df.groupBy(expr(key_hash)).count().where("count > 1")
    hot_keys = key_counts.orderBy(desc("count")).limit(_MAX_SALTED_KEYS).collect()
    if not hot_keys:
        return rows.join(table, join_keys, how)

    is_hot = f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})"
    num_salts = 2 * get_shuffle_partitions(rows.sparkSession)
    row_salt = expr(
        f"IF({is_hot}, CAST(pmod(xxhash64({spread_by}), {num_salts}) AS int), 0)"
    )
    all_salts = expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    salted_df = rows.withColumn("_salt", row_salt)
    return salted_df.join(
        table.withColumn("_salt", all_salts), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Inner join two DataFrames where either side may have skewed keys.

    For a skewed key, each side is split into buckets of a few thousand rows, and each pair of
    buckets is joined in its own task. Both sides are read twice, so they should be materialized.
    """
    sides = {"_left": left, "_right": right}
    keys_df = union_all(
        df.select(*on, lit(1).alias(side)) for side, df in sides.items()
    )
    bucket_counts = (
        expr(f"ceil(count({side}) / {_ROWS_PER_TILE}) AS {side}s") for side in sides
    )
    hot_keys = (
        keys_df.groupBy(*on).agg(*bucket_counts).where("greatest(_lefts, _rights) > 1")
    )
    hot_keys = broadcast_if_small(scratch.materialize(hot_keys))

    def salt_side(side: str, other_side: str) -> DataFrame:
        df = sides[side].join(hot_keys, on, "left").where(f"NOT {other_side}s <=> 0")
        return df.select(
            *sides[side].columns,
            pmod(xxhash64(*sides[side].columns), coalesce(f"{side}s", lit(1))).alias(
                side
            ),
            expr(
                f"explode(sequence(0, coalesce({other_side}s, 1) - 1)) AS {other_side}"
            ),
        )

    return (
        salt_side("_left", "_right")
        .join(salt_side("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )


def member_names(star: Star, role: str) -> DataFrame:
    """Return a dimension's ids and names as the columns ``<role>_id`` and ``<role>``."""
    return star[TABLE_BY_ROLE[role]].selectExpr(f"{role}_id", f"name AS {role}")


def with_names(
    rows: DataFrame, star: Star, *roles: str, how: str = "inner"
) -> DataFrame:
    """Add the name column for each ``<role>_id``. An inner join drops rows with an unknown id."""
    salt_column = next(
        (column for column in ("sale_id", "game_id") if column in rows.columns), "*"
    )
    for role in roles:
        studio_keys = star.games if role in ("publisher", "developer") else None
        rows = lookup_join(
            rows, member_names(star, role), f"{role}_id", how, salt_column, studio_keys
        )
    return rows
