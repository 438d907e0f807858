"""Pre-aggregate the fact table before joins.

Partial aggregation reduces a best-selling game to one row per task before the shuffle, so its skew
does not affect later stages. A rollup keeps the fact table's measure names and adds ``sale_rows``;
it can be re-aggregated, and can replace the fact table wherever it has the required keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playledger.functions.arithmetic import (
    NARROW_MONEY_PRECISION,
    sum_money,
    sum_narrow_money,
)

SALE_MONTH = "trunc(sale_date, 'month') AS month"
SALE_QUARTER = "trunc(sale_date, 'quarter') AS quarter"

# Aggregates over the game bitmaps from ``game_set_totals``.
MERGED_GAME_BITS = "bit_or(game_bits) AS game_bits"
DISTINCT_GAMES = "sum(bit_count(game_bits)) AS distinct_games"


def amount_aggregates(sales: DataFrame) -> list[Column]:
    """Build ``units_sold``, ``revenue_usd`` and ``sale_rows`` aggregates for a fact or rollup."""
    schema = sales.schema
    is_narrow = schema["revenue_usd"].dataType.precision <= NARROW_MONEY_PRECISION
    row_count_sql = "sum(sale_rows)" if "sale_rows" in schema.names else "count(*)"
    return [
        expr("sum(units_sold) AS units_sold"),
        (sum_narrow_money if is_narrow else sum_money)("revenue_usd").alias(
            "revenue_usd"
        ),
        expr(f"{row_count_sql} AS sale_rows"),
    ]


def sales_totals(sales: DataFrame, *keys: str, also: Sequence[str] = ()) -> DataFrame:
    """Total units, revenue and rows by ``keys``. Keys and extra aggregates are SQL expressions."""
    return sales.groupBy(*map(expr, keys)).agg(
        *amount_aggregates(sales), *map(expr, also)
    )


def id_block_sql(column: str) -> str:
    """Return SQL that maps an id to its block of 64 consecutive ids."""
    return f"shiftright({column}, 6)"


def id_bitmap_sql(column: str) -> str:
    """Return SQL that aggregates the ids of one block into a 64-bit bitmap."""
    return f"bit_or(shiftleft(1L, CAST({column} & 63 AS int)))"


def game_set_totals(
    sales: DataFrame, *keys: str, also: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sales_totals`` with bitmaps of exactly which games sold.

    A group has one row per block of 64 game ids, with a bit for each game. Unlike distinct counts,
    bitmaps can be re-aggregated, and they need up to 64 times fewer rows than grouping by game.
    """
    if "game_bits" in sales.columns:
        return sales_totals(sales, *keys, "game_block", also=[MERGED_GAME_BITS, *also])
    block_sql = f"{id_block_sql('game_id')} AS game_block"
    bitmap_sql = f"{id_bitmap_sql('game_id')} AS game_bits"
    return sales_totals(sales, *keys, block_sql, also=[bitmap_sql, *also])


def totals_with_games(sales: DataFrame, *columns: str) -> DataFrame:
    """Compute ``sales_totals`` by existing columns, with an exact ``distinct_games`` count."""
    return sales_totals(
        game_set_totals(sales, *columns), *columns, also=[DISTINCT_GAMES]
    )
