"""Partitioning and sort order of the fact table, used in place of database indexes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from playledger.operators.calendars import Calendar, prune_sales_partitions
from playledger.sources.store import (
    BY_MONTH_AND_MARKET,
    BY_SALE_MONTH,
    Replace,
    TableStore,
)


def write_sales_layout(
    store: TableStore, sales: DataFrame, by_market: bool = False
) -> None:
    """Overwrite the fact table with ``sales``, partitioned by month and sorted within partitions.

    Date range queries benefit from partition pruning, and Parquet page statistics skip most of
    each file in a lookup by game. ``by_market`` adds a second copy sorted for lookups by platform
    or country. The copy doubles the storage used, and every later load keeps it up to date.
    """
    layout = BY_MONTH_AND_MARKET if by_market else BY_SALE_MONTH
    store.commit({"game_sales": Replace(sales, layout)})


def read_sales_between(store: TableStore, start: date, end: date) -> DataFrame:
    """Read the stored sales from ``start`` to ``end`` inclusive."""
    date_range = Calendar(start, end)
    return prune_sales_partitions(store.star(), date_range.months(store.spark)).where(
        date_range.covers("sale_date")
    )
