"""Drill through from an aggregate to row-level sales using a published warehouse's SQL names."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.operators.joins import join_dimension
from playledger.schema import GAME_SALES, TABLES

# Parquet page skipping requires literal ids. Above this many, fall back to a join.
LISTED_IDS = 1000


@dataclass(frozen=True)
class Lookup:
    """An inclusive date range and exact names to filter sales by. None matches any value."""

    start: date | None = None
    end: date | None = None
    title: str | None = None
    platform: str | None = None
    country: str | None = None


def _filter_by_members(sales: DataFrame, members: DataFrame) -> DataFrame:
    (id_column,) = members.columns
    ids = [member_id for (member_id,) in members.take(LISTED_IDS + 1)]
    if len(ids) > LISTED_IDS:
        return join_dimension(sales, members, id_column, "left_semi")
    return sales.where(col(id_column).isin(ids))


def lookup_sales(spark: SparkSession, database: str, lookup: Lookup) -> DataFrame:
    """Return the stored sales matching ``lookup``, unchanged. An unknown name returns no rows.

    The date range prunes month partitions. The name filters determine which sorted copy of the
    sales table is read.
    """
    by_market = lookup.title is None and (lookup.platform, lookup.country) != (
        None,
        None,
    )
    sales = spark.table(
        f"{database}.{'sales_by_market' if by_market else 'sales_by_game'}"
    )
    sale_month = col("sale_month")
    sale_date = col("sale_date")
    if lookup.start:
        sales = sales.where(
            (sale_month >= lookup.start.replace(day=1)) & (sale_date >= lookup.start)
        )
    if lookup.end:
        sales = sales.where((sale_month <= lookup.end) & (sale_date <= lookup.end))
    for table, column, name in (
        ("games", "title", lookup.title),
        ("platforms", "name", lookup.platform),
        ("countries", "name", lookup.country),
    ):
        if name is not None:
            members = spark.table(f"{database}.{table}").where(col(column) == name)
            sales = _filter_by_members(sales, members.select(TABLES[table].id_column))
    return sales.select(GAME_SALES.columns)
