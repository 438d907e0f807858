"""Entry points for loading the sales feed and partitioning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.quality import SALE_DIMENSIONS, monthly_inventory
from playledger.plans import sales_load
from playledger.queries.workspace import create_empty_store, create_store_from_tables
from playledger.sources import layout
from playledger.sources.tables import read_table


def quarantine_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into valid and rejected rows, and return the rejected rows with reasons."""
    store = create_store_from_tables(spark, folder, SALE_DIMENSIONS)
    sales_load.quarantine_sales_feed(store, read_table(spark, folder, "sales_feed"))
    return store.read(sales_load.QUARANTINE)


def reload_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the fact table from the feed and return the resulting table."""
    store = create_store_from_tables(spark, folder, (*SALE_DIMENSIONS, "game_sales"))
    sales_load.reload_sales(store, read_table(spark, folder, "sales_feed"))
    return store.read("game_sales")


def merge_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the fact table by month and return the resulting table."""
    store = create_store_from_tables(spark, folder, (*SALE_DIMENSIONS, "game_sales"))
    sales_load.merge_sales_feed(store, read_table(spark, folder, "sales_feed"))
    return store.read("game_sales")


def write_sales_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table partitioned by month and return a summary of each partition."""
    store = create_empty_store(spark)
    layout.write_sales_layout(store, read_table(spark, folder, "game_sales"))
    return monthly_inventory(store.read("game_sales"))
