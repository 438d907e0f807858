"""Integrity checks over the warehouse and its raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import quality
from playledger.queries.workspace import create_empty_store
from playledger.schema import (
    APP_DETAILS,
    APP_REVIEWS,
    SALES_FEED,
    WAREHOUSE_TABLES,
    Table,
)
from playledger.sources.store import Replace
from playledger.sources.tables import read_star, read_table


def _read_warehouse_and_inputs(
    spark: SparkSession, folder: str, *inputs: Table
) -> quality.Tables:
    return {
        table.name: read_table(spark, folder, table.name)
        for table in (*WAREHOUSE_TABLES, *inputs)
    }


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the warehouse and sales feed rows that violate each column constraint."""
    return quality.check_row_constraints(
        _read_warehouse_and_inputs(spark, folder, SALES_FEED)
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write all duplicate key values to the store and return a summary for each unique key."""
    tables = _read_warehouse_and_inputs(
        spark, folder, SALES_FEED, APP_DETAILS, APP_REVIEWS
    )
    store = create_empty_store(spark)
    store.commit({"repeated_keys": Replace(quality.find_duplicate_keys(tables))})
    return quality.check_unique_keys(tables, store.read("repeated_keys"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign key values in the warehouse and the sales feed."""
    return quality.check_foreign_keys(
        _read_warehouse_and_inputs(spark, folder, SALES_FEED)
    )


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find violations of the fact table's grain: one row per game, platform, country and month."""
    return quality.check_fact_grain(read_table(spark, folder, "game_sales"))


def require_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the dimensions a sales load requires, raising if any is empty."""
    star = read_star(spark, folder)
    dimension_names = quality.require_dimensions(star)
    return quality.summarize_tables(
        {name: star[name].select() for name in dimension_names}, "table_name"
    )


def sales_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals for the sales fact table."""
    return quality.sales_load_summary(read_table(spark, folder, "game_sales"))
