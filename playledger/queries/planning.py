"""Demand planning for 2023 to 2025 under the default rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import demand, markets
from playledger.sources.tables import read_star, read_table

# The narrowest types that represent the results of the default rules without losing precision.
_OUTPUT_TYPES = {
    "base_units": "int",
    "review_factor": "decimal(2,1)",
    "scored_units": "int",
    "age_factor": "decimal(3,2)",
    "season_factor": "decimal(3,2)",
    "expected_units": "decimal(12,3)",
}


def _cast_output_columns(rows: DataFrame, **type_overrides: str) -> DataFrame:
    types = _OUTPUT_TYPES | type_overrides
    return rows.withColumns(
        {c: rows[c].cast(types[c]) for c in rows.columns if c in types}
    )


def seasonal_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seasonality factor and seasonally adjusted units for each planning month."""
    return _cast_output_columns(
        demand.seasonal_month_spine(read_table(spark, folder, "game_sales"))
    )


def score_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each game's monthly demand from its price and reviews."""
    scored_df = demand.score_catalog(read_table(spark, folder, "games"))
    return _cast_output_columns(
        scored_df.select("game_id", "base_units", "review_factor", "scored_units")
    )


def lifecycle_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's age and lifecycle factor for each planning month."""
    lifecycle_df = demand.lifecycle_factors(read_table(spark, folder, "games"))
    return _cast_output_columns(
        lifecycle_df.select("game_id", "month", "age_months", "age_factor")
    )


def demand_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected units by game and month."""
    return _cast_output_columns(
        demand.demand_baseline(read_table(spark, folder, "games"))
    )


def demand_versus_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of actual to expected units by game and year."""
    yearly_df = demand.demand_versus_actual(read_star(spark, folder))
    return _cast_output_columns(yearly_df, expected_units="decimal(18,3)")


def price_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's revenue at list price and the difference from its booked revenue."""
    star = read_star(spark, folder)
    return demand.price_units(star.game_sales, star.games)


def normalize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the market weights into a share for each platform and country."""
    weights_df = read_table(spark, folder, "market_weights")
    return markets.normalize_weights(read_star(spark, folder), weights_df)


def weighted_market_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic weighted sample of platforms and countries per game and month."""
    weights_df = read_table(spark, folder, "market_weights")
    return markets.weighted_market_sample(read_star(spark, folder), weights_df)


def allocate_units(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each game's monthly units by market weight, alongside actual units per market."""
    weights_df = read_table(spark, folder, "market_weights")
    return markets.allocate_units(read_star(spark, folder), weights_df)


def demand_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned units and revenue by month, platform and country."""
    weights_df = read_table(spark, folder, "market_weights")
    return markets.build_demand_plan(read_star(spark, folder), weights_df)
