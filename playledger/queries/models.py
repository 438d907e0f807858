"""Entry points for the fitted models. Predictive models use a holdout period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.models import (
    demand_factors,
    forecast,
    indie,
    market_balance,
    recommendations,
    segments,
)
from playledger.queries.workspace import create_empty_store
from playledger.sources.scratch import materialize
from playledger.sources.store import Replace
from playledger.sources.tables import read_star, read_table


def balance_market_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly units by market, rescaled to match the market weights."""
    weights = read_table(spark, folder, "market_weights")
    return market_balance.balance_market_plan(read_star(spark, folder), weights)


def fit_demand_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the demand factors, and return fitted units for each combination of bands."""
    store = create_empty_store(spark)
    cells = materialize(demand_factors.aggregate_demand_cells(read_star(spark, folder)))
    store.commit({"demand_factors": Replace(demand_factors.fit_factors(cells))})
    return demand_factors.with_fitted_units(cells, store.read("demand_factors"))


def forecast_game_units(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each game's units for Q4 2025 from earlier sales."""
    return forecast.forecast_game_units(
        read_star(spark, folder), first_month=date(2025, 10, 1)
    )


def classify_indie_games(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each game's indie probability, training on labeled games loaded before 2025."""
    return indie.classify_indie_games(
        read_star(spark, folder), test_from=date(2025, 1, 1)
    )


def segment_games(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster games into five audience segments, and score how well each game fits its segment."""
    return segments.segment_games(read_star(spark, folder))


def recommend_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three new markets per game as of the end of 2024, flagging those with later sales."""
    return recommendations.recommend_markets(
        read_star(spark, folder), before=date(2025, 1, 1)
    )
