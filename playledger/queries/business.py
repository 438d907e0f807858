"""The ten business queries, the three views, and the job that publishes them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import business
from playledger.plans import publish
from playledger.queries.workspace import create_empty_store
from playledger.sources.tables import read_star


def platform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals by platform."""
    return business.platform_sales(read_star(spark, folder))


def top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty publishers by revenue."""
    return business.top_publishers(read_star(spark, folder))


def top_genre_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-revenue genre on each platform."""
    return business.top_genre_per_platform(read_star(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue breakdown by country."""
    return business.country_revenue(read_star(spark, folder))


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by quarter."""
    return business.quarterly_revenue(read_star(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return business.monthly_growth(read_star(spark, folder))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return average revenue per unit, overall and by platform."""
    return business.average_ticket(read_star(spark, folder))


def top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten games by revenue."""
    return business.top_games(read_star(spark, folder))


def indie_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the performance of indie and non-indie games."""
    return business.indie_comparison(read_star(spark, folder))


def underrated_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highly rated games with the lowest revenue."""
    return business.underrated_games(read_star(spark, folder))


def vw_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the denormalized view of all sales for BI tools."""
    return publish.create_view(read_star(spark, folder), "vw_executive_summary")


def vw_platform_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the view of quarterly performance by platform."""
    return publish.create_view(read_star(spark, folder), "vw_platform_performance")


def vw_genre_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the view of revenue and units by genre."""
    return publish.create_view(read_star(spark, folder), "vw_genre_revenue")


def publish_business_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all thirteen results, and return each one's row count and revenue."""
    return publish.publish_business_results(
        read_star(spark, folder), create_empty_store(spark)
    )
