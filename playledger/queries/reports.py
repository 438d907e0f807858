"""The report's pages and single visuals, with nothing selected unless they say so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import measures, reports
from playledger.plans import dashboard
from playledger.queries.workspace import create_empty_store
from playledger.sources.tables import read_star


def report_executive_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the executive page's four KPI cards as a single row."""
    return reports.executive_cards(read_star(spark, folder))


def report_period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the executive page's annual and quarterly revenue, each in its chart's sort order."""
    return reports.period_revenue(read_star(spark, folder))


def report_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month growth for the executive page's line chart."""
    return reports.monthly_growth(read_star(spark, folder))


def report_platform_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for the platforms page."""
    return reports.platform_page(read_star(spark, folder))


def report_publisher_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for the publishers page."""
    return reports.publisher_page(read_star(spark, folder))


def report_country_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for the countries page."""
    return reports.country_page(read_star(spark, folder))


def report_indie_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return pie chart data for indie versus non-indie revenue."""
    return reports.indie_share(read_star(spark, folder))


def report_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten titles by revenue."""
    return reports.top_titles(read_star(spark, folder))


def report_cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the executive KPI cards for every single-value cross-filter selection."""
    return reports.cross_filter_cards(read_star(spark, folder))


def report_genre_platform_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the genre-by-platform matrix in long and wide formats, and return the long format."""
    return dashboard.write_genre_platform_matrix(
        read_star(spark, folder), create_empty_store(spark)
    )


def report_genre_release_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return measures by genre and release year, filtered by sale year, region and load date."""
    filters = {
        "calendar": "year IN (2024, 2025)",
        "countries": "region IN ('Old Midlands', 'Dawn Isles')",
        "games": "date(created_at) <= DATE '2025-06-30'",
    }
    return measures.genre_drilldown(read_star(spark, folder), ["release_year"], filters)


def report_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI card for total revenue."""
    return dashboard.visual(read_star(spark, folder), "total_revenue")


def report_total_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI card for total units sold."""
    return dashboard.visual(read_star(spark, folder), "total_units")


def report_total_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI card for the number of distinct catalog titles."""
    return dashboard.visual(read_star(spark, folder), "total_games")


def report_total_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI card for the number of platforms."""
    return dashboard.visual(read_star(spark, folder), "total_platforms")


def report_annual_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for revenue by year, in descending order of revenue."""
    return dashboard.visual(read_star(spark, folder), "annual_revenue")


def report_quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for revenue by quarter, in chronological order."""
    return dashboard.visual(read_star(spark, folder), "quarterly_revenue")


def report_platform_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for revenue by platform."""
    return dashboard.visual(read_star(spark, folder), "platform_revenue")


def report_platform_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for units sold by platform."""
    return dashboard.visual(read_star(spark, folder), "platform_units")


def report_platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return pie chart data for revenue share by platform."""
    return dashboard.visual(read_star(spark, folder), "platform_share")


def report_platform_avg_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for each platform's average revenue per sales row."""
    return dashboard.visual(read_star(spark, folder), "platform_avg_sale")


def report_publisher_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for revenue by publisher."""
    return dashboard.visual(read_star(spark, folder), "publisher_revenue")


def report_publisher_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for the number of catalog titles by publisher."""
    return dashboard.visual(read_star(spark, folder), "publisher_games")


def report_genre_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for revenue by genre."""
    return dashboard.visual(read_star(spark, folder), "genre_revenue")


def report_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return map data for revenue by country."""
    return dashboard.visual(read_star(spark, folder), "country_revenue")


def report_country_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for units sold by country."""
    return dashboard.visual(read_star(spark, folder), "country_units")


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables for all nineteen visuals and return each table's row count and revenue."""
    return dashboard.refresh_dashboard(
        read_star(spark, folder), create_empty_store(spark)
    )
