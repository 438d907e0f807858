"""The reporting model's date dimensions and measures, with typical groupings and filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import calendars, measures
from playledger.operators.calendars import Calendar
from playledger.plans import publish
from playledger.queries.workspace import create_empty_store
from playledger.sources.tables import read_star, read_table


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day from 2023 through 2025 with its calendar attributes, revenue and units."""
    return calendars.daily_sales(read_table(spark, folder, "game_sales"))


def auto_date_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return date dimensions spanning the games' release and load dates, with games per day."""
    return calendars.games_per_day(read_table(spark, folder, "games"))


def game_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's reporting category, 'Indie' or 'Non-Indie'."""
    return measures.with_game_category(read_table(spark, folder, "games")).select(
        "game_id", "category"
    )


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by platform company and year."""
    star = read_star(spark, folder)
    return measures.slice_by_dimensions(star, ["total_revenue"], ["company", "year"])


def total_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold by buyer region and game category."""
    star = read_star(spark, folder)
    return measures.slice_by_dimensions(star, ["total_units"], ["region", "category"])


def avg_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded revenue per unit by developer."""
    return measures.slice_by_dimensions(
        read_star(spark, folder), ["avg_ticket"], ["developer"]
    )


def distinct_games_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct count of games sold by country and month."""
    star = read_star(spark, folder)
    return measures.slice_by_dimensions(
        star, ["distinct_games_sold"], ["country", "month"]
    )


def measure_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of the base measures over platform, country and year."""
    return measures.measure_subtotals(
        read_star(spark, folder), ["platform", "country", "year"]
    )


def revenue_prev_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue for each month, quarter and year with the same period shifted back a month."""
    return measures.revenue_prev_month(read_star(spark, folder))


def revenue_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month revenue change by publisher and platform in 2025."""
    # Start the calendar at the earliest required month to avoid scanning older sales.
    calendar = Calendar(date(2024, 12, 1), date(2025, 12, 31))
    changes = measures.revenue_mom(
        read_star(spark, folder),
        ["publisher", "platform"],
        {"calendar": "year = 2025"},
        calendar,
    )
    return changes.drop("grain").withColumnRenamed("period_start", "month")


def slice_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return base measures since 2024 by studio, region and year, for pre-2015 platforms."""
    return measures.slice_by_dimensions(
        read_star(spark, folder),
        by=["publisher", "developer", "region", "year"],
        filters={
            "platforms": "launch_year < 2015",
            "calendar": "calendar_date >= '2024-01-01'",
        },
    )


def slice_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base measures by platform for three genres, individually and combined."""
    return measures.slice_by_genre(
        read_star(spark, folder), ["Brawler", "Arena Shooter", "Indie"]
    )


def slice_by_game_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base measures by year, quarter, month and day of game release and load dates."""
    return measures.slice_by_game_date(read_star(spark, folder))


def refresh_report_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve reporting model tables, and return a summary of each."""
    return publish.refresh_report_model(
        read_star(spark, folder), create_empty_store(spark)
    )
