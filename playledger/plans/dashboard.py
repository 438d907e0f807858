"""Definitions of the report's nineteen visuals, and the job that refreshes their tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from playledger.functions.arithmetic import sum_money
from playledger.operators import reports
from playledger.operators.calendars import Calendar
from playledger.operators.measures import Filters
from playledger.operators.quality import summarize_tables
from playledger.session import run_concurrently
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Replace, TableStore
from playledger.star import Star


@dataclass(frozen=True)
class Dataset:
    """A ``reports`` function and, if it reads sales, the fact table rollup it can run on.

    A refresh materializes ``staged`` datasets first because they are read several times.
    """

    compute: Callable[[Star, Filters | None, Calendar], DataFrame]
    rollup: str | None
    staged: bool = False


SALES_CARDS = Dataset(reports.sales_cards, "markets")
TOTAL_GAMES = Dataset(reports.total_games, None)
TOTAL_PLATFORMS = Dataset(reports.total_platforms, None)
PERIODS = Dataset(reports.period_revenue, "markets", staged=True)
GROWTH = Dataset(reports.monthly_growth, "markets")
PLATFORMS = Dataset(reports.platform_page, "markets", staged=True)
COUNTRIES = Dataset(reports.country_page, "markets")
PUBLISHER_REVENUE = Dataset(reports.publisher_revenue, "games")
PUBLISHER_TITLES = Dataset(reports.publisher_titles, None)
GENRES = Dataset(reports.genre_revenue, "games")
MATRIX = Dataset(reports.genre_platform_cells, "games", staged=True)
INDIE_SHARE = Dataset(reports.indie_share, "games")
TOP_TITLES = Dataset(reports.top_titles, "games")


@dataclass(frozen=True)
class VisualSpec:
    """A visual's page, its dataset, and the transform applied to that dataset."""

    page: str
    dataset: Dataset
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


def _select_columns(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(*columns)


def _bar_chart_transform(label: str, *values: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that selects a label and values, sorted by the first value descending."""
    return lambda df: df.select(label, *values).orderBy(desc(values[0]), label)


def _period_chart_transform(
    chart: str, *labels: str
) -> Callable[[DataFrame], DataFrame]:
    columns = [*labels, "total_revenue"]
    return (
        lambda df: df.where(col("visual") == chart).orderBy("position").select(columns)
    )


VISUALS = {
    "total_revenue": VisualSpec(
        "executive", SALES_CARDS, _select_columns("total_revenue")
    ),
    "total_units": VisualSpec("executive", SALES_CARDS, _select_columns("total_units")),
    "total_games": VisualSpec("executive", TOTAL_GAMES),
    "total_platforms": VisualSpec("executive", TOTAL_PLATFORMS),
    "annual_revenue": VisualSpec(
        "executive", PERIODS, _period_chart_transform("annual", "year")
    ),
    "quarterly_revenue": VisualSpec(
        "executive", PERIODS, _period_chart_transform("quarterly", "year", "quarter")
    ),
    "monthly_growth": VisualSpec("executive", GROWTH),
    "platform_revenue": VisualSpec(
        "executive", PLATFORMS, _bar_chart_transform("platform", "total_revenue")
    ),
    "platform_units": VisualSpec(
        "platforms", PLATFORMS, _bar_chart_transform("platform", "total_units")
    ),
    "platform_share": VisualSpec(
        "platforms",
        PLATFORMS,
        _bar_chart_transform("platform", "total_revenue", "revenue_share"),
    ),
    "platform_avg_sale": VisualSpec(
        "platforms", PLATFORMS, _bar_chart_transform("platform", "avg_sale")
    ),
    "publisher_revenue": VisualSpec(
        "publishers",
        PUBLISHER_REVENUE,
        _bar_chart_transform("publisher", "total_revenue"),
    ),
    "publisher_games": VisualSpec(
        "publishers", PUBLISHER_TITLES, _bar_chart_transform("publisher", "titles")
    ),
    "genre_revenue": VisualSpec(
        "genres", GENRES, _bar_chart_transform("genre", "total_revenue")
    ),
    "genre_platform_matrix": VisualSpec("genres", MATRIX, reports.widen_matrix),
    "country_revenue": VisualSpec(
        "countries", COUNTRIES, _select_columns("country", "total_revenue")
    ),
    "country_units": VisualSpec(
        "countries", COUNTRIES, _bar_chart_transform("country", "total_units")
    ),
    "indie_share": VisualSpec("games", INDIE_SHARE),
    "top_games": VisualSpec("games", TOP_TITLES),
}


def visual(
    star: Star,
    name: str,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute the table for one of ``VISUALS``."""
    return VISUALS[name].shape(VISUALS[name].dataset.compute(star, filters, calendar))


def write_genre_platform_matrix(
    star: Star,
    target: TableStore,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Write the matrix in long and wide formats, and return the stored long-format table."""
    with ScratchSpace(star.spark) as scratch:
        long_df = scratch.materialize(
            reports.genre_platform_cells(star, filters, calendar)
        )
        wide_df = reports.widen_matrix(long_df)
        target.commit(
            {
                "genre_platform_cells": Replace(long_df),
                "genre_platform_matrix": Replace(wide_df),
            }
        )
    return target.read("genre_platform_cells")


def refresh_dashboard(
    star: Star,
    target: TableStore,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Write all visuals' tables in one commit, and return each one's page, row count and revenue.

    The fact table is pre-aggregated by game and by market, and the datasets read those rollups.
    """
    totals, residual_filters = {}, {}
    totals["games"], residual_filters["games"] = reports.rollup_by_game_and_platform(
        star, filters, calendar
    )
    totals["markets"], residual_filters["markets"] = reports.rollup_by_market_and_day(
        star, filters, calendar
    )
    with ScratchSpace(star.spark) as scratch:
        rollups = scratch.materialize_all(totals)

        def compute_dataset(dataset: Dataset) -> DataFrame:
            # The genre chart ignores filters, so it cannot use a filtered rollup.
            if dataset.rollup is None or (dataset is GENRES and filters):
                return dataset.compute(star, filters, calendar)
            rollup_star = star.replace(game_sales=rollups[dataset.rollup])
            df = dataset.compute(
                rollup_star, residual_filters[dataset.rollup], calendar
            )
            return scratch.materialize(df) if dataset.staged else df

        datasets = run_concurrently(
            star.spark, compute_dataset, {v.dataset for v in VISUALS.values()}
        )
        target.commit(
            {name: Replace(v.shape(datasets[v.dataset])) for name, v in VISUALS.items()}
        )
    return _summarize_stored_visuals(target)


def _summarize_stored_visuals(target: TableStore) -> DataFrame:
    revenues = {}
    for name in VISUALS:
        df = target.read(name)
        revenues[name] = df.select([c for c in df.columns if c == "total_revenue"])
    summary = summarize_tables(
        revenues, "visual", sum_money("total_revenue").alias("revenue_total")
    )
    page_entries = ", ".join(
        f"'{name}', '{spec.page}'" for name, spec in VISUALS.items()
    )
    return summary.selectExpr(f"map({page_entries})[visual] AS page", "*")
