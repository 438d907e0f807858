"""The reporting model: named measures that can be grouped by any attributes and filtered.

``filters`` maps a table name, or ``"calendar"``, to a predicate on that table's columns, given as a
SQL string or a ``Column``. Filters propagate one way, from dimension to sales. Sales with unmatched
foreign keys are kept under a null member, unless that dimension is filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, year

from playledger.functions.arithmetic import safe_divide, sum_money
from playledger.operators.calendars import (
    GAME_DATE_COLUMNS,
    Calendar,
    build_date_dimension,
    prune_sales_partitions,
    unpivot_dates_sql,
)
from playledger.operators.joins import broadcast_if_few_rows, lookup_join
from playledger.operators.rollups import (
    DISTINCT_GAMES,
    MERGED_GAME_BITS,
    SALE_MONTH,
    amount_aggregates,
    game_set_totals,
    sales_totals,
    totals_with_games,
)
from playledger.schema import TABLES
from playledger.star import Star

Filters = Mapping[str, str | Column]

GAME_CATEGORY = "IF(is_indie, 'Indie', 'Non-Indie')"

# SQL expression for each measure, evaluated on a group's totals.
MEASURES = {
    "total_revenue": "revenue_usd",
    "total_units": "units_sold",
    "avg_ticket": "try_divide(CAST(revenue_usd AS double), units_sold)",
    "avg_sale": "try_divide(CAST(revenue_usd AS double), sale_rows)",
    "distinct_games_sold": "coalesce(distinct_games, 0)",
}
BASE_MEASURES = ("total_revenue", "total_units", "avg_ticket", "distinct_games_sold")

# Attributes available for grouping, as {table: {attribute name: source column}}.
ATTRIBUTES = {
    "platforms": {
        "platform": "name",
        "company": "company",
        "launch_year": "launch_year",
        "revenue_cut_pct": "revenue_cut_pct",
    },
    "countries": {"country": "name", "iso_code": "iso_code", "region": "region"},
    "publishers": {
        "publisher": "name",
        "publisher_country": "country",
        "founded_year": "founded_year",
    },
    "developers": {"developer": "name", "developer_country": "country"},
    "genres": {"genre": "name"},
    "games": {
        "title": "title",
        "store_appid": "store_appid",
        "release_date": "release_date",
        "release_year": "release_year",
        "base_price_usd": "base_price_usd",
        "positive_review_pct": "positive_review_pct",
        "is_indie": "is_indie",
        "category": "category",
    },
    "calendar": {
        "calendar_date": "calendar_date",
        "year": "year",
        "quarter": "quarter",
        "month": "month",
        "month_number": "month_number",
        "month_name": "month_name",
    },
}
MARKET_TABLES = ("platforms", "countries")
GAME_TABLES = ("games", "publishers", "developers", "genres")


class SliceSpec:
    """Grouping attributes and filters, with the joins needed to apply them."""

    def __init__(
        self, star: Star, by: Sequence[str] = (), filters: Filters | None = None
    ):
        self.star = star
        self.by = list(by)
        self.filters = dict(filters or {})
        unknown = set(self.by).difference(*ATTRIBUTES.values()) | (
            self.filters.keys() - ATTRIBUTES
        )
        if unknown:
            raise ValueError(
                f"unknown attributes or filtered tables: {sorted(unknown)}"
            )

    def attributes(self, table: str) -> list[str]:
        return [name for name in self.by if name in ATTRIBUTES[table]]

    def needs(self, *tables: str) -> bool:
        return any(table in self.filters or self.attributes(table) for table in tables)

    def members(self, table: str) -> DataFrame:
        """Apply the table's filter and select its id and the requested attributes."""
        columns = (
            f"{ATTRIBUTES[table][name]} AS {name}" for name in self.attributes(table)
        )
        filtered_df = self.star[table].where(self.filters.get(table, "true"))
        return filtered_df.selectExpr(TABLES[table].id_column, *columns)

    def join(self, df: DataFrame, table: str, keys_like: DataFrame) -> DataFrame:
        how = "inner" if table in self.filters else "left"
        return lookup_join(
            df, self.members(table), TABLES[table].id_column, how, keys_like=keys_like
        )

    def games(self) -> DataFrame:
        """Return the games that match the filters, with their attributes.

        Filtering by genre does not duplicate games. Grouping by genre returns one row per game
        and genre, and drops games without a genre.
        """
        games = with_game_category(self.star.games).withColumn(
            "release_year", year("release_date")
        )
        games = games.where(self.filters.get("games", "true"))
        for table in filter(self.needs, ("publishers", "developers")):
            games = self.join(games, table, keys_like=self.star.games)
        if not self.needs("genres"):
            return games
        game_genres = lookup_join(
            self.star.game_genres, self.members("genres"), "genre_id"
        )
        if "genre" not in self.by:
            return games.join(game_genres, "game_id", "left_semi")
        return games.join(game_genres.distinct(), "game_id")

    def dated_sales(self, calendar: Calendar) -> DataFrame:
        """Return the sales that match the calendar, platform and country filters."""
        sales = self.star.game_sales
        if "calendar" in self.filters:
            days = build_date_dimension(self.star.spark, calendar).where(
                self.filters["calendar"]
            )
            in_range_sales = prune_sales_partitions(self.star, days).where(
                calendar.covers("sale_date")
            )
            enriched_sales = in_range_sales.withColumns(
                calendar.attributes("sale_date")
            )
            sales = enriched_sales.where(self.filters["calendar"])
        elif self.needs("calendar"):
            date_expr = f"IF({calendar.covers('sale_date')}, sale_date, NULL)"
            sales = sales.withColumns(calendar.attributes(date_expr))
        for table in MARKET_TABLES:
            if table in self.filters:
                sales = lookup_join(
                    sales, self.members(table), TABLES[table].id_column, "left_semi"
                )
        return sales

    def under_genres(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per selected genre of its game, plus one with null ``genre``."""
        genres = SliceSpec(self.star, ["genre"], self.filters).members("genres")
        game_genres = lookup_join(self.star.game_genres, genres, "genre_id")
        genres_by_game = game_genres.groupBy("game_id").agg(
            expr("collect_set(genre) AS genre")
        )
        exploded_genre = expr(
            "explode(array_prepend(coalesce(genre, array()), string(NULL)))"
        )
        return df.join(genres_by_game, "game_id", "left").withColumn(
            "genre", exploded_genre
        )


def with_game_category(games: DataFrame) -> DataFrame:
    """Add ``category``. A game whose indie flag is null counts as 'Non-Indie'."""
    return games.withColumn("category", expr(GAME_CATEGORY))


def _select_measures(
    totals: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    if unknown := set(measures) - MEASURES.keys():
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    return totals.selectExpr(*by, *(f"{MEASURES[name]} AS {name}" for name in measures))


def _cells(
    spec: SliceSpec, calendar: Calendar, keep_games: bool, *fact_keys: str
) -> DataFrame:
    """Pre-aggregate the filtered sales by dimension key, then join the requested attributes."""
    market_tables = [table for table in MARKET_TABLES if spec.attributes(table)]
    group_keys = [
        *(TABLES[table].id_column for table in market_tables),
        *spec.attributes("calendar"),
    ]
    group_keys += fact_keys
    sales = spec.dated_sales(calendar)
    if spec.needs(*GAME_TABLES):
        agg_df = sales_totals(sales, "game_id", *group_keys)
        restricts_games = "genre" in spec.by or spec.filters.keys() & GAME_TABLES
        agg_df = agg_df.join(
            spec.games(), "game_id", "inner" if restricts_games else "left"
        )
    else:
        agg_df = (game_set_totals if keep_games else sales_totals)(sales, *group_keys)
    for table in market_tables:
        agg_df = spec.join(agg_df, table, keys_like=spec.star.game_sales)
    return agg_df


def slice_by_dimensions(
    star: Star,
    measures: Sequence[str] = BASE_MEASURES,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute ``measures`` for each combination of the ``by`` attributes that has sales.

    Only tables referenced by the attributes and filters are read. Calendar attributes are null
    for sales outside the calendar.
    """
    count_games = "distinct_games_sold" in measures
    agg_df = _cells(SliceSpec(star, by, filters), calendar, count_games)
    return _select_measures(
        (totals_with_games if count_games else sales_totals)(agg_df, *by), by, measures
    )


def _compute_subtotals(
    agg_df: DataFrame, by: Sequence[str], overlapping: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by every subset of ``by``. The input must include totals across ``overlapping``."""
    if "game_bits" not in agg_df.columns:
        agg_df = game_set_totals(agg_df, *overlapping, *by)
    grouping_sets = [[*overlapping, "game_block"]]
    for name in by:
        grouping_sets += [[*subset, name] for subset in grouping_sets]
    label_parts = [f"IF({name} IS NULL, NULL, '{name}')" for name in overlapping]
    label_parts += [f"IF(grouping({name}) = 0, '{name}', NULL)" for name in by]
    label = f"coalesce(nullif(concat_ws(',', {', '.join(label_parts)}), ''), 'total') AS grouped_by"
    block_totals = agg_df.groupingSets(
        grouping_sets, *overlapping, *by, "game_block"
    ).agg(expr(label), *amount_aggregates(agg_df), expr(MERGED_GAME_BITS))
    group_keys = ["grouped_by", *overlapping, *by]
    return _select_measures(
        sales_totals(block_totals, *group_keys, also=[DISTINCT_GAMES]),
        group_keys,
        BASE_MEASURES,
    )


def measure_subtotals(
    star: Star,
    by: Sequence[str],
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute the base measures for every subset of ``by``, labeled in ``grouped_by``."""
    if "genre" in by:
        raise ValueError(
            "genres overlap, so their totals cannot be rolled up; use genre_drilldown"
        )
    return _compute_subtotals(
        _cells(SliceSpec(star, by, filters), calendar, keep_games=True), by
    )


def genre_drilldown(
    star: Star,
    by: Sequence[str] = ("release_year",),
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute ``measure_subtotals`` for ``by``, both per genre and across all genres.

    A sale counts once for each selected genre of its game. Grouping sets without genre count each
    sale exactly once, and are the only ones that include games without a genre.
    """
    spec = SliceSpec(star, by, filters)
    agg_df = spec.under_genres(_cells(spec, calendar, keep_games=True))
    return _compute_subtotals(agg_df, by, overlapping=["genre"])


def slice_by_genre(
    star: Star,
    genres: Sequence[str],
    by: Sequence[str] = ("platform",),
    measures: Sequence[str] = BASE_MEASURES,
    calendar: Calendar = Calendar(),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute measures for each selected genre, plus their combined total under a null genre.

    A sale counts toward every selected genre of its game, but only once toward the total.
    """
    filtered_star = star.replace(
        genres=star.genres.where(col("name").isin(list(genres)))
    )
    spec = SliceSpec(filtered_star, by, {"genres": "true", **(filters or {})})
    agg_df = spec.under_genres(_cells(spec, calendar, keep_games=True))
    return _select_measures(
        totals_with_games(agg_df, *by, "genre"), [*by, "genre"], measures
    )


def slice_by_game_date(
    star: Star,
    columns: tuple[str, ...] = GAME_DATE_COLUMNS,
    levels: Sequence[str] = ("year", "quarter", "month", "day"),
    measures: Sequence[str] = BASE_MEASURES,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute measures by the period in which the sold game was released or loaded.

    Each game falls in one period per level, so even distinct game counts are additive across days.
    """
    game_totals = _cells(
        SliceSpec(star, ["release_date"], filters), calendar, keep_games=True
    )
    daily_totals = sales_totals(
        game_totals.selectExpr("*", unpivot_dates_sql(columns)),
        "date_column",
        "calendar_date",
        also=["count(*) AS games"],
    )
    group_keys = ["date_column", "level", "period_start"]
    periods = daily_totals.selectExpr(
        "*", stack_periods_sql("calendar_date", levels, "level")
    )
    totals = sales_totals(periods, *group_keys, also=["sum(games) AS distinct_games"])
    return _select_measures(totals, group_keys, measures)


def stack_periods_sql(
    date_expr: str, grains: Sequence[str], label: str = "grain"
) -> str:
    """Build SQL that expands each row into one (``label``, ``period_start``) row per grain."""
    unknown = set(grains) - {"year", "quarter", "month", "day"}
    if unknown:
        raise ValueError(f"unknown grains: {sorted(unknown)}")
    period_starts = (
        date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')"
        for grain in grains
    )
    stack_args = ", ".join(
        f"'{grain}', {start}" for grain, start in zip(grains, period_starts)
    )
    return f"stack({len(grains)}, {stack_args}) AS ({label}, period_start)"


def mom_comparison_days(
    star: Star, filters: Filters | None, calendar: Calendar
) -> DataFrame:
    """Flag each ``sale_date`` in the filter (``is_selected``) or a month prior (``is_compared``).

    The last day of a month also maps to any remaining days of a longer previous month.
    """
    selected_days = build_date_dimension(star.spark, calendar).where(
        (filters or {}).get("calendar", "true")
    )
    prev_month_date = "add_months(calendar_date, -1)"
    is_month_end = "calendar_date = last_day(calendar_date)"
    extra_days = f"IF({is_month_end}, datediff(last_day({prev_month_date}), {prev_month_date}), 0)"
    stack_expr = f"stack(2, calendar_date, true, date_add({prev_month_date}, step), false) AS (sale_date, own)"
    return (
        selected_days.selectExpr(
            "calendar_date", f"explode(sequence(0, {extra_days})) AS step"
        )
        .selectExpr(stack_expr)
        .where(calendar.covers("sale_date"))
        .groupBy("sale_date")
        .agg(
            expr("bool_or(own) AS is_selected"), expr("bool_or(NOT own) AS is_compared")
        )
    )


def revenue_mom(
    star: Star,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
    grains: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute revenue per period, for the same period a month earlier, and the fractional change.

    A row is returned if either period has sales. The comparison shifts the days selected by the
    calendar filter back a month, so filtering to a year still compares January with December.
    """
    if "day" in grains or ATTRIBUTES["calendar"].keys() & set(by):
        raise ValueError("choose periods through grains: 'month', 'quarter' or 'year'")
    days = mom_comparison_days(star, filters, calendar)
    sales = prune_sales_partitions(star, days).where(calendar.covers("sale_date"))
    sales = sales.join(
        broadcast_if_few_rows(days, 31 * calendar.month_count), "sale_date"
    )
    non_calendar_filters = {
        table: predicate
        for table, predicate in (filters or {}).items()
        if table != "calendar"
    }
    spec = SliceSpec(star.replace(game_sales=sales), by, non_calendar_filters)
    # Emit each month's revenue for both that month and the next to avoid a self-join.
    shifted_df = (
        _cells(spec, calendar, False, SALE_MONTH, "is_selected", "is_compared")
        .selectExpr(
            *by,
            "stack(2, is_selected, month, revenue_usd, NULL,"
            " is_compared, add_months(month, 1), NULL, revenue_usd)"
            " AS (counts, month, own, previous)",
        )
        .where("counts")
    )
    mom_change = safe_divide(
        "coalesce(total_revenue, 0) - revenue_prev_month", "revenue_prev_month"
    )
    return (
        shifted_df.selectExpr("*", stack_periods_sql("month", grains))
        .groupBy(*by, "grain", "period_start")
        .agg(
            sum_money("own").alias("total_revenue"),
            sum_money("previous").alias("revenue_prev_month"),
        )
        .withColumn("revenue_mom", mom_change)
    )


def revenue_prev_month(
    star: Star,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
    grains: Sequence[str] = ("month", "quarter", "year"),
) -> DataFrame:
    """``revenue_mom`` for every selected period of the calendar, also those without sales."""
    days = build_date_dimension(star.spark, calendar).where(
        (filters or {}).get("calendar", "true")
    )
    periods = days.selectExpr(stack_periods_sql("month", grains)).distinct()
    mom_df = revenue_mom(star, (), filters, calendar, grains)
    return periods.join(mom_df, ["grain", "period_start"], "left")
