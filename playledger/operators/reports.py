"""Datasets for the report's six pages.

All accept ``filters`` as defined in ``measures``, representing the user's selections. Sales with
unknown ids are grouped under a null member, so that totals reconcile with the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from playledger.functions.arithmetic import safe_divide, sum_money
from playledger.operators.business import vw_genre_revenue
from playledger.operators.calendars import Calendar, prune_sales_partitions
from playledger.operators.frames import union_all
from playledger.operators.joins import TABLE_BY_ROLE, lookup_join, with_names
from playledger.operators.measures import (
    GAME_CATEGORY,
    GAME_TABLES,
    Filters,
    SliceSpec,
    mom_comparison_days,
    revenue_mom,
    slice_by_dimensions,
)
from playledger.operators.rollups import sales_totals
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star


def _with_revenue_share(totals: DataFrame) -> DataFrame:
    share = safe_divide("total_revenue", "sum(total_revenue) OVER ()")
    return totals.withColumn("revenue_share", share)


def total_games(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count the distinct titles among the selected games, with or without sales."""
    return (
        SliceSpec(star, (), filters)
        .games()
        .selectExpr("count(DISTINCT title) AS total_games")
    )


def total_platforms(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """The number of selected platforms, with or without sales."""
    platforms = SliceSpec(star, ["platform"], filters).members("platforms")
    return platforms.selectExpr("count(DISTINCT platform) AS total_platforms")


def sales_cards(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return one row with the total revenue and units of the selected sales."""
    return slice_by_dimensions(
        star, ["total_revenue", "total_units"], (), filters, calendar
    )


def executive_cards(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return one row with total revenue, units, catalog titles and platforms."""
    return sales_cards(star, filters, calendar).withColumns(
        {
            "total_games": total_games(star, filters).scalar(),
            "total_platforms": total_platforms(star, filters).scalar(),
        }
    )


def period_revenue(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return revenue by year ('annual', highest first) and quarter ('quarterly', in date order)."""
    quarters = slice_by_dimensions(
        star, ["total_revenue"], ["year", "quarter"], filters, calendar
    )
    position_sql = """row_number() OVER (
        PARTITION BY visual ORDER BY IF(visual = 'annual', total_revenue, 0) DESC, year, quarter
    )"""
    return (
        quarters.selectExpr(
            "year",
            "total_revenue",
            "stack(2, 'annual', NULL, 'quarterly', quarter) AS (visual, quarter)",
        )
        .groupBy("visual", "year", "quarter")
        .agg(sum_money("total_revenue").alias("total_revenue"))
        .withColumn("position", expr(position_sql))
    )


def monthly_growth(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return month-over-month revenue growth, omitting months where it is undefined."""
    return (
        revenue_mom(star, (), filters, calendar)
        .where("revenue_mom IS NOT NULL")
        .withColumns(calendar.attributes("period_start"))
        .select("year", "month_number", "month_name", "revenue_mom")
        .orderBy("year", "month_number")
    )


def platform_page(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return revenue, units, revenue share and mean revenue per sales row for each platform."""
    measures = ["total_revenue", "total_units", "avg_sale"]
    return (
        _with_revenue_share(
            slice_by_dimensions(star, measures, ["platform"], filters, calendar)
        )
        .select("platform", "total_revenue", "total_units", "revenue_share", "avg_sale")
        .orderBy(desc("total_revenue"), "platform")
    )


def publisher_titles(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count the distinct catalog titles per publisher, with or without sales."""
    games = SliceSpec(star, ["publisher"], filters).games()
    return games.groupBy("publisher").agg(expr("count(DISTINCT title) AS titles"))


def publisher_revenue(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the revenue of each publisher that has sales."""
    return slice_by_dimensions(
        star, ["total_revenue"], ["publisher"], filters, calendar
    )


def publisher_page(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the catalog title count and revenue of each publisher that has a game."""
    return (
        union_all(
            [
                publisher_titles(star, filters),
                publisher_revenue(star, filters, calendar),
            ]
        )
        .groupBy("publisher")
        .agg(
            expr("coalesce(max(titles), 0) AS titles"),
            expr("max(total_revenue) AS total_revenue"),
        )
    )


def genre_revenue(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return revenue by genre from the genre view, ignoring all report filters."""
    return vw_genre_revenue(star).selectExpr("genre", "revenue_usd AS total_revenue")


def country_page(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return revenue and units per country, ordered by units descending."""
    measures = ["total_revenue", "total_units"]
    totals = slice_by_dimensions(star, measures, ["country"], filters, calendar)
    return totals.orderBy(desc("total_units"), "country")


def indie_share(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return revenue and revenue share for indie, non-indie and unknown games."""
    totals = slice_by_dimensions(
        star, ["total_revenue"], ["category"], filters, calendar
    )
    return _with_revenue_share(totals).orderBy(desc("total_revenue"), "category")


def top_titles(
    star: Star,
    filters: Filters | None = None,
    calendar: Calendar = Calendar(),
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` titles by revenue, including ties, broken down by publisher."""
    measures = ["total_revenue", "total_units"]
    totals = slice_by_dimensions(
        star, measures, ["title", "publisher"], filters, calendar
    )
    totals = materialize(totals).withColumn("pool", struct("title"))
    title_revenue = totals.groupBy("pool").agg(
        sum_money("total_revenue").alias("revenue")
    )
    threshold = (
        title_revenue.orderBy(desc("revenue")).limit(n).agg(F.min("revenue")).scalar()
    )
    top_n_titles = title_revenue.where(col("revenue") >= threshold)
    return (
        lookup_join(totals, top_n_titles, "pool", "left_semi")
        .drop("pool")
        .orderBy(desc("total_revenue"), "title", "publisher")
    )


def rollup_by_game_and_platform(
    star: Star, filters: Filters | None, calendar: Calendar
) -> tuple[DataFrame, Filters]:
    """Return the selected sales rolled up by game and platform, and the unapplied filters."""
    filters = dict(filters or {})
    applied = {
        table: filters.pop(table)
        for table in ("calendar", "countries")
        if table in filters
    }
    sales = SliceSpec(star, (), applied).dated_sales(calendar)
    return sales_totals(sales, "game_id", "platform_id"), filters


def rollup_by_market_and_day(
    star: Star, filters: Filters | None, calendar: Calendar
) -> tuple[DataFrame, Filters]:
    """Return the selected sales rolled up by market and day, and the unapplied filters."""
    filters = dict(filters or {})
    applied = {table: filters.pop(table) for table in GAME_TABLES if table in filters}
    sales = star.game_sales
    if "calendar" in filters:
        sales = prune_sales_partitions(
            star, mom_comparison_days(star, filters, calendar)
        )
    if applied:
        games = SliceSpec(star, (), applied).games().select("game_id")
        sales = lookup_join(sales, games, "game_id", "left_semi", spread_by="sale_id")
    return sales_totals(sales, "platform_id", "country_id", "sale_date"), filters


def genre_platform_cells(
    star: Star, filters: Filters | None = None, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the genre-by-platform revenue matrix in long format, one row per cell or total.

    Platform totals and the grand total count each sale once, so they are not sums of the cells.
    """
    spec = SliceSpec(star, ["platform"], filters)
    game_totals = sales_totals(spec.dated_sales(calendar), "game_id", "platform_id")
    if spec.needs(*GAME_TABLES):
        game_totals = game_totals.join(spec.games(), "game_id", "left_semi")
    filtered_star = star.replace(
        game_genres=star.game_genres.join(star.games, "game_id", "left_semi")
    )
    totals = sales_totals(
        SliceSpec(filtered_star, (), filters).under_genres(game_totals),
        "genre",
        "platform_id",
    )
    stack_totals_sql = """stack(2,
        IF(genre IS NULL, 'platform_total', 'cell'), platform,
        IF(genre IS NULL, 'grand_total', 'genre_total'), NULL
    ) AS (cell_type, platform)"""
    return (
        spec.join(totals, "platforms", keys_like=star.platforms)
        .selectExpr("genre", "revenue_usd AS total_revenue", stack_totals_sql)
        .groupBy("cell_type", "genre", "platform")
        .agg(sum_money("total_revenue").alias("revenue"))
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to empty or duplicate names, ignoring case as Spark does."""
    seen, unique_names = set(), []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def widen_matrix(cells: DataFrame) -> DataFrame:
    """Pivot ``genre_platform_cells`` to one column per platform plus a 'Total' column.

    Rows are sorted by genre, with the totals row (null genre) last. ``cells`` is read twice.
    """
    totals = cells.where("cell_type = 'platform_total'").orderBy(
        asc_nulls_last("platform")
    )
    platforms = [platform for (platform,) in totals.select("platform").collect()]
    names = ["(unknown)" if name is None else name for name in platforms]
    pivot_keys = ["unknown" if name is None else f"named {name}" for name in platforms]
    key_sql = """CASE
        WHEN cell_type IN ('genre_total', 'grand_total') THEN 'total'
        ELSE coalesce('named ' || platform, 'unknown')
    END"""
    by_genre = (
        cells.withColumn(
            "slot", array_position(lit([*pivot_keys, "total"]), expr(key_sql))
        )
        .groupBy("genre")
        .agg(expr("map_from_entries(collect_list((slot, revenue))) AS revenues"))
    )
    revenue_exprs = (f"revenues[{i}]" for i in range(1, len(pivot_keys) + 2))
    genre_header, total_header, *headers = _disambiguate_column_names(
        ["genre", "Total", *names]
    )
    pivoted = by_genre.orderBy(asc_nulls_last("genre")).selectExpr(
        "genre", *revenue_exprs
    )
    return pivoted.toDF(genre_header, *headers, total_header)


def _stack_selections_sql(**values: str) -> str:
    pairs = ", ".join(f"'{field}', {value}" for field, value in values.items())
    return f"stack({len(values)}, {pairs}) AS (filter_field, filter_value)"


def cross_filter_cards(star: Star, calendar: Calendar = Calendar()) -> DataFrame:
    """Compute the executive cards for each single filter value, in two scans of the fact table.

    Publisher, genre and category filters apply to games and their sales. Platform, country and
    year filters apply to sales only, so they do not affect the game count.
    """
    filter_columns = ["filter_field", "filter_value"]
    static_options = [("category", "Indie"), ("category", "Non-Indie")]
    static_options += [
        ("year", str(year))
        for year in range(calendar.start.year, calendar.end.year + 1)
    ]
    dim_options = [
        star[TABLE_BY_ROLE[role]].selectExpr(
            f"'{role}' AS filter_field", "name AS filter_value"
        )
        for role in ("platform", "country", "publisher", "genre")
    ]
    filter_options = union_all(
        [
            *dim_options,
            create_local_dataframe(
                star.spark, static_options, "filter_field string, filter_value string"
            ),
        ]
    )

    year_sql = f"IF({calendar.covers('sale_date')}, year(sale_date), NULL) AS year"
    markets = sales_totals(star.game_sales, "platform_id", "country_id", year_sql)
    by_market = with_names(markets, star, "platform", "country", how="left").selectExpr(
        "units_sold",
        "revenue_usd",
        _stack_selections_sql(
            platform="platform", country="country", year="CAST(year AS string)"
        ),
    )

    genres = with_names(star.game_genres, star, "genre").groupBy("game_id")
    games = (
        with_names(star.games, star, "publisher", how="left")
        .join(sales_totals(star.game_sales, "game_id"), "game_id", "left")
        .join(genres.agg(expr("collect_set(genre) AS genres")), "game_id", "left")
    )
    game_filters_sql = f"""explode(map(
        'publisher', array(publisher), 'category', array({GAME_CATEGORY}), 'genre', genres
    )) AS (filter_field, filter_value)"""
    by_game = games.selectExpr(
        "title", "units_sold", "revenue_usd", game_filters_sql
    ).withColumn("filter_value", explode("filter_value"))

    totals = sales_totals(
        union_all([by_game, by_market, filter_options]).where(
            "filter_value IS NOT NULL"
        ),
        *filter_columns,
        also=["count(DISTINCT title) AS titles"],
    )
    unfiltered = {
        "all_games": total_games(star),
        "all_platforms": total_platforms(star),
    }
    return totals.withColumns(
        {name: df.scalar() for name, df in unfiltered.items()}
    ).selectExpr(
        *filter_columns,
        "revenue_usd AS total_revenue",
        "units_sold AS total_units",
        "IF(filter_field IN ('platform', 'country', 'year'), all_games, titles) AS total_games",
        "IF(filter_field = 'platform', 1, all_platforms) AS total_platforms",
    )
