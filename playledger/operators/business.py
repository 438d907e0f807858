"""Ten standard business queries and three views.

These use SQL inner join semantics: a sale is excluded when a required dimension row is missing.
The report datasets in ``reports`` keep such sales under a null member instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    expr,
    posexplode,
)

from playledger.functions.arithmetic import divide_and_round
from playledger.operators.genres import aggregate_genre_names, genre_totals
from playledger.operators.joins import (
    DIMENSION_BROADCAST_FACTOR,
    fits_broadcast,
    join_dimension,
    lookup_join,
    member_names,
    with_names,
)
from playledger.operators.measures import GAME_CATEGORY
from playledger.operators.rollups import (
    SALE_MONTH,
    SALE_QUARTER,
    game_set_totals,
    sales_totals,
    totals_with_games,
)
from playledger.star import Star

_TOTAL_ALIASES = {"units_sold": "total_units", "revenue_usd": "total_revenue"}


def _platform_totals(star: Star, by_platform_id: DataFrame) -> DataFrame:
    return sales_totals(with_names(by_platform_id, star, "platform"), "platform")


def _games_with_sales(star: Star) -> DataFrame:
    """Return every catalog game that has sales, with its sales totals."""
    return sales_totals(star.game_sales, "game_id").join(star.games, "game_id")


def platform_sales(star: Star) -> DataFrame:
    """Return units, revenue and revenue per unit by platform, highest revenue first."""
    totals = _platform_totals(star, sales_totals(star.game_sales, "platform_id"))
    avg_price = divide_and_round("total_revenue", "total_units")
    return (
        totals.withColumnsRenamed(_TOTAL_ALIASES)
        .select(
            "platform",
            "total_units",
            "total_revenue",
            avg_price.alias("avg_price_per_unit"),
        )
        .orderBy(desc("total_revenue"), "platform")
    )


def top_publishers(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` publishers by revenue. Only games with sales count as published."""
    games = with_names(_games_with_sales(star), star, "publisher")
    totals = sales_totals(games, "publisher", also=["count(*) AS games_published"])
    avg_revenue = divide_and_round("total_revenue", "games_published").alias(
        "avg_revenue_per_game"
    )
    return (
        totals.withColumnsRenamed(_TOTAL_ALIASES)
        .orderBy(desc("total_revenue"), "publisher")
        .limit(n)
        .select(
            "publisher", "games_published", "total_units", "total_revenue", avg_revenue
        )
    )


def top_genre_per_platform(star: Star) -> DataFrame:
    """Return the highest-revenue genre for each platform, including ties."""
    totals = with_names(genre_totals(star, "platform_id"), star, "platform")
    return (
        sales_totals(totals, "platform", "genre")
        .withColumn("best", expr("max(revenue_usd) OVER (PARTITION BY platform)"))
        .where("revenue_usd = best")
        .selectExpr("platform", "genre", "revenue_usd AS revenue")
        .orderBy(desc("revenue"), "platform", "genre")
    )


def country_revenue(star: Star) -> DataFrame:
    """Return each country's units, revenue and percentage of all known countries' revenue."""
    countries = star.countries.withColumnRenamed("name", "country")
    totals = lookup_join(
        sales_totals(star.game_sales, "country_id"), countries, "country_id"
    )
    revenue_pct = divide_and_round("100 * total_revenue", "grand_total", precision=5)
    return (
        sales_totals(totals, "country", "region")
        .withColumnsRenamed(_TOTAL_ALIASES)
        .withColumn("grand_total", expr("sum(total_revenue) OVER ()"))
        .withColumn("pct_of_total_revenue", revenue_pct)
        .select(
            "country", "region", "total_units", "total_revenue", "pct_of_total_revenue"
        )
        .orderBy(desc("total_revenue"), "country")
    )


def quarterly_revenue(star: Star) -> DataFrame:
    """Return units and revenue for every calendar quarter that has sales, in date order."""
    return (
        sales_totals(star.game_sales, "trunc(sale_date, 'quarter') AS quarter_start")
        .selectExpr(
            "quarter_start",
            "year(quarter_start) AS year",
            "quarter(quarter_start) AS quarter",
            "units_sold AS total_units",
            "revenue_usd AS total_revenue",
        )
        .orderBy("quarter_start")
    )


def monthly_growth(star: Star) -> DataFrame:
    """Return monthly revenue and its percentage change from the previous month with sales."""
    growth = divide_and_round(
        "100 * (revenue - prev_month_revenue)", "prev_month_revenue"
    )
    return (
        sales_totals(star.game_sales, SALE_MONTH)
        .selectExpr(
            "month",
            "revenue_usd AS revenue",
            "lag(revenue_usd) OVER (ORDER BY month) AS prev_month_revenue",
        )
        .withColumn("mom_growth_pct", growth)
        .orderBy("month")
    )


def average_ticket(star: Star) -> DataFrame:
    """Return revenue per unit by platform, plus an 'Overall' row including unknown platforms."""
    totals = with_names(
        sales_totals(star.game_sales, "platform_id"), star, "platform", how="left"
    )
    # Every row counts toward the overall (null) scope, and also toward its platform if known.
    scoped = totals.withColumn(
        "scope", expr("explode(array_distinct(array(NULL, platform)))")
    )
    placeholder_row = star.spark.range(1, numPartitions=1).select()
    return (
        sales_totals(
            scoped.unionByName(placeholder_row, allowMissingColumns=True), "scope"
        )
        .select(
            expr("coalesce(scope, 'Overall') AS scope"),
            divide_and_round("revenue_usd", "units_sold").alias("avg_ticket"),
        )
        .orderBy(desc_nulls_first("avg_ticket"), "scope")
    )


def top_games(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` games by revenue, grouping entries with identical output attributes."""
    group_columns = [
        "title",
        "publisher",
        "genres",
        "base_price_usd",
        "positive_review_pct",
    ]
    games = _games_with_sales(star).join(aggregate_genre_names(star), "game_id", "left")
    return (
        sales_totals(with_names(games, star, "publisher"), *group_columns)
        .withColumnsRenamed(_TOTAL_ALIASES)
        .select(*group_columns, "total_units", "total_revenue")
        .orderBy(desc("total_revenue"), *map(asc_nulls_last, group_columns))
        .limit(n)
    )


def indie_comparison(star: Star) -> DataFrame:
    """Compare indie and non-indie games; games with a null flag form a second 'Non-Indie' row.

    The average review score is weighted by each game's number of sales rows.
    """
    totals = sales_totals(
        _games_with_sales(star),
        "is_indie",
        also=[
            "count(*) AS games_count",
            "sum(positive_review_pct * sale_rows) AS score_sum",
            "sum(sale_rows) FILTER (WHERE positive_review_pct IS NOT NULL) AS scored_rows",
        ],
    )
    return (
        totals.withColumnsRenamed(_TOTAL_ALIASES)
        .select(
            expr(f"{GAME_CATEGORY} AS category"),
            "games_count",
            "total_units",
            "total_revenue",
            divide_and_round("score_sum", "scored_rows", 5, places=1).alias(
                "avg_review_score"
            ),
            divide_and_round("total_revenue", "games_count").alias(
                "avg_revenue_per_game"
            ),
        )
        .orderBy(desc("total_revenue"), "category")
    )


def underrated_games(star: Star, min_review: float = 90, n: int = 10) -> DataFrame:
    """Return the ``n`` lowest-revenue well-reviewed games with their revenue percentile.

    The percentile is relative to all reviewed games and rises with revenue, so the bottom ``n`` are
    selected first. A second pass counts the games below each, to avoid ranking the whole catalog.
    """
    reviewed = _games_with_sales(star).where("positive_review_pct IS NOT NULL")
    bottom_n = (
        reviewed.where(col("positive_review_pct") >= min_review)
        .select("revenue_usd", "game_id", "title", "positive_review_pct")
        .orderBy("revenue_usd", "game_id")
        .limit(n)
    )
    shortlist = bottom_n.selectExpr("sort_array(collect_list(struct(*)))").scalar()
    count_exprs = (
        f"count_if(revenue_usd < get(shortlist, {i}).revenue_usd)" for i in range(n)
    )
    counts = reviewed.withColumn("shortlist", shortlist).selectExpr(
        f"array({', '.join(count_exprs)}) AS below",
        "greatest(count(*) - 1, 1) AS others",
    )
    percentile = divide_and_round("below[place]", "others", precision=3)
    return counts.select("*", posexplode(shortlist).alias("place", "game")).select(
        "game.title",
        "game.positive_review_pct",
        expr("game.revenue_usd AS total_revenue"),
        percentile.alias("revenue_percentile"),
    )


def vw_executive_summary(star: Star) -> DataFrame:
    """Return every sale with its month and its platform, country, game and publisher names."""
    games = star.games.select(
        "game_id", "title", "publisher_id", "is_indie", "positive_review_pct"
    )

    def join_name(df: DataFrame, role: str) -> DataFrame:
        return join_dimension(df, member_names(star, role), f"{role}_id")

    if fits_broadcast(games, DIMENSION_BROADCAST_FACTOR):
        sales = join_name(
            join_dimension(star.game_sales, games, "game_id"), "publisher"
        )
    else:
        # Join publisher names to games first so the fact table is shuffled only once.
        sales = star.game_sales.join(join_name(games, "publisher"), "game_id")
    return join_name(join_name(sales, "platform"), "country").selectExpr(
        SALE_MONTH,
        "platform",
        "country",
        "title AS game_title",
        "publisher",
        "is_indie",
        "positive_review_pct",
        "units_sold",
        "revenue_usd",
    )


def vw_platform_performance(star: Star) -> DataFrame:
    """Return units, revenue and distinct games sold by platform and quarter."""
    by_id = game_set_totals(star.game_sales, "platform_id", SALE_QUARTER)
    return totals_with_games(
        with_names(by_id, star, "platform"), "platform", "quarter"
    ).selectExpr(
        "platform",
        "quarter",
        "units_sold",
        "revenue_usd AS revenue",
        "distinct_games AS distinct_games_sold",
    )


def vw_genre_revenue(star: Star) -> DataFrame:
    """Return revenue and units by genre.

    Games can have several genres, so the rows can sum to more than the fact table's total.
    """
    return genre_totals(star).select("genre", "revenue_usd", "units_sold")
