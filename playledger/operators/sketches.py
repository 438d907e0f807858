"""Distinct counts, quantiles and heavy hitters from bounded-size sketches of the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playledger.operators.joins import broadcast_if_few_rows, with_names
from playledger.operators.measures import stack_periods_sql
from playledger.operators.rollups import SALE_MONTH
from playledger.star import Star

# 2**15 registers give a standard error of about 0.6%, so a 5% error is over eight standard errors.
_HLL_BITS = 15
# This size keeps the rank error of a quantile near 0.1%.
_KLL_SIZE = 2500
_COUNTERS_PER_PLATFORM = 2**15

_EXPLODE_WITH_TOTAL_SQL = "explode(array({0}, NULL)) AS {0}"


def monthly_game_sketches(star: Star) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the games sold per platform and month."""
    sketches = star.game_sales.groupBy("platform_id", expr(SALE_MONTH)).agg(
        expr("count(*) AS sale_rows"),
        expr(f"hll_sketch_agg(game_id, {_HLL_BITS}) AS games"),
    )
    return with_names(sketches, star, "platform").select(
        "platform", "month", "sale_rows", "games"
    )


def distinct_games_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct games per period and platform. A null platform means all platforms."""
    return (
        sketches.selectExpr("*", stack_periods_sql("month", grains))
        .selectExpr(
            "grain",
            "period_start",
            _EXPLODE_WITH_TOTAL_SQL.format("platform"),
            "sale_rows",
            "games",
        )
        .groupBy("grain", "period_start", "platform")
        .agg(
            expr("sum(sale_rows) AS sale_rows"),
            expr("hll_sketch_estimate(hll_union_agg(games)) AS games_estimate"),
        )
    )


def ticket_quantiles(
    star: Star, quantiles: Sequence[float] = (0.25, 0.50, 0.90, 0.99)
) -> DataFrame:
    """Estimate quantiles of revenue per sale for each market (platform and country).

    One pass builds a KLL sketch of revenue in cents per market. These are also merged into
    platform-level rows, which have a null country.
    """
    cents_sql = "CAST(revenue_usd * 100 AS bigint)"
    market_sketches = star.game_sales.groupBy("platform_id", "country_id").agg(
        expr("count(*) AS sale_rows"),
        expr(f"kll_sketch_agg_bigint({cents_sql}, {_KLL_SIZE}) AS sketch"),
    )
    ranks_sql = ", ".join(f"CAST({quantile} AS decimal(3,2))" for quantile in quantiles)
    estimates_sql = "kll_sketch_get_quantile_bigint(sketch, array({}))".format(
        ", ".join(f"{quantile}D" for quantile in quantiles)
    )
    return (
        with_names(market_sketches, star, "platform", "country")
        .selectExpr(
            "platform", _EXPLODE_WITH_TOTAL_SQL.format("country"), "sale_rows", "sketch"
        )
        .groupBy("platform", "country")
        .agg(
            expr("sum(sale_rows) AS sale_rows"),
            expr(f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"),
        )
        .selectExpr("*", f"posexplode({estimates_sql}) AS (place, cents)")
        .selectExpr(
            "platform",
            "country",
            f"array({ranks_sql})[place] AS quantile",
            "sale_rows",
            "CAST(cents * 0.01 AS decimal(14,2)) AS revenue_usd",
        )
    )


def find_best_sellers(star: Star, min_share: float = 0.001) -> DataFrame:
    """Find games with at least ``min_share`` of a platform's units, without aggregating every game.

    The first pass sums units into a fixed number of buckets by hashing the game id. A heavy hitter
    can only be in a bucket that itself meets the threshold, and a platform has at most
    ``1 / min_share`` of those. The second pass aggregates only the games in those buckets
    (Fang et al., 1998), so the reported units are exact.
    """
    bucket_keys = ["platform_id", "counter"]
    sales = star.game_sales.withColumn(
        "counter", expr(f"pmod(hash(game_id), {_COUNTERS_PER_PLATFORM})")
    )
    meets_threshold = (
        f"platform_units > 0 AND units_estimate >= {min_share:.12f} * platform_units"
    )
    units_agg = expr("sum(units_sold) AS units_estimate")
    heavy_buckets = (
        with_names(sales.groupBy(bucket_keys).agg(units_agg), star, "platform")
        .withColumn(
            "platform_units",
            expr("sum(units_estimate) OVER (PARTITION BY platform_id)"),
        )
        .where(meets_threshold)
        .drop("units_estimate")
    )
    return (
        sales.join(
            broadcast_if_few_rows(heavy_buckets, star.platforms.count() / min_share),
            bucket_keys,
        )
        .groupBy("platform", "game_id", "platform_units")
        .agg(units_agg)
        .where(meets_threshold)
        .select("platform", "game_id", "units_estimate", "platform_units")
    )
