"""Allocate demand across platforms and countries using manually maintained market weights.

``weights`` is the ``market_weights`` table. A member without an entry defaults to 1 / member count.
Weights are scaled to integers so that rounding down is exact and deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from playledger.functions.arithmetic import safe_divide, sum_money, allocate_by_weight
from playledger.functions.demand_rules import DemandRules
from playledger.operators.calendars import Calendar
from playledger.operators.demand import (
    with_expected_demand,
    explode_planned_months,
    score_catalog,
)
from playledger.operators.frames import union_all
from playledger.operators.joins import TABLE_BY_ROLE, broadcast_if_small, fits_broadcast
from playledger.operators.numbering import with_row_numbers
from playledger.operators.quality import require_dimensions
from playledger.operators.rollups import SALE_MONTH, sales_totals
from playledger.schema import MARKET_WEIGHTS
from playledger.session import run_concurrently, get_shuffle_partitions
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

DIMENSIONS = ("platform", "country")
MEMBERS_PER_PAGE = 4096

# Market weights have four decimal places.
_WEIGHT_SCALE = 10_000


@dataclass(frozen=True)
class MarketDimension:
    """The weighted members of the platform or country dimension.

    ``table`` is materialized and contains ``member_id``, an integer ``weight`` and ``place``, the
    member's zero-based index in id order.
    """

    dimension: str
    table: DataFrame
    count: int

    @classmethod
    def of(cls, dimension: str, member_weights: DataFrame) -> MarketDimension:
        """Build an indexed dimension from rows of ``member_id`` and ``weight``."""
        numbered_df = with_row_numbers(member_weights, "number", ["member_id"])
        table = materialize(
            numbered_df.selectExpr("member_id", "weight", "int(number - 1) AS place")
        )
        return cls(dimension, table, table.count())

    @property
    def places(self) -> DataFrame:
        """Lookup table of ``<dimension>_id`` and its index ``<dimension>``, joinable on either."""
        name = self.dimension
        return broadcast_if_small(
            self.table.selectExpr(f"member_id AS {name}_id", f"place AS {name}")
        )


def _member_weights(star: Star, weights: DataFrame) -> DataFrame:
    members = union_all(
        star[TABLE_BY_ROLE[name]].selectExpr(
            f"'{name}' AS dimension", f"{name}_id AS member_id", "name"
        )
        for name in DIMENSIONS
    )
    scaled_weight = f"CAST(weight * {_WEIGHT_SCALE} AS bigint) * count(*) OVER (PARTITION BY dimension)"
    return members.join(weights, ["dimension", "name"], "left").selectExpr(
        "dimension",
        "member_id",
        "name",
        "weight IS NULL AS is_default",
        f"coalesce({scaled_weight}, {_WEIGHT_SCALE}) AS weight",
    )


def build_market_dimensions(
    star: Star, weights: DataFrame | None = None
) -> tuple[MarketDimension, ...]:
    """Build the platform and country dimensions."""
    if weights is None:
        weights = create_local_dataframe(star.spark, [], MARKET_WEIGHTS.ddl)
    member_weights = materialize(_member_weights(star, weights))

    def build_dimension(name: str) -> MarketDimension:
        return MarketDimension.of(name, member_weights.where(col("dimension") == name))

    return tuple(run_concurrently(star.spark, build_dimension, DIMENSIONS).values())


def filter_known_markets(
    sales: DataFrame, dimensions: tuple[MarketDimension, ...]
) -> DataFrame:
    """Keep sales with a known platform and country, adding ``platform`` and ``country`` indexes."""
    for market_dim in dimensions:
        sales = sales.join(market_dim.places, f"{market_dim.dimension}_id")
    return sales


def _dimension_weights(
    star: Star, weights: DataFrame, name: str, *extra_exprs: str, copies: int = 1
) -> DataFrame:
    """Select ``<name>_id``, ``<name>_weight`` and ``extra_exprs``; broadcast a small dimension."""
    members = _member_weights(star, weights).where(col("dimension") == name)
    members = members.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY dimension) AS summed_weight"
    )
    table = members.selectExpr(
        f"member_id AS {name}_id", f"weight AS {name}_weight", *extra_exprs
    )
    return (
        broadcast(table)
        if fits_broadcast(star[TABLE_BY_ROLE[name]], 1 / copies)
        else table
    )


def normalize_weights(star: Star, weights: DataFrame) -> DataFrame:
    """Return each platform's and country's ``share`` of its dimension's total weight."""
    share = safe_divide("weight", "sum(weight) OVER (PARTITION BY dimension)")
    return _member_weights(star, weights).withColumn("share", share).drop("weight")


def weighted_sample_per_group(
    groups: DataFrame,
    market_dim: MarketDimension,
    min_size: int,
    max_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``min_size`` to ``max_size`` distinct members by weight for each row of ``groups``.

    Each member gets an exponentially distributed sort key with its weight as the rate. Sorting by
    that key is equivalent to successive draws without replacement (Efraimidis and Spirakis, 2006),
    so the query plan is the same for any sample size. Randomness comes from a hash of the seed, the
    row and the member, so the sample is deterministic across task retries and repartitioning.

    Members are ranked one page at a time. A single page needs no shuffle; with multiple pages, only
    the top candidates from each are shuffled.
    """
    name = market_dim.dimension
    num_pages = ceil(market_dim.count / MEMBERS_PER_PAGE)
    pages_df = market_dim.table.groupBy(
        expr(f"place DIV {MEMBERS_PER_PAGE} AS _page")
    ).agg(expr("collect_list((member_id, double(weight) AS weight)) AS _members"))
    uniform = (
        f"(shiftrightunsigned(xxhash64(_luck, m.member_id), 12) + 0.5D) / {2**52}D"
    )
    sort_keys = f"transform(_members, m -> (-ln({uniform}) / m.weight AS wait, m.member_id AS id))"
    sample_size = f"{min_size} + CAST(pmod(_luck, {max_size - min_size + 1}) AS int)"
    sample_df = (
        groups.selectExpr("*", f"xxhash64({seed}L, '{name}', *) AS _luck")
        .selectExpr("*", f"explode(sequence(0L, {max(num_pages - 1, 0)})) AS _page")
        .join(
            broadcast(pages_df) if fits_broadcast(market_dim.table) else pages_df,
            "_page",
        )
        .selectExpr(
            *groups.columns,
            "_luck",
            f"slice(sort_array({sort_keys}), 1, {sample_size}) AS _first",
        )
    )
    if num_pages > 1:
        merged_top_k = f"slice(sort_array(flatten(collect_set(_first))), 1, {sample_size}) AS _first"
        sample_df = sample_df.groupBy(*groups.columns, "_luck").agg(expr(merged_top_k))
    sample_df = sample_df.selectExpr(
        *groups.columns, f"posexplode(_first.id) AS ({name}_draw, {name}_id)"
    )
    return sample_df.withColumn(f"{name}_draw", expr(f"{name}_draw + 1"))


def weighted_market_sample(
    star: Star,
    weights: DataFrame,
    calendar: Calendar = Calendar(),
    platforms_per_month: tuple[int, int] = (2, 4),
    countries_per_platform: tuple[int, int] = (3, 6),
    seed: int = 42,
) -> DataFrame:
    """Sample platforms per game and planned month, then countries per sampled platform."""
    platforms, countries = build_market_dimensions(star, weights)
    # Each game explodes into hundreds of rows, so repartition across all tasks first.
    games = star.games.repartition(get_shuffle_partitions(star.spark), "game_id")
    game_months = explode_planned_months(games, calendar).select("game_id", "month")
    sampled_platforms = weighted_sample_per_group(
        game_months, platforms, *platforms_per_month, seed
    )
    return weighted_sample_per_group(
        sampled_platforms, countries, *countries_per_platform, seed
    ).select(
        "game_id", "month", "platform_draw", "country_draw", "platform_id", "country_id"
    )


def allocate_units(star: Star, weights: DataFrame) -> DataFrame:
    """Allocate each game's monthly units across the platforms, then the countries, where it sold.

    The windows run on pre-aggregated sales, so each game and month has at most one row per market.
    """
    grain_columns = ["game_id", "month", "platform_id", "country_id"]
    market_totals = sales_totals(
        star.game_sales, "game_id", SALE_MONTH, "platform_id", "country_id"
    )
    month_window = "PARTITION BY game_id, month"
    platform_window = f"{month_window}, platform_id"
    is_first_platform_row = f"NOT lag(platform_id) OVER ({month_window} ORDER BY platform_id) <=> platform_id"
    platform_allocation = allocate_by_weight(
        "month_units", "platform_weight", "platforms_weight"
    )
    country_allocation = allocate_by_weight(
        "platform_units", "country_weight", "countries_weight"
    )
    return (
        market_totals.join(_dimension_weights(star, weights, "platform"), "platform_id")
        .join(_dimension_weights(star, weights, "country"), "country_id")
        .selectExpr(
            "*", f"IF({is_first_platform_row}, platform_weight, 0) AS counted_weight"
        )
        .selectExpr(
            "*",
            f"sum(units_sold) OVER ({month_window}) AS month_units",
            f"sum(counted_weight) OVER ({month_window}) AS platforms_weight",
        )
        .where("month_units > 0")
        .selectExpr(
            "*", f"sum(country_weight) OVER ({platform_window}) AS countries_weight"
        )
        .withColumn("platform_units", platform_allocation)
        .withColumn("allocated_units", country_allocation)
        .selectExpr(
            *grain_columns,
            "platform_units",
            "allocated_units",
            "units_sold AS actual_units",
        )
    )


def build_demand_plan(
    star: Star,
    weights: DataFrame,
    calendar: Calendar = Calendar(),
    rules: DemandRules = DemandRules(),
) -> DataFrame:
    """Compute planned units and list-price revenue for every month, platform and country.

    Games with the same expected monthly units get the same allocation, and the rules produce few
    distinct totals. Games are therefore aggregated first, which makes the cost of the allocation
    independent of the catalog size.
    """
    require_dimensions(star)
    release_month = expr("trunc(release_date, 'month') AS release_date")
    cohorts = (
        score_catalog(star.games, rules)
        .groupBy("scored_units", release_month)
        .agg(
            expr("count(*) AS games"),
            expr("coalesce(sum(base_price_usd), 0) AS prices"),
        )
    )
    plan = (
        with_expected_demand(cohorts, calendar, rules)
        .repartition(
            min(calendar.month_count, get_shuffle_partitions(star.spark)), "month"
        )
        .groupBy("month", expr("CAST(expected_units AS bigint) AS units"))
        .agg(expr("sum(games) AS games"), sum_money("prices").alias("prices"))
    )
    month_offsets = f"sequence(0, {calendar.month_count - 1})"
    months_expr = f"explode(transform({month_offsets}, n -> add_months({calendar.first_month}, n))) AS month"
    for name in DIMENSIONS:
        monthly_weights = _dimension_weights(
            star,
            weights,
            name,
            "summed_weight",
            months_expr,
            copies=calendar.month_count,
        )
        allocation = allocate_by_weight("units", f"{name}_weight", "summed_weight")
        plan = (
            plan.join(monthly_weights, "month")
            .withColumn("units", allocation)
            .drop("summed_weight")
        )
    return plan.groupBy("month", "platform_id", "country_id").agg(
        expr("sum(units * games) AS planned_units"),
        sum_money("CAST(units AS int) * prices").alias("planned_revenue"),
    )
