"""Expected demand per game and month, from the rules in ``functions.demand_rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playledger.functions.arithmetic import MONEY_TYPE, safe_divide, divide_and_round
from playledger.functions.dates import calendar_months_between
from playledger.functions.demand_rules import DemandRules, get_band_factor
from playledger.operators.calendars import Calendar
from playledger.operators.frames import repartition_if_small
from playledger.operators.joins import join_dimension
from playledger.operators.rollups import SALE_MONTH, sales_totals
from playledger.star import Star


def seasonal_month_spine(
    sales: DataFrame,
    calendar: Calendar = Calendar(),
    rules: DemandRules = DemandRules(),
) -> DataFrame:
    """Return every planning month with its season factor, units and seasonally adjusted units."""
    monthly_sales = sales_totals(
        sales.where(calendar.covers_month_of("sale_date")), SALE_MONTH
    )
    # The division keeps only two decimal places of each operand, so scale both up first.
    adjusted_units = divide_and_round(
        "units_sold * 1000000000BD", "season_factor * 1000000000BD"
    )
    return (
        calendar.months(sales.sparkSession)
        .withColumn("season_factor", get_band_factor(rules.season))
        .join(monthly_sales.select("month", "units_sold"), "month", "left")
        .fillna(0, ["units_sold"])
        .withColumn("adjusted_units", adjusted_units)
    )


def score_catalog(games: DataFrame, rules: DemandRules = DemandRules()) -> DataFrame:
    """Add price-based ``base_units``, ``review_factor`` and their product, ``scored_units``."""
    factors = {
        "base_units": get_band_factor(rules.price),
        "review_factor": get_band_factor(rules.review),
    }
    scored_units = expr("base_units * review_factor")
    return games.withColumns(factors).withColumn("scored_units", scored_units)


def explode_planned_months(
    games: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Explode each game into one row per ``month`` from its release onward, with ``age_months``.

    A row without a ``release_date`` gets all the calendar's months and a null age.
    """
    last_offset = calendar.month_count - 1
    return (
        games.withColumn(
            "_released", calendar_months_between(calendar.first_month, "release_date")
        )
        .where(
            f"release_date IS NULL OR release_date <= last_day(DATE '{calendar.end}')"
        )
        .selectExpr(
            "*", f"explode(sequence(greatest(_released, 0), {last_offset})) AS _step"
        )
        .selectExpr(
            *games.columns,
            f"add_months({calendar.first_month}, _step) AS month",
            "_step - _released AS age_months",
        )
    )


def lifecycle_factors(
    games: DataFrame,
    calendar: Calendar = Calendar(),
    rules: DemandRules = DemandRules(),
) -> DataFrame:
    """Apply ``explode_planned_months`` and add each month's ``age_factor``."""
    return explode_planned_months(games, calendar).withColumn(
        "age_factor", get_band_factor(rules.age)
    )


def with_expected_demand(
    scored: DataFrame, calendar: Calendar, rules: DemandRules
) -> DataFrame:
    """Apply ``lifecycle_factors`` and derive ``expected_units`` from ``scored_units``."""
    expected = expr("scored_units * age_factor") * get_band_factor(rules.season)
    return lifecycle_factors(scored, calendar, rules).withColumn(
        "expected_units", expected
    )


def demand_baseline(
    games: DataFrame,
    calendar: Calendar = Calendar(),
    rules: DemandRules = DemandRules(),
) -> DataFrame:
    """Return the expected units for every game in each of its planned months."""
    months = with_expected_demand(
        score_catalog(repartition_if_small(games, "game_id"), rules), calendar, rules
    )
    return months.select(
        "game_id", "month", "age_months", "age_factor", "expected_units"
    )


def demand_versus_actual(
    star: Star, calendar: Calendar = Calendar(), rules: DemandRules = DemandRules()
) -> DataFrame:
    """Compare expected and actual units per game and year, counting only planned months."""
    game_year = ["game_id", expr("year(month) AS year")]
    expected = (
        demand_baseline(star.games, calendar, rules)
        .groupBy(game_year)
        .agg(expr("sum(expected_units) AS expected_units"))
    )
    sales = star.game_sales.where(calendar.covers_month_of("sale_date"))
    actual = (
        sales_totals(sales, "game_id", SALE_MONTH)
        .join(star.games, "game_id")
        .where("release_date IS NULL OR month >= trunc(release_date, 'month')")
        .groupBy(game_year)
        .agg(expr("sum(units_sold) AS actual_units"))
    )
    return (
        expected.join(actual, ["game_id", "year"], "left")
        .fillna(0, ["actual_units"])
        .withColumn("attainment", safe_divide("actual_units", "expected_units"))
    )


def price_units(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Return list-price revenue and the booked revenue shortfall for each sale of a known game."""
    prices = games.selectExpr("game_id", "coalesce(base_price_usd, 0.00) AS price")
    return join_dimension(sales, prices, "game_id").selectExpr(
        "sale_id",
        "game_id",
        "units_sold",
        f"CAST(units_sold * price AS {MONEY_TYPE}) AS list_revenue",
        f"CAST(units_sold * price - revenue_usd AS {MONEY_TYPE}) AS revenue_gap",
    )
