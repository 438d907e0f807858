"""Tests for planning with custom demand rules and high-cardinality market dimensions."""

from datetime import date
from decimal import Decimal

import pytest

from playledger import TableStore, read_star
from playledger.functions.demand_rules import DemandRules
from playledger.models import demand_factors
from playledger.models.market_balance import balance_market_plan
from playledger.models.recommendations import recommend_markets
from playledger.models.segments import segment_games
from playledger.operators import demand, markets
from playledger.operators.calendars import Calendar
from playledger.operators.joins import BROADCAST_LIMIT_SETTING
from playledger.operators.rollups import SALE_MONTH, sales_totals
from playledger.plans import dashboard
from playledger.sources.store import Replace
from tests.samples import SMALL_DATASET, make_dataframe, make_star

PLATFORM_COUNT = 1100
JANUARY_CALENDAR = Calendar(date(2024, 1, 1), date(2024, 1, 31))


def test_custom_rule_factors_are_not_rounded(small):
    constant_factors = {"price": 7.9, "review": 1.25, "age": 0.333, "season": 1.005}
    rules = DemandRules(
        **{rule: (("true", factor),) for rule, factor in constant_factors.items()}
    )
    assert demand.score_catalog(small.games, rules).first().scored_units == Decimal(
        "9.875"
    )
    baseline_units = (
        demand.demand_baseline(small.games, JANUARY_CALENDAR, rules)
        .first()
        .expected_units
    )
    assert baseline_units == Decimal("9.875") * Decimal("0.333") * Decimal("1.005")
    february_df = demand.seasonal_month_spine(small.game_sales, rules=rules).where(
        "units_sold = 5"
    )
    assert february_df.first().adjusted_units == Decimal("4.98")


def test_baseline_from_stored_factors_matches_total_units_sold(
    spark, data_dir, tmp_path
):
    star = read_star(spark, str(data_dir / "sf0.001"))
    store = TableStore(spark, tmp_path)
    store.commit(
        {
            "factors": Replace(
                demand_factors.fit_factors(demand_factors.aggregate_demand_cells(star))
            )
        }
    )
    rules = demand_factors.build_fitted_rules(store.read("factors"))
    baseline_df = demand.demand_baseline(
        star.games, Calendar(date(2022, 1, 1), date(2026, 12, 31)), rules
    )
    monthly_sales_df = sales_totals(star.game_sales, "game_id", SALE_MONTH).where(
        "units_sold > 0"
    )
    joined_df = baseline_df.join(monthly_sales_df, ["game_id", "month"])
    expected, actual = joined_df.selectExpr(
        "double(sum(expected_units))", "sum(units_sold)"
    ).first()
    assert expected == pytest.approx(actual, rel=1e-6)


@pytest.fixture(scope="module")
def crowded(spark):
    """Build 20 games and PLATFORM_COUNT platforms, one sale per platform, with broadcasts off."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    tables = {
        "platforms": [(3 * n, f"Store {n:04}") for n in range(PLATFORM_COUNT)],
        "games": [(n, None, f"Game {n}") for n in range(20)],
        "game_sales": [
            (n, n % 20, 3 * n, 1 + n % 3, "2024-01-05", 10, "1")
            for n in range(PLATFORM_COUNT)
        ],
    }
    return make_star(session, **{**SMALL_DATASET, **tables}), make_dataframe(
        session, "market_weights", []
    )


def test_planning_supports_high_cardinality_dimensions(crowded):
    allocated_rows = markets.allocate_units(*crowded).collect()
    assert [row.allocated_units for row in allocated_rows] == [10] * PLATFORM_COUNT
    plan_rows = markets.build_demand_plan(*crowded, JANUARY_CALENDAR).collect()
    assert [row.planned_units for row in plan_rows] == [20] * 3 * PLATFORM_COUNT
    sampled_ids = {
        row.platform_id for row in markets.weighted_market_sample(*crowded).collect()
    }
    assert len(sampled_ids) > 800 and sampled_ids <= set(
        range(0, 3 * PLATFORM_COUNT, 3)
    )


def test_market_models_support_high_cardinality_dimensions(crowded):
    platform_totals = (
        balance_market_plan(*crowded)
        .groupBy("platform_id")
        .sum("balanced_units")
        .collect()
    )
    assert [units for _, units in platform_totals] == pytest.approx(
        [10] * PLATFORM_COUNT
    )
    assert {row.segment for row in segment_games(crowded[0]).collect()} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert recommend_markets(crowded[0], date(2025, 1, 1)).count() == 60


def test_matrix_and_dashboard_support_high_platform_cardinality(crowded, tmp_path):
    star, _ = crowded
    store = TableStore(star.spark, tmp_path)
    cells_df = dashboard.write_genre_platform_matrix(star, store)
    assert cells_df.where("cell_type = 'platform_total'").count() == PLATFORM_COUNT
    assert dashboard.refresh_dashboard(star, store).count() == 19
    totals = store.read("genre_platform_matrix").where("genre IS NULL").first().asDict()
    expected_by_platform = {f"Store {n:04}": 1 for n in range(PLATFORM_COUNT)}
    assert totals == {"genre": None, **expected_by_platform, "Total": PLATFORM_COUNT}
