"""Check query results on the small warehouse against manually calculated values."""

from datetime import date

import pytest

from playledger.functions.demand_rules import DemandRules
from playledger.operators import business, demand, measures, quality, reports
from playledger.operators.calendars import Calendar, build_date_dimension
from playledger.plans.dashboard import visual
from tests.compare import collect_simplified_rows

EXPECTED_BUSINESS_RESULTS = {
    business.platform_sales: [
        ("Vapor", 8, 230, 28.75),
        ("Saga", 2, 2.01, 1.01),
        ("Retro", 0, 0, None),
    ],
    business.top_publishers: [("Acme", 2, 9, 202.01, 101.01), ("Bolt", 1, 0, 0, 0)],
    business.top_genre_per_platform: [
        ("Vapor", "RPG", 200),
        ("Saga", "Action", 2.01),
        ("Saga", "RPG", 2.01),
    ],
    business.country_revenue: [
        ("Avalon", "West", 8, 152.01, 65.52),
        ("Brigadoon", "West", 1, 50, 21.55),
        ("Camelot", None, 1, 30, 12.93),
    ],
    business.quarterly_revenue: [
        ("2023-01-01", 2023, 1, 7, 200),
        ("2023-04-01", 2023, 2, 2, 2.01),
        ("2026-01-01", 2026, 1, 1, 30),
    ],
    business.monthly_growth: [
        ("2023-01-01", 100, None, None),
        ("2023-02-01", 100, 100, 0),
        ("2023-04-01", 2.01, 100, -97.99),
        ("2026-01-01", 30, 2.01, 1392.54),
    ],
    business.average_ticket: [
        ("Retro", None),
        ("Vapor", 28.75),
        ("Overall", 23.2),
        ("Saga", 1.01),
    ],
    business.top_games: [
        ("Alpha", "Acme", "Action, RPG", 59.99, 95, 5, 152.01),
        ("Beta", "Acme", "Indie, RPG, Racing", 14.99, 90, 4, 50),
        ("Alpha", "Bolt", None, 0, None, 0, 0),
    ],
    business.indie_comparison: [
        ("Non-Indie", 2, 6, 182.01, 86.3, 91.01),
        ("Indie", 1, 4, 50, 90, 50),
        ("Non-Indie", 1, 0, 0, None, 0),
    ],
    business.underrated_games: [("Beta", 90, 50, 0.5), ("Alpha", 95, 152.01, 1)],
}

EXPECTED_VISUAL_RESULTS = {
    "total_games": [(4,)],
    "total_platforms": [(4,)],
    "annual_revenue": [(2023, 202.01), (None, 30)],
    "monthly_growth": [
        (2023, 2, "fevereiro", 0),
        (2023, 3, "março", -1),
        (2023, 5, "maio", -1),
    ],
    "platform_avg_sale": [("Vapor", 57.5), ("Saga", 2.01), ("Retro", 0)],
    "publisher_games": [("Acme", 2), (None, 1), ("Bolt", 1), ("Cove", 1)],
    "genre_revenue": [
        ("RPG", 202.01),
        ("Action", 152.01),
        ("Indie", 50),
        ("Racing", 50),
    ],
    "genre_platform_matrix": [
        ("Action", None, 2.01, 150, 152.01),
        ("Indie", None, None, 50, 50),
        ("RPG", None, 2.01, 200, 202.01),
        ("Racing", None, None, 50, 50),
        (None, 0, 2.01, 230, 232.01),
    ],
}


@pytest.mark.parametrize(
    "answer", EXPECTED_BUSINESS_RESULTS, ids=lambda query: query.__name__
)
def test_business_query(small, answer):
    assert collect_simplified_rows(answer(small)) == EXPECTED_BUSINESS_RESULTS[answer]


@pytest.mark.parametrize("name", EXPECTED_VISUAL_RESULTS)
def test_visual(small, name):
    assert collect_simplified_rows(visual(small, name)) == EXPECTED_VISUAL_RESULTS[name]


def test_control_totals(small):
    assert collect_simplified_rows(quality.sales_load_summary(small.game_sales)) == [
        (6, 10, 232.01)
    ]


def test_multi_genre_total_does_not_double_count_sales(small):
    revenue_df = measures.slice_by_genre(
        small, ["Action", "RPG"], by=(), measures=["total_revenue"]
    )
    assert dict(collect_simplified_rows(revenue_df)) == {
        "Action": 152.01,
        "RPG": 202.01,
        None: 202.01,
    }


def test_top_titles_ranks_by_title_total_then_splits_by_publisher(small):
    rows = collect_simplified_rows(reports.top_titles(small, n=1))
    assert rows == [("Alpha", "Acme", 152.01, 5), ("Alpha", "Bolt", 0, 0)]


def test_top_titles_includes_ties_at_cutoff(small):
    rows = collect_simplified_rows(
        reports.top_titles(small, {"calendar": "month_number = 2"}, n=1)
    )
    assert rows == [("Alpha", "Acme", 50, 1), ("Beta", "Acme", 50, 4)]


def test_revenue_mom_uses_previous_month_outside_filter(small):
    rows = collect_simplified_rows(
        measures.revenue_mom(small, filters={"calendar": "month_number = 2"})
    )
    assert rows == [("month", "2023-02-01", 100, 100, 0)]


def test_demand_baseline_expected_units(small):
    units_by_game_month = {
        row[:2]: row[-1]
        for row in collect_simplified_rows(demand.demand_baseline(small.games))
    }
    assert units_by_game_month[1, "2023-01-01"] == 7200
    assert units_by_game_month[1, "2023-02-01"] == 4320
    assert units_by_game_month[2, "2023-12-01"] == 7680
    assert {game_id for game_id, _ in units_by_game_month} == {1, 2, 3, 4}
    assert (4, "2023-01-01") not in units_by_game_month


def test_demand_baseline_with_custom_rules_and_calendar(small):
    calendar = Calendar(date(2026, 1, 20), date(2026, 2, 3))
    rules = DemandRules(season=(("month(month) = 2", 2), ("true", 1)))
    rows = collect_simplified_rows(
        demand.demand_baseline(small.games.where("game_id = 5"), calendar, rules)
    )
    assert rows == [(5, "2026-01-01", 0, 3, 5850), (5, "2026-02-01", 1, 1.8, 7020)]


def test_english_date_dimension_includes_leap_day(spark):
    dates_df = build_date_dimension(
        spark, Calendar(date(2024, 2, 28), date(2024, 3, 1), "en")
    )
    assert collect_simplified_rows(
        dates_df.select("calendar_date", "month_name", "quarter")
    ) == [
        ("2024-02-28", "February", "T1"),
        ("2024-02-29", "February", "T1"),
        ("2024-03-01", "March", "T1"),
    ]
