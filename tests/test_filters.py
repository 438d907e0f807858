"""Tests for measures and dashboard visuals with user-selected filters applied."""

import pytest
from pyspark.sql.functions import col

from playledger import TableStore
from playledger.operators.business import vw_genre_revenue
from playledger.operators.measures import (
    genre_drilldown,
    measure_subtotals,
    revenue_mom,
    slice_by_dimensions,
    slice_by_game_date,
    slice_by_genre,
)
from playledger.plans.dashboard import VISUALS, refresh_dashboard, visual
from playledger.queries.plain_sql import render_statement
from playledger.session import run_concurrently
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    collect_simplified_rows,
)
from tests.samples import make_star

GENRE_PREDICATE = (
    f"game_id IN (SELECT game_id FROM ({render_statement('links')}) WHERE genre < 'J')"
)

# Each case is (group-by attributes, filters, equivalent SQL predicate on denormalized sales).
FILTER_CASES = [
    (["title", "company"], {}, "true"),
    (
        ["region"],
        {"countries": "region IS NULL"},
        "country IS NOT NULL AND region IS NULL",
    ),
    (["platform"], {"games": "category = 'Non-Indie'"}, "category = 'Non-Indie'"),
    (
        ["developer", "year"],
        {"publishers": "length(name) > 4"},
        "length(publisher) > 4",
    ),
    (
        ["country"],
        {"genres": "name < 'J'", "calendar": "year < 2025"},
        f"{GENRE_PREDICATE} AND year < 2025",
    ),
    ([], {"developers": "name = 'nobody'"}, "false"),
]


@pytest.mark.parametrize(
    "by, filters, condition", FILTER_CASES, ids=[str(case[1]) for case in FILTER_CASES]
)
def test_slices_match_plain_sql(awkward, awkward_folder, by, filters, condition):
    columns = ", ".join([*by, render_statement("base_measures")])
    expected_sql = f"SELECT {columns} FROM ({render_statement('wide_sales')}) WHERE {condition} GROUP BY ALL"
    result_df = slice_by_dimensions(awkward, by=by, filters=filters)
    assert_matches_sql(result_df, connect_duckdb(awkward_folder), expected_sql)


def test_subtotals_by_game_attribute_match_slices(awkward):
    subtotals_df = measure_subtotals(awkward, ["category", "region"])
    by_region_df = subtotals_df.where("grouped_by = 'region'").drop(
        "grouped_by", "category"
    )
    expected_df = slice_by_dimensions(awkward, by=["region"])
    assert_same_rows(
        sort_rows(by_region_df.collect()), sort_rows(expected_df.collect())
    )


@pytest.mark.parametrize(
    "days, own, previous",
    [
        ("BETWEEN '2025-03-01' AND '2025-03-10'", 16, 4),
        ("BETWEEN '2025-02-01' AND '2025-02-27'", 4, 1),
        ("BETWEEN '2025-02-01' AND '2025-02-28'", 12, 3),
        ("IN ('2025-03-29', '2025-03-30')", 32, 8),
    ],
)
def test_month_over_month_compares_selected_days(spark, days, own, previous):
    dates = ["01-10", "01-31", "02-10", "02-28", "03-10", "03-30"]
    sales = [(n, 1, 1, 1, f"2025-{day}", 1, 2**n) for n, day in enumerate(dates)]
    star = make_star(spark, game_sales=sales)
    filters = {"calendar": f"calendar_date {days}"}
    (row,) = revenue_mom(star, filters=filters).collect()
    assert (row.total_revenue, row.revenue_prev_month) == (own, previous)
    assert visual(star, "total_revenue", filters).first()[0] == own


def test_filters_apply_to_genre_and_game_date_slices(small):
    filters = {"countries": "name = 'Avalon'", "calendar": "month_number <= 2"}
    by_genre_df = slice_by_genre(
        small, ["Action", "Racing"], [], ["total_revenue"], filters=filters
    )
    assert dict(by_genre_df.collect()) == {"Action": 100, "Racing": 50, None: 150}
    by_year_df = slice_by_game_date(
        small, ("release_date",), ["year"], ["total_revenue"], filters
    )
    assert {row[2:] for row in collect_simplified_rows(by_year_df)} == {
        ("2023-01-01", 100),
        (None, 50),
    }
    drilldown_df = genre_drilldown(
        small, ["release_year"], {**filters, "genres": "name = 'Racing'"}
    )
    assert {
        (row.grouped_by, row.genre, row.total_revenue) for row in drilldown_df.collect()
    } == {
        ("genre,release_year", "Racing", 50),
        ("genre", "Racing", 50),
        ("release_year", None, 50),
        ("total", None, 50),
    }


def test_rejects_unknown_attributes_measures_and_tables(small):
    with pytest.raises(ValueError, match="colour"):
        slice_by_dimensions(small, by=["colour"])
    with pytest.raises(ValueError, match="profit"):
        slice_by_dimensions(small, measures=["profit"])
    with pytest.raises(ValueError, match="shops"):
        slice_by_dimensions(small, filters={"shops": "true"})
    with pytest.raises(ValueError, match="genre"):
        measure_subtotals(small, ["genre"])


def test_filters_do_not_propagate_from_fact_table_to_dimensions(small):
    platform_filter = {"platforms": col("name") == "Saga"}
    assert visual(small, "total_units", platform_filter).first()[0] == 2
    assert visual(small, "total_platforms", platform_filter).first()[0] == 1
    assert visual(small, "total_games", platform_filter).first()[0] == 4
    assert visual(small, "total_games", {"genres": "name = 'Indie'"}).first()[0] == 2
    unfiltered_rows = visual(small, "genre_revenue").collect()
    assert visual(small, "genre_revenue", platform_filter).collect() == unfiltered_rows


def test_matrix_column_names_are_unique(awkward):
    columns = visual(awkward, "genre_platform_matrix").columns
    assert columns == [
        "genre",
        "Free",
        "It's `odd`.",
        "Overall",
        "total (2)",
        "(unknown)",
        "Total",
    ]


@pytest.mark.parametrize(
    "filters",
    [
        None,
        {
            "genres": "name < 'J'",
            "publishers": "name <> 'NULL'",
            "platforms": "launch_year > 2000",
            "countries": "region = 'West'",
            "calendar": "year = 2025",
        },
    ],
    ids=["nothing selected", "five selections"],
)
def test_dashboard_tables_match_individually_computed_visuals(
    spark, awkward, tmp_path, filters
):
    summary = refresh_dashboard(awkward, TableStore(spark, tmp_path), filters).collect()
    store = TableStore(spark, tmp_path)
    expected = run_concurrently(
        spark, lambda name: visual(awkward, name, filters).collect(), VISUALS
    )
    assert len(summary) == 19 and len({row.page for row in summary}) == 6
    for row in summary:
        assert row.row_count == len(expected[row.visual]) > 0
        stored_rows = store.read(row.visual).collect()
        assert_same_rows(sort_rows(stored_rows), sort_rows(expected[row.visual]))


def test_genre_slice_deduplicates_bridge_rows(small):
    duplicated_star = small.replace(
        game_genres=small.game_genres.union(small.game_genres)
    )
    by_genre_df = slice_by_dimensions(
        duplicated_star, ["total_revenue", "total_units"], ["genre"]
    )
    assert sorted(by_genre_df.collect()) == sorted(
        vw_genre_revenue(duplicated_star).collect()
    )
