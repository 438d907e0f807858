"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from playledger.operators.joins import BROADCAST_LIMIT_SETTING
from playledger.queries import get_query_registry
from tests.samples import SMALL_DATASET, write_file, write_tables


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name, session=spark):
        get_query_registry()[name](session, str(data_dir / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_fact_table_scan_prunes_unused_columns(plan_of):
    expected_schema = (
        "struct<platform_id:bigint,units_sold:int,revenue_usd:decimal(14,2)>"
    )
    assert f"ReadSchema: {expected_schema}" in plan_of("platform_sales")


@pytest.mark.parametrize(
    "name, first_day",
    [("revenue_mom", "2024-12-01"), ("slice_by_dimensions", "2024-01-01")],
)
def test_date_filters_are_pushed_down(plan_of, name, first_day):
    assert f"GreaterThanOrEqual(sale_date,{first_day})" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["average_ticket", "measure_subtotals", "revenue_prev_month"]
)
def test_fact_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("game_sales.parquet") == 1


def test_response_body_is_parsed_once_for_structure_and_once_for_entry(plan_of):
    assert plan_of("normalize_game_attributes").count("from_json") == 2


def test_catalog_percentiles_avoid_window_functions(plan_of):
    assert "Window" not in plan_of("underrated_games")


@pytest.mark.parametrize("name", ["vw_executive_summary", "price_units"])
def test_row_level_sales_join_is_lazy_and_splits_skewed_partitions(
    spark, tmp_path, name
):
    games = [(game_id, None, "Game", 1) for game_id in range(200)]
    sales = [
        (n, n % 200 if n % 2 else 0, 1, 1, "2024-01-01", n, "1") for n in range(40_000)
    ]
    input_dir = write_tables(tmp_path, {**SMALL_DATASET, "games": games})
    (tmp_path / "game_sales.parquet").unlink()
    for part in range(8):
        write_file(
            tmp_path / "game_sales.parquet" / f"{part}.parquet",
            "game_sales",
            sales[part::8],
        )
    session = spark.newSession()
    for key, value in {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(key, value)

    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    result_df = get_query_registry()[name](session, input_dir)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    assert len(result_df.collect()) == len(sales)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join\(skew=true\) \[game_id", plan)
