"""End-to-end workflow tests for the library API and the CLI."""

import pytest

from playledger import TableStore
from playledger.cli import main
from playledger.operators.markets import normalize_weights
from playledger.plans.catalog_load import ingest_catalog
from playledger.plans.end_to_end import build_warehouse
from playledger.plans.publish import BUSINESS_QUERIES, VIEWS, publish_business_results
from playledger.plans.setup import create_warehouse, bootstrap_demand_plan
from playledger.queries.plain_sql import render_statement
from playledger.schema import WAREHOUSE_TABLES
from playledger.seeds import seed_dimensions, seed_market_weights
from playledger.sources.layout import write_sales_layout
from playledger.sources.portable import read_portable_snapshot
from playledger.sources.store import Replace
from tests.compare import assert_matches_sql, connect_duckdb
from tests.samples import make_details_response, make_dataframe


def test_create_warehouse_replaces_tables_and_sets_defaults_and_comments(spark, store):
    for _ in range(2):
        create_warehouse(store, database="fresh")
    row_counts = store.star().row_counts(
        "platforms", "countries", "genres", "games", "game_sales"
    )
    assert list(row_counts.values()) == [6, 15, 15, 0, 0]
    assert spark.table("fresh.genres").where("name = 'Indie'").first().genre_id == 12

    assert spark.catalog.getTable("fresh.game_sales").description
    columns = spark.catalog.listColumns("fresh.games")
    columns += spark.catalog.listColumns("fresh.platforms")
    assert [c.name for c in columns if c.description] == [
        "store_appid",
        "revenue_cut_pct",
    ]
    spark.sql("INSERT INTO fresh.games (game_id, title) VALUES (1, 'Alpha')")
    game = spark.table("fresh.games").first()
    assert game.is_indie is False and game.created_at is not None


def test_create_warehouse_clears_previous_job_state(spark, store):
    store.commit(
        {"catalog_runs": Replace(spark.range(1))}, {"last_catalog_run": "2026-02-02"}
    )
    create_warehouse(store)
    reopened = TableStore(spark, store.root)
    assert (len(reopened.table_names), reopened.notes) == (8, {})


def test_publish_exposes_external_and_partitioned_tables_to_sql(spark, store):
    write_sales_layout(store, store.read("game_sales"))
    store.publish_as("shown")
    total_units_df = spark.sql(
        "SELECT sum(units_sold) FROM shown.game_sales JOIN shown.games USING (game_id)"
    )
    assert total_units_df.first()[0] == 10


def test_persistent_views_match_reference_sql(spark, awkward_folder, tmp_path):
    store = TableStore(spark, tmp_path)
    store.adopt(awkward_folder, [table.name for table in WAREHOUSE_TABLES])
    store.publish_as("viewed")
    for name in VIEWS:
        view_df = spark.table(f"viewed.{name}")
        connection = connect_duckdb(awkward_folder)
        assert view_df.columns == connection.sql(render_statement(name)).columns
        assert_matches_sql(view_df, connection, render_statement(name))


@pytest.mark.parametrize(
    "given", [False, True], ids=["built-in weights", "given weights"]
)
def test_bootstrap_demand_plan_recovers_from_commit_failure(
    spark, tmp_path, stop_at_commit, given
):
    responses_df = make_dataframe(
        spark, "app_details", [make_details_response(1, 900, cents=1000)]
    )
    weights_df = make_dataframe(
        spark, "market_weights", [("GOG", "platform", "5")] * given
    )
    with pytest.raises(stop_at_commit(3)):
        bootstrap_demand_plan(
            TableStore(spark, tmp_path), responses_df, weights=weights_df
        )
    plan_df = bootstrap_demand_plan(
        TableStore(spark, tmp_path), responses_df, weights=weights_df
    )
    assert plan_df.count() == 36 * 6 * 15
    # Shares of 2,100 units (default or custom weights): platform 3% or 6/7, country 30% or 1/15.
    row = plan_df.where(
        "month = '2023-01-01' AND platform_id = 3 AND country_id = 1"
    ).first()
    assert (row.planned_units, row.planned_revenue) == (
        (120, 1200) if given else (18, 180)
    )


def test_publish_does_not_drop_managed_table_with_same_name(spark, store):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.games")
    with pytest.raises(ValueError, match="managed"):
        store.publish_as("taken")
    assert spark.table("taken.games").count() == 3


def test_every_seeded_platform_and_country_has_explicit_weight(spark):
    shares = normalize_weights(
        seed_dimensions(spark), seed_market_weights(spark)
    ).collect()
    assert len(shares) == 21 and not any(row.is_default for row in shares)


def test_published_results_match_reference_sql(
    spark, awkward, awkward_folder, tmp_path
):
    publish_business_results(awkward, TableStore(spark, tmp_path))
    results_store = TableStore(spark, tmp_path)
    for name in (*BUSINESS_QUERIES, *VIEWS):
        result_df = spark.table(name) if name in VIEWS else results_store.read(name)
        assert_matches_sql(
            result_df,
            connect_duckdb(awkward_folder),
            f"FROM ({render_statement(name)})",
        )


@pytest.fixture
def run(spark, capsys):
    def run_command(command, /, **options):
        argv = [command]
        for option, value in options.items():
            values = value if isinstance(value, list) else [value]
            argv += [f"--{option.replace('_', '-')}", *map(str, values)]
        main(argv)
        return capsys.readouterr().out

    return run_command


def test_cli_dump_restore_delete_and_check(run, small_folder, tmp_path):
    run("export-dump", warehouse=small_folder, output=tmp_path / "dump")
    assert "'game_sales': 6" in run(
        "restore", warehouse=tmp_path / "copy", source=tmp_path / "dump"
    )
    assert "deleted" in run(
        "delete", warehouse=tmp_path / "copy", games="title = 'Echo'"
    )
    assert "Echo" not in run("show", warehouse=tmp_path / "copy", name="games")
    assert "all constraints hold" in run("check", warehouse=tmp_path / "copy")


def test_cli_check_fails_on_foreign_key_violations(run, awkward_folder, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("check", warehouse=awkward_folder)
    assert "game_sales(platform_id): foreign_key" in capsys.readouterr().out


def test_cli_runs_query_by_name(run, small_folder):
    assert "28.75" in run("query", name="platform_sales", tables=small_folder)
    with pytest.raises(SystemExit, match="there are: allocate_units"):
        run("query", name="nonsense", tables=small_folder)
