"""Streaming results must match batch results despite small, out-of-order files and a restart."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playledger import TableStore
from playledger.operators.catalog import with_studio_names
from playledger.operators.joins import with_names
from playledger.operators.quality import SALE_DIMENSIONS
from playledger.queries import streams
from playledger.queries.plain_sql import render_statement
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.tables import read_table, stream_table
from playledger.streaming import catalog, corrections, reviews, runner, sales
from tests.compare import assert_matches_sql, connect_duckdb
from tests.samples import (
    EDGE_CASE_DATASET,
    LARGE_ID,
    make_details_response,
    review,
    write_file,
    write_tables,
)

LOADED_GAMES_SQL = f"""
    SELECT appid AS store_appid, response_id, title, publisher, developer,
           price::DECIMAL(10, 2) AS base_price_usd, list_contains(genres, 'Indie') AS is_indie
    FROM ({render_statement("new_apps")})
"""


@pytest.fixture
def run_in_steps(spark, tmp_path, awkward_folder, stop_at_commit):
    """Write each source as three files, running the stream after each and injecting one failure."""

    def run(start_stream, batches_by_source, folder=awkward_folder):
        root = tmp_path / "store"
        TableStore(spark, root).adopt(
            folder, [table.name for table in WAREHOUSE_TABLES]
        )

        def run_stream():
            sources = [
                stream_table(spark, str(tmp_path), name) for name in batches_by_source
            ]
            start_stream(TableStore(spark, root), *sources).awaitTermination()

        for step in range(3):
            for name, batches in batches_by_source.items():
                write_file(
                    tmp_path / f"{name}.parquet" / f"{step}.parquet",
                    name,
                    batches[step],
                )
            if step == 1:
                stop_at_commit()
                with pytest.raises(StreamingQueryException):
                    run_stream()
            run_stream()
        return TableStore(spark, root)

    return run


def make_out_of_order_batches(table_name):
    rows = random.Random(4).sample(
        EDGE_CASE_DATASET[table_name], len(EDGE_CASE_DATASET[table_name])
    )
    return {table_name: [rows[0::3], rows[1::3], rows[2::3] + rows[:4]]}


def test_streamed_sales_and_summaries_match_batch_results(run_in_steps, awkward_folder):
    batches_by_source = make_out_of_order_batches("sales_feed")
    # The last file covers only one month, so most quarterly totals and rankings must be preserved.
    first, second, third = batches_by_source["sales_feed"]
    january_rows = [row for row in third if row[5] == "2024-01-28"]
    batches_by_source["sales_feed"] = [
        first,
        second + [row for row in third if row not in january_rows],
        january_rows,
    ]
    store = run_in_steps(sales.stream_sales, batches_by_source)
    quarantine_sql = render_statement("quarantine_sales_feed")
    expected_sql_by_table = {
        sales.LINES_TABLE: render_statement("sound_lines"),
        sales.QUARANTINE_TABLE: f"SELECT * EXCLUDE (deliveries) FROM ({quarantine_sql})",
        sales.PLATFORM_PERFORMANCE.table: render_statement(
            "stream_platform_performance"
        ),
        sales.TOP_GAMES.table: render_statement("stream_top_games"),
    }
    for table, sql in expected_sql_by_table.items():
        assert_matches_sql(store.read(table), connect_duckdb(awkward_folder), sql)


def test_backlog_is_processed_one_file_per_micro_batch(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MERGE_EVERY", 3)
    folder = str(data_dir / "sf0.01")
    read_table(spark, folder, "sales_feed").repartition(4).write.parquet(
        f"{tmp_path}/sales_feed.parquet"
    )
    store = TableStore(spark, tmp_path / "store")
    store.adopt(folder, SALE_DIMENSIONS)
    feed_df = stream_table(spark, str(tmp_path), "sales_feed", batch_bytes=1)
    query = sales.stream_sales(store, feed_df)
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert len(store.folders(sales.QUARANTINE_TABLE)) == 2
    assert_matches_sql(
        store.read(sales.LINES_TABLE),
        connect_duckdb(folder),
        render_statement("sound_lines"),
    )
    top_games_df, platform_totals_df = (
        store.read(s.table) for s in (sales.TOP_GAMES, sales.PLATFORM_PERFORMANCE)
    )
    assert_matches_sql(
        top_games_df, connect_duckdb(folder), render_statement("stream_top_games")
    )
    assert_matches_sql(
        platform_totals_df,
        connect_duckdb(folder),
        render_statement("stream_platform_performance"),
    )

    with pytest.raises(ValueError, match="keeps the summaries"):
        sales.stream_sales(TableStore(spark, store.root), feed_df, [sales.TOP_GAMES])


def test_summaries_read_only_ids_of_stored_lines(
    spark, data_dir, tmp_path, monkeypatch
):
    folder = str(data_dir / "sf0.001")
    original_read = TableStore.read
    read_table(spark, folder, "sales_feed").repartition(8).write.parquet(
        f"{tmp_path}/sales_feed.parquet"
    )

    def read_line_ids_only(store, name, folders=None):
        df = original_read(store, name, folders)
        return df.select("line_id") if name == sales.LINES_TABLE else df

    def read_partition_line_ids_only(
        store, name, values, read_parts=TableStore.read_parts
    ):
        df = read_parts(store, name, values)
        return df.select("line_id") if name == sales.LINES_TABLE else df

    monkeypatch.setattr(TableStore, "read", read_line_ids_only)
    monkeypatch.setattr(TableStore, "read_parts", read_partition_line_ids_only)
    store = TableStore(spark, tmp_path / "store")
    store.adopt(folder, SALE_DIMENSIONS)
    query = sales.stream_sales(
        store, stream_table(spark, str(tmp_path), "sales_feed", batch_bytes=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 7
    top_games_df, platform_totals_df = (
        store.read(s.table) for s in (sales.TOP_GAMES, sales.PLATFORM_PERFORMANCE)
    )
    assert_matches_sql(
        top_games_df, connect_duckdb(folder), render_statement("stream_top_games")
    )
    assert_matches_sql(
        platform_totals_df,
        connect_duckdb(folder),
        render_statement("stream_platform_performance"),
    )


def test_streams_look_up_partition_folders_only_for_overwrite(
    spark, awkward_folder, monkeypatch
):
    original_folders_for = TableStore.folders_for
    requested_tables = []

    def spy_folders_for(store, name, rows):
        requested_tables.append(name)
        return original_folders_for(store, name, rows)

    monkeypatch.setattr(TableStore, "folders_for", spy_folders_for)
    streams.stream_platform_performance(spark, awkward_folder)
    streams.stream_top_games(spark, awkward_folder)
    streams.stream_sales_corrections(spark, awkward_folder)
    streams.stream_pair_responses(spark, awkward_folder)
    assert requested_tables == ["streamed_game_months"]


def test_streamed_lines_append_to_fact_table_with_sequential_ids(
    run_in_steps, awkward_folder
):
    start_stream = partial(sales.stream_sales, summaries=(), into_fact=True)
    max_existing_id = max(row[0] for row in EDGE_CASE_DATASET["game_sales"])
    store = run_in_steps(start_stream, make_out_of_order_batches("sales_feed"))
    new_sales_df = store.star().game_sales.where(f"sale_id > {max_existing_id}")
    expected_sql = (
        f"SELECT * EXCLUDE (line_id) FROM ({render_statement('sound_lines')})"
    )
    assert_matches_sql(
        new_sales_df.drop("sale_id"), connect_duckdb(awkward_folder), expected_sql
    )
    id_offsets = sorted(row.sale_id - max_existing_id for row in new_sales_df.collect())
    assert id_offsets == list(range(1, len(id_offsets) + 1))


def test_out_of_order_corrections_keep_one_row_per_key(run_in_steps, store, tmp_path):
    folder = write_tables(tmp_path / "given", {**EDGE_CASE_DATASET, "game_sales": []})
    corrected_store = run_in_steps(
        corrections.stream_corrections, make_out_of_order_batches("sales_feed"), folder
    )
    sales_df = (
        corrected_store.read("game_sales")
        .withColumnRenamed("sale_id", "line_id")
        .drop("reported_at")
    )
    assert_matches_sql(
        sales_df, connect_duckdb(folder), render_statement("stream_sales_corrections")
    )
    quarantine_sql = f"SELECT * EXCLUDE (deliveries) FROM ({render_statement('quarantine_sales_feed')})"
    assert_matches_sql(
        corrected_store.read(sales.QUARANTINE_TABLE),
        connect_duckdb(folder),
        quarantine_sql,
    )
    with pytest.raises(ValueError, match="without sales"):
        corrections.stream_corrections(
            store, stream_table(store.spark, folder, "sales_feed")
        )


@pytest.fixture
def corrected(spark, tmp_path):
    """A store without sales, and a function that streams numbered batches of corrections to it."""
    folder = write_tables(tmp_path / "given", {**EDGE_CASE_DATASET, "game_sales": []})
    store = TableStore(spark, tmp_path / "store")
    store.adopt(folder, [table.name for table in WAREHOUSE_TABLES])

    def apply_corrections(batch_ids):
        """Stream batches that each update two rows from the previous batch and insert two more."""
        for batch_id in batch_ids:
            sale = (1, 1, "2024-01-05", batch_id, "1")
            rows = [
                (9 * batch_id + n, batch_id, 1 + 2 * batch_id + n, *sale)
                for n in range(4)
            ]
            write_file(
                tmp_path / "sales_feed.parquet" / f"{batch_id}.parquet",
                "sales_feed",
                rows,
            )
            feed_df = stream_table(spark, str(tmp_path), "sales_feed")
            corrections.stream_corrections(store, feed_df).awaitTermination()
        return [
            (1 + i, min(i // 2, batch_ids[-1])) for i in range(2 * batch_ids[-1] + 4)
        ]

    return store, apply_corrections


def count_fact_rows_written(store):
    folders = map(store.location, store.folders("game_sales"))
    return [store.spark.read.parquet(folder).count() for folder in folders]


def test_correction_writes_scale_with_batch_size(spark, corrected, monkeypatch):
    monkeypatch.setattr(runner, "MERGE_EVERY", 6)
    store, apply_corrections = corrected
    expected = apply_corrections(range(8))
    assert count_fact_rows_written(store) == [14, 4, 4]
    sales_df = TableStore(spark, store.root).star().game_sales
    assert sorted(sales_df.select("game_id", "units_sold").collect()) == expected

    store.publish_as("corrected")
    expected = apply_corrections([8])
    published_df = spark.sql("SELECT game_id, units_sold FROM corrected.game_sales")
    assert sorted(published_df.collect()) == expected
    assert count_fact_rows_written(store) == [14, 4, 4, 4]


def test_published_sales_are_deduplicated_after_each_correction_batch(
    spark, corrected, monkeypatch
):
    monkeypatch.setattr(runner, "MERGE_EVERY", 4)
    store, apply_corrections = corrected
    store.publish_as("live")
    original_dtypes = spark.table("live.game_sales").dtypes
    for batch_id, expected_counts in enumerate([[4], [4, 4], [4, 4, 4], [10]]):
        expected = apply_corrections([batch_id])
        reader_session = spark.newSession()
        assert count_fact_rows_written(store) == expected_counts
        assert reader_session.table("live.game_sales").dtypes == original_dtypes
        for name in ("game_sales", "sales_by_game", "sales_by_market"):
            published_df = reader_session.sql(
                f"SELECT game_id, units_sold FROM live.{name}"
            )
            assert sorted(published_df.collect()) == expected
        other_month_df = reader_session.table("live.sales_by_game").where(
            "sale_month = DATE '2024-02-01'"
        )
        assert not any("sale_month=" in file for file in other_month_df.inputFiles())

    store.start_over({})
    assert spark.catalog.getTable("live.game_sales").tableType == "EXTERNAL"
    assert (
        spark.table("live.game_sales").isEmpty()
        and spark.table("live.sales_by_game").isEmpty()
    )


def test_scores_are_written_incrementally_and_compacted_later(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MERGE_EVERY", 6)
    for batch_id in range(8):
        rows = [
            review(100 * batch_id + n, 5 * batch_id + n, batch_id, batch_id, 10)
            for n in range(10)
        ]
        write_file(
            tmp_path / "app_reviews.parquet" / f"{batch_id}.parquet",
            "app_reviews",
            rows,
        )
        store = TableStore(spark, tmp_path / "store")
        responses_df = stream_table(spark, str(tmp_path), "app_reviews")
        reviews.stream_review_scores(store, responses_df).awaitTermination()
    row_counts = [
        store.read(reviews.SCORES_TABLE, [f]).count()
        for f in store.folders(reviews.SCORES_TABLE)
    ]
    assert row_counts == [35, 10, 10]
    scores = (
        reviews.get_current_scores(store)
        .select("appid", "positive_review_pct")
        .collect()
    )
    assert sorted(scores) == [(appid, 10 * min(appid // 5, 7)) for appid in range(45)]


def test_review_scores(run_in_steps, awkward_folder):
    store = run_in_steps(
        reviews.stream_review_scores, make_out_of_order_batches("app_reviews")
    )
    result_df = reviews.compute_score_changes(
        reviews.get_current_scores(store), store.read("games")
    )
    assert_matches_sql(
        result_df,
        connect_duckdb(awkward_folder),
        render_statement("stream_review_scores"),
    )


def test_response_pairs(run_in_steps, awkward_folder):
    batches_by_source = make_out_of_order_batches(
        "app_details"
    ) | make_out_of_order_batches("app_reviews")
    result_df = reviews.read_response_pairs(
        run_in_steps(reviews.stream_response_pairs, batches_by_source)
    )
    assert_matches_sql(
        result_df,
        connect_duckdb(awkward_folder),
        render_statement("stream_pair_responses"),
    )


def test_committed_batch_is_skipped_on_replay(
    spark, store, awkward_folder, monkeypatch
):
    original_commit = TableStore.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped before Spark could record the batch")

    def run_stream():
        responses_df = stream_table(spark, awkward_folder, "app_reviews")
        reviews.stream_review_scores(
            TableStore(spark, store.root), responses_df
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", commit_then_fail)
        run_stream()
    folders = TableStore(spark, store.root).folders(reviews.SCORES_TABLE)
    run_stream()
    assert (
        folders
        and TableStore(spark, store.root).folders(reviews.SCORES_TABLE) == folders
    )


def test_catalog_stream_loads_games_in_single_batch(spark, awkward_folder):
    games_df = streams.stream_catalog_ingest(spark, awkward_folder)
    assert_matches_sql(
        games_df.drop("game_id"), connect_duckdb(awkward_folder), LOADED_GAMES_SQL
    )
    ids = [row.game_id for row in games_df.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > LARGE_ID


def test_late_arriving_earlier_response_rebuilds_game(run_in_steps, tmp_path):
    batches = [
        [
            make_details_response(1, 8, 30, name="Late", genres=["Indie", "Kept"]),
            make_details_response(2, 9, 5, genres=["Kept"]),
        ],
        [
            make_details_response(3, 7, 9, name="Other"),
            make_details_response(4, 9, 6, name="Newer"),
            make_details_response(5, 1, name="Given"),
        ],
        [
            make_details_response(
                6,
                8,
                10,
                name="Early",
                genres=["Kept", "Fresh"],
                publishers=["First Ltd"],
            )
        ],
    ]
    input_tables = {"games": [(40, 1, "As given")], "app_details": sum(batches, [])}
    folder = write_tables(tmp_path / "given", input_tables)
    store = run_in_steps(catalog.stream_catalog, {"app_details": batches}, folder)

    star = store.star()
    new_games_df = with_studio_names(
        star, star.games.join(store.read(catalog.ORIGINS_TABLE), "game_id")
    )
    expected_columns = connect_duckdb(folder).sql(LOADED_GAMES_SQL).columns
    assert_matches_sql(
        new_games_df.select(expected_columns), connect_duckdb(folder), LOADED_GAMES_SQL
    )
    titles = sorted(star.games.select("game_id", "title").collect())
    assert titles == [(40, "As given"), (41, "Early"), (42, "Some Game"), (43, "Other")]
    game_genres_df = with_names(star.game_genres, star, "genre").select(
        "game_id", "genre"
    )
    assert sorted(game_genres_df.collect()) == [
        (41, "Fresh"),
        (41, "Kept"),
        (42, "Kept"),
    ]
    assert sorted(row.name for row in star.publishers.collect()) == [
        "First Ltd",
        "Unknown",
    ]
