import shutil
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from playledger import TableStore
from playledger.operators.measures import slice_by_dimensions
from playledger.plans import dashboard
from playledger.sources import scratch
from playledger.sources.editions import ConcurrentWriteError
from playledger.sources.layout import read_sales_between, write_sales_layout
from playledger.sources.store import Append, Replace
from tests.samples import make_dataframe


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(
        {"a": Replace(spark.range(1)), "b": Replace(spark.range(2))}, {"step": 1}
    )
    failing_df = spark.range(3).selectExpr("CAST(raise_error('lost') AS bigint) AS id")
    with pytest.raises(Exception, match="lost"):
        store.commit(
            {"a": Append(spark.range(5, 6)), "b": Replace(failing_df)}, {"step": 2}
        )

    reopened = TableStore(spark, tmp_path)
    assert (ids(reopened.read("a")), ids(reopened.read("b"))) == ([0], [0, 1])
    assert reopened.notes == store.notes == {"step": 1}
    reopened.commit({"a": Append(spark.range(5, 6))})
    assert ids(TableStore(spark, tmp_path).read("a")) == [0, 5]


def test_snapshot_is_isolated_from_later_commits(store):
    snapshot = store.star()
    store.commit({"games": Replace(store.read("games").where("game_id = 1"))})
    assert ids(snapshot.games) == [1, 2, 3, 4, 5]
    assert ids(store.star().games) == [1]


def test_stale_writer_raises_concurrent_write_error(spark, store):
    stale_store = TableStore(spark, store.root)
    store.commit({}, {"first": True})
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit({}, {"second": True})


def test_compacted_store_is_relocatable(spark, tmp_path):
    store = TableStore(spark, tmp_path / "here")
    store.declare("a", "id bigint")
    store.commit({"a": Append(spark.range(2))})
    store.commit({"a": Append(spark.range(2, 3).selectExpr("'new' AS note", "id"))})
    store.compact("a")
    copied_store = TableStore(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "there")
    )
    assert len(copied_store.folders("a")) == 1
    assert all("/there/" in file for file in copied_store.read("a").inputFiles())
    assert dict(copied_store.read("a").collect()) == {0: None, 1: None, 2: "new"}


def test_finds_folders_containing_matching_keys(spark, store):
    store.declare("a", "id bigint")
    for start in (0, 10, 20):
        store.commit({"a": Append(spark.range(start, start + 2))})
    assert store.folders_holding("a", spark.range(11, 15)) == store.folders("a")[1:2]


def corrupt_other_month_partitions(store, *months):
    """Corrupt the sales files outside the given months so that any job reading one fails."""
    for file in store.read("game_sales").inputFiles():
        if not any(f"sale_month={month}-01/" in file for month in months):
            Path(unquote(urlsplit(file).path)).write_bytes(b"spoiled on purpose")


def test_date_range_read_prunes_month_partitions(store):
    write_sales_layout(store, store.read("game_sales"))
    write_sales_layout(store, store.read("game_sales"))
    assert ids(store.read("game_sales")) == [1, 2, 3, 4, 5, 6]
    corrupt_other_month_partitions(store, "2023-02", "2023-04")
    assert ids(read_sales_between(store, date(2023, 2, 11), date(2023, 4, 1))) == [3, 4]


def test_read_is_pruned_to_partitions_of_given_rows(spark, store):
    write_sales_layout(store, store.read("game_sales"))
    new_sales_df = make_dataframe(
        spark, "game_sales", [(7, 1, 1, 1, "2023-02-01", 1, "5")]
    )
    store.commit({"game_sales": Append(new_sales_df)})
    february_ids = ids(
        store.read("game_sales").where("trunc(sale_date, 'month') = '2023-02-01'")
    )
    corrupt_other_month_partitions(store, "2023-02")
    assert ids(store.read_for("game_sales", new_sales_df)) == february_ids
    assert ids(store.read_for("game_sales", new_sales_df.limit(0))) == []
    assert (
        ids(
            store.read_for(
                "game_sales", new_sales_df.selectExpr("date(NULL) AS sale_date")
            )
        )
        == []
    )
    matching_folders = store.folders_holding(
        "game_sales", new_sales_df.select("sale_id"), placed_like=new_sales_df
    )
    assert matching_folders == store.folders("game_sales")[-1:]


def test_reports_prune_month_partitions_across_commits(
    spark, store, tmp_path, monkeypatch
):
    write_sales_layout(store, store.read("game_sales"))
    new_sales_df = make_dataframe(
        spark, "game_sales", [(7, 1, 1, 1, "2023-02-01", 1, "5")]
    )
    store.commit({"game_sales": Append(new_sales_df)})
    february_filter = {"calendar": "year = 2023 AND month_name = 'fevereiro'"}

    # Monthly growth needs the previous month, and the genre chart ignores filters.
    corrupt_other_month_partitions(store, "2023-01", "2023-02")
    monkeypatch.delitem(dashboard.VISUALS, "genre_revenue")
    visuals_df = dashboard.refresh_dashboard(
        store.star(), TableStore(spark, tmp_path / "out"), february_filter
    )
    assert visuals_df.where("visual = 'total_revenue'").first().revenue_total == 105

    corrupt_other_month_partitions(store, "2023-02")
    by_title_df = slice_by_dimensions(
        store.star(), ["total_revenue"], ["title"], february_filter
    )
    assert dict(by_title_df.collect()) == {"Alpha": 55, "Beta": 50}


def test_partition_files_are_sorted_by_game_platform_and_country(spark, store, awkward):
    write_sales_layout(store, awkward.game_sales)
    for file in store.read("game_sales").inputFiles():
        rows = spark.read.parquet(file.replace("%20", " ")).collect()
        keys = [(row.game_id, row.platform_id, row.country_id) for row in rows]
        assert keys == sorted(keys)


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "someone else's").touch()
    with scratch.ScratchSpace(session) as scratch_space:
        file = Path(
            urlsplit(scratch_space.materialize(session.range(3)).inputFiles()[0]).path
        )
        assert tmp_path in file.parents
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_temp_folder_allocation_fails_on_cluster_without_shared_folder(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.playledger.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.allocate_temp_folder(spark)
