"""Writing and publishing the fact table must not hold a fixed fraction of it in task memory."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import expr

from playledger import TableStore
from playledger.operators import frames
from playledger.operators.joins import BROADCAST_LIMIT_SETTING
from playledger.operators.quality import summarize_tables
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.store import PartitionLayout


def test_summarize_tables_aggregates_without_sorting(spark, capsys):
    tables = {"some": spark.range(5), "none": spark.range(0)}
    summary_df = summarize_tables(tables, "name", expr("sum(id) AS total"))
    assert summary_df.columns == ["name", "row_count", "total"]
    assert sorted(summary_df.collect()) == [("none", 0, None), ("some", 5, 10)]
    summary_df.explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "limit, join", [(-1, "ShuffledHashJoin"), (2**24, "BroadcastHashJoin")]
)
def test_denormalized_view_uses_hash_joins(
    spark, small_folder, tmp_path, capsys, limit, join
):
    session = spark.newSession()
    database = f"shop_{uuid4().hex}"
    session.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = TableStore(session, tmp_path)
    store.adopt(small_folder, [table.name for table in WAREHOUSE_TABLES])
    store.compact(*store.table_names)
    store.publish_as(database)
    try:
        session.table(f"{database}.vw_executive_summary").explain()
    finally:
        session.sql(f"DROP DATABASE {database} CASCADE")
    plan = capsys.readouterr().out
    assert all(
        f"{join} [{key}" in plan for key in ("game_id", "platform_id", "country_id")
    )


def test_large_partition_write_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SORT", 1000)
    location = str(tmp_path / "table")
    PartitionLayout("part", "1", ("id",)).write(spark.range(30_000), location)
    rows_per_file_df = (
        spark.read.parquet(location).groupBy("_metadata.file_path").count()
    )
    row_counts = [row["count"] for row in rows_per_file_df.collect()]
    assert sum(row_counts) == 30_000 and max(row_counts) < 1500
