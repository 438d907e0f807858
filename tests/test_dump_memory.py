"""Per-task memory for dump export and restore must not grow with warehouse size."""

import pytest
from pyspark.sql.functions import col

from playledger import TableStore
from playledger.operators.joins import BROADCAST_LIMIT_SETTING
from playledger.plans.setup import restore_from_dump
from playledger.schema import GENRES
from playledger.sources import dump, dump_reader
from playledger.sources.scratch import ScratchSpace
from tests.samples import make_star


@pytest.fixture
def many_genres(spark, monkeypatch):
    monkeypatch.setattr(dump, "ROWS_PER_SORT", 100)
    return make_star(
        spark, genres=[(genre_id, str(genre_id)) for genre_id in range(2410)]
    )


def count_rows_per_file(spark, dump_path):
    tuples = spark.read.text(dump_path).where(col("value").startswith("("))
    return [
        row["count"] for row in tuples.groupBy("_metadata.file_path").count().collect()
    ]


def test_large_dump_is_split_across_files_without_changing_statements(
    spark, many_genres, tmp_path
):
    dump_path = dump.export_insert_dump(many_genres, tmp_path, chunk_rows=50)
    assert max(count_rows_per_file(spark, dump_path)) == 100
    tuples = [f"({genre_id}, '{genre_id}')" for genre_id in range(2410)]
    bodies = (",\n".join(tuples[start : start + 50]) for start in range(0, 2410, 50))
    expected = [
        f"INSERT INTO genres (genre_id, name) VALUES\n{body};" for body in bodies
    ]
    actual_df = dump_reader.read_dump_statements(spark, dump_path).select(
        "chunk_no", "statement"
    )
    assert sorted(actual_df.collect()) == list(enumerate(expected, 1))


def test_statements_are_numbered_without_sorting_their_texts(
    spark, small, tmp_path, capsys
):
    dump_reader.read_dump_statements(
        spark, dump.export_insert_dump(small, tmp_path)
    ).explain()
    assert "Sort" not in capsys.readouterr().out


def test_restores_all_rows_from_many_small_files(spark, many_genres, tmp_path):
    dump_path = dump.export_insert_dump(many_genres, tmp_path / "dump", chunk_rows=50)
    assert len(count_rows_per_file(spark, dump_path)) == 25
    store = TableStore(spark, tmp_path / "restored")
    restore_from_dump(store, dump_path)
    assert sorted(store.read("genres").collect()) == sorted(
        many_genres.genres.collect()
    )


@pytest.mark.parametrize("limit", [-1, 2**24])
def test_restores_strings_containing_insert_prefix_without_sorting(
    spark, tmp_path, monkeypatch, capsys, limit
):
    # Include synthetic multiline names whose lines start like INSERT statements.
    names = {genre_id: str(genre_id) for genre_id in range(200)}
    names |= {7: "a\nINSERT INTO b", 8: "\nINSERT INTO c" * 300, 199: "d\nINSERT INTO "}
    prefix = dump.build_insert_prefix(GENRES)
    (tmp_path / "all.sql").write_text(
        "".join(f"{prefix}({n}, '{names[n]}');\n" for n in names)
    )
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    original_materialize = ScratchSpace.materialize

    def explain_and_materialize(scratch, df, *args):
        df.explain()
        return original_materialize(scratch, df, *args)

    monkeypatch.setattr(ScratchSpace, "materialize", explain_and_materialize)
    store = TableStore(session, tmp_path / "restored")
    restore_from_dump(store, tmp_path / "all.sql")
    assert sorted(store.read("genres").collect()) == sorted(names.items())
    plans = capsys.readouterr().out
    assert "collect_list" in plans and "Sort" not in plans
