"""Round-trip tests: every warehouse export format must preserve the data exactly."""

import random
import shutil
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pytest

from playledger import TableStore, read_star
from playledger.plans.setup import restore_from_dump
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources import dump_reader, portable
from playledger.sources.dump import build_dump_statements, export_insert_dump
from playledger.sources.dump_reader import MalformedDumpError
from tests.compare import connect_duckdb, sort_rows, collect_rows
from tests.samples import make_star


def assert_same_tables(actual, expected):
    for table in WAREHOUSE_TABLES:
        actual_df = actual[table.name]
        expected_df = expected[table.name]
        assert actual_df.dtypes == expected_df.dtypes
        assert sort_rows(collect_rows(actual_df)) == sort_rows(
            collect_rows(expected_df)
        )


def read_dump_text(dump_uri):
    part_files = sorted(Path(urlsplit(dump_uri).path).glob("part-*"))
    return b"".join(path.read_bytes() for path in part_files).decode()


@pytest.fixture(scope="module")
def awkward_dump(awkward, tmp_path_factory):
    return read_dump_text(
        export_insert_dump(awkward, tmp_path_factory.mktemp("dump"), chunk_rows=7)
    )


@pytest.fixture(scope="module")
def small_dump(small, tmp_path_factory):
    return read_dump_text(
        export_insert_dump(small, tmp_path_factory.mktemp("dump"), chunk_rows=4)
    )


def test_dump_writes_500_row_chunks_and_skips_empty_tables(spark):
    star = make_star(
        spark, genres=[(genre_id, str(genre_id)) for genre_id in range(1001)]
    )
    statements_df = build_dump_statements(star).select(
        "table_name", "chunk_no", "row_count"
    )
    assert statements_df.collect() == [
        ("genres", 1, 500),
        ("genres", 2, 500),
        ("genres", 3, 1),
    ]


def test_sorted_part_files_list_parent_tables_before_child_tables(small_dump):
    assert small_dump.startswith(
        "-- publishers (3 rows)\n"
        "INSERT INTO publishers (publisher_id, name, country, founded_year) VALUES\n"
        "(1, 'Acme', NULL, NULL),\n(2, 'Bolt', NULL, NULL),\n(3, 'Cove', NULL, NULL);\n"
    )
    table_names = [
        line.split()[1] for line in small_dump.splitlines() if line.startswith("--")
    ]
    assert table_names == [table.name for table in WAREHOUSE_TABLES]


def test_dump_loads_into_duckdb(awkward_dump, awkward_folder):
    target_conn = duckdb.connect()
    source_conn = connect_duckdb(awkward_folder)
    for table in WAREHOUSE_TABLES:
        target_conn.execute(
            f"CREATE TABLE {table.name} ({table.ddl.replace('_ntz', '')})"
        )
    target_conn.execute(awkward_dump)
    for table in WAREHOUSE_TABLES:
        query = f"FROM {table.name} ORDER BY ALL"
        assert target_conn.sql(query).fetchall() == source_conn.sql(query).fetchall()


def test_restores_single_file_across_multiple_input_splits(
    spark, awkward, awkward_dump, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    dump_path = tmp_path / "all.sql"
    dump_path.write_bytes(f"-- A heading.\n\n{awkward_dump}\n".encode())
    store = TableStore(session, tmp_path / "restored")
    restore_from_dump(store, dump_path)
    assert store.read("genres").count() == 6
    assert_same_tables(store.star(), awkward)


def test_random_text_round_trips_through_dump_and_csv_snapshot(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        *"'\"\\\n\r\t ,;()#",
        "\nINSERT INTO ",
        "NULL",
        "--",
        "),\n(",
        "::date",
        "é",
        "\0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    star = make_star(
        spark, developers=[(n, t, texts[-n] or None) for n, t in enumerate(texts)]
    )
    expected = collect_rows(star.developers)

    store = TableStore(spark, tmp_path / "restored")
    restore_from_dump(store, export_insert_dump(star, tmp_path / "dump", chunk_rows=5))
    assert sorted(collect_rows(store.read("developers"))) == expected
    portable.export_portable_snapshot(star, tmp_path / "snapshot", "csv")
    snapshot = portable.read_portable_snapshot(spark, tmp_path / "snapshot")
    assert sorted(collect_rows(snapshot.developers)) == expected


def test_export_overwrites_previous_dump(spark, small, awkward, tmp_path):
    export_insert_dump(awkward, tmp_path / "dump")
    export_insert_dump(small, tmp_path / "dump")
    store = TableStore(spark, tmp_path / "restored")
    restore_from_dump(store, tmp_path / "dump")
    assert_same_tables(store.star(), small)


def test_restore_rejects_uncommitted_dump_or_missing_part_file(
    store, small, tmp_path, stop_at_commit
):
    with pytest.raises(stop_at_commit()):
        export_insert_dump(small, tmp_path / "dump")
    with pytest.raises(MalformedDumpError, match="files are missing"):
        restore_from_dump(store, tmp_path / "dump")

    dump_dir = Path(urlsplit(export_insert_dump(small, tmp_path / "dump")).path)
    ignore_last_part = shutil.ignore_patterns(max(dump_dir.glob("part-*")).name)
    shutil.copytree(
        dump_dir, tmp_path / "copy" / dump_dir.name, ignore=ignore_last_part
    )
    with pytest.raises(MalformedDumpError, match="files are missing"):
        restore_from_dump(store, tmp_path / "copy")


# Each function deliberately corrupts a valid dump.
DUMP_CORRUPTIONS = {
    "cut inside a tuple": lambda text: text[:-9],
    "cut before the semicolon": lambda text: text[:-2],
    "cut inside a text": lambda text: text[: text.index("Bolt")],
    "cut between statements": lambda text: text[: text.rindex("INSERT")],
    "value missing": lambda text: text.replace("(3, 'RPG')", "(3)"),
    "impossible date": lambda text: text.replace("2023-02-28", "2023-02-30"),
    "unknown table": lambda text: text.replace("INTO genres", "INTO moods"),
    "other statement": lambda text: text + "DELETE FROM games;\n",
}


@pytest.mark.parametrize("damage", DUMP_CORRUPTIONS)
def test_restore_rejects_corrupt_dump_without_commit(
    spark, store, small_dump, tmp_path, damage
):
    dump_path = tmp_path / "damaged.sql"
    dump_path.write_text(DUMP_CORRUPTIONS[damage](small_dump))
    folders_before = store.folders("publishers")
    with pytest.raises(Exception, match="malformed dump"):
        restore_from_dump(store, dump_path)
    assert TableStore(spark, store.root).folders("publishers") == folders_before


@pytest.mark.parametrize("quotes, complaint", [(1, "never closed"), (2, "runs on")])
def test_unclosed_quotes_raise_before_fragments_are_reassembled(
    store, tmp_path, monkeypatch, quotes, complaint
):
    # Deliberately omit a closing quote from the first statement, and from the last if quotes == 2.
    valid_sql = "INSERT INTO genres (genre_id, name) VALUES\n(1, 'Action');\n"
    invalid_sql = valid_sql.replace("n')", "n)")
    (tmp_path / "large.sql").write_text(
        invalid_sql + valid_sql * 20_000 + invalid_sql * (quotes - 1)
    )
    monkeypatch.setattr(dump_reader, "_MAX_REJOINED_BYTES", 100_000)
    with pytest.raises(MalformedDumpError, match=complaint):
        restore_from_dump(store, tmp_path / "large.sql")


def test_dump_plan_has_single_shuffle(spark, data_dir, capsys):
    build_dump_statements(read_star(spark, str(data_dir / "sf0.001"))).explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1


@pytest.mark.parametrize("file_format", portable.FORMATS)
def test_snapshot_overwrites_previous_export_and_round_trips(
    spark, small, awkward, tmp_path, file_format
):
    star = awkward.replace(game_genres=awkward.game_genres.limit(0))
    portable.export_portable_snapshot(small, tmp_path)
    portable.export_portable_snapshot(star, tmp_path, file_format)
    snapshot = portable.read_portable_snapshot(spark, tmp_path)
    assert_same_tables(
        snapshot,
        {t.name: portable.to_portable(star[t.name], t) for t in WAREHOUSE_TABLES},
    )
    assert {
        dtype for t in WAREHOUSE_TABLES for _, dtype in snapshot[t.name].dtypes
    } == {
        "bigint",
        "double",
        "string",
    }
