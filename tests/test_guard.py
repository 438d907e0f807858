"""GuardedStore must commit a batch atomically or reject it and report the invalid rows."""

import pytest

from playledger import TableStore
from playledger.plans.catalog_load import ingest_catalog
from playledger.plans.guarded import (
    GuardedStore,
    ViolationCounts,
    ConstraintViolationError,
)
from playledger.plans.setup import restore_from_dump
from playledger.sources.store import Append
from playledger.sources.tables import create_local_dataframe
from tests.samples import SMALL_DATASET, make_dataframe, write_tables
from tests.test_store import ids


@pytest.fixture
def guarded(spark, store):
    return GuardedStore(spark, store.root)


def reasons(store, table_name):
    return sorted(
        (row[0] or 0, row.reasons) for row in store.refusals.read(table_name).collect()
    )


def test_reports_all_constraint_violations_and_rejects_batch(spark, guarded):
    games = [
        (5, None, "Taken id"),
        (6, 100, "Taken app"),
        (7, 700, None),
        (8, 700, "Same app"),
    ]
    games += [
        (9, None, "x" * 256),
        (None, None, "No id"),
        (None, None, "No id"),
        (10, None, ""),
    ]
    assert guarded.offer("games", make_dataframe(spark, "games", games)) == (
        8,
        ViolationCounts(4, 4),
    )
    assert reasons(guarded, "games") == [
        *[(0, "game_id:not_null")] * 2,
        (5, "game_id:unique"),
        (6, "store_appid:unique"),
        (7, "title:not_null,store_appid:unique"),
        (8, "store_appid:unique"),
        (9, "title:max_length"),
    ]
    game_genres_df = make_dataframe(
        spark, "game_genres", [(1, 1), (1, 7), (9, 9), (9, 9)]
    )
    assert guarded.offer("game_genres", game_genres_df) == (4, ViolationCounts(0, 3))
    assert ids(TableStore(spark, guarded.root).read("games")) == [1, 2, 3, 4, 5]


def test_valid_rows_load_with_defaults_and_orphan_keys_after_failed_commit(
    spark, guarded, stop_at_commit
):
    batch_df = create_local_dataframe(
        spark, [(6, "Alpha", 99)], "game_id int, title string, publisher_id int"
    )
    with pytest.raises(stop_at_commit()):
        guarded.offer("games", batch_df)
    assert guarded.offer("games", batch_df) == (1, ViolationCounts(0, 0))
    inserted = (
        TableStore(spark, guarded.root).read("games").where("game_id = 6").first()
    )
    assert (inserted.publisher_id, inserted.is_indie) == (
        99,
        False,
    ) and inserted.created_at
    genres_df = make_dataframe(spark, "genres", [(20, "action"), (21, "Action ")])
    assert guarded.offer("genres", genres_df) == (2, ViolationCounts(0, 0))
    with pytest.raises(PermissionError, match="GuardedStore"):
        TableStore(spark, guarded.root).commit({"genres": Append(genres_df)})


def test_adopt_and_restore_enforce_constraints(spark, guarded, tmp_path):
    input_dir = write_tables(
        tmp_path / "given", {"genres": [*SMALL_DATASET["genres"], (1, None)]}
    )
    with pytest.raises(ConstraintViolationError):
        guarded.adopt(input_dir, ["genres"])
    key_violation = "genre_id:unique"
    assert reasons(guarded, "genres") == [
        (1, key_violation),
        (1, f"name:not_null,{key_violation}"),
    ]

    dump_path = tmp_path / "repeated.sql"
    dump_path.write_text(
        "INSERT INTO genres (genre_id, name) VALUES\n(1, 'Same'),\n(2, 'Same');\n"
    )
    with pytest.raises(ConstraintViolationError):
        restore_from_dump(guarded, dump_path)
    assert reasons(guarded, "genres") == [(1, "name:unique"), (2, "name:unique")]
    for store in (guarded, TableStore(spark, guarded.root)):
        assert ids(store.read("genres")) == [1, 3, 7, 12]
