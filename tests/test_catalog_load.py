from datetime import date
from decimal import Decimal

import pytest

from playledger import TableStore
from playledger.operators.catalog import build_dimension_rows, find_missing_members
from playledger.operators.quality import find_constraint_violations
from playledger.plans.catalog_load import (
    CATALOG_TABLES,
    LoadCounts,
    cascade_delete,
    ingest_catalog,
    ingest_catalog_daily,
)
from playledger.plans.catalog_merge import MERGED_TABLES, merge_duplicates
from playledger.schema import DEVELOPERS, WAREHOUSE_TABLES
from playledger.sources.tables import create_local_dataframe
from tests.compare import sort_rows, collect_simplified_rows
from tests.samples import make_details_response, make_dataframe, review, write_tables

SECONDS_PER_DAY = 86_400

# Synthetic responses: an existing app with a new price, a DLC, two new games and a failed request.
DETAILS = [
    make_details_response(1, 100, name="Alpha", cents=100, publishers=["Never Added"]),
    make_details_response(
        2, 300, type="dlc", publishers=["Never Added"], genres=["Never Added"]
    ),
    make_details_response(
        3,
        700,
        name="\t Gamma\n",
        publishers=["Zed", "Bolt"],
        genres=["Indie", "Indie", "Casual"],
    ),
    make_details_response(
        4,
        600,
        SECONDS_PER_DAY,
        name="Foxtrot",
        publishers=["Acme "],
        cents=5999,
        released="9 Dec, 2020",
    ),
    (5, 600, 0, 429, None),
    make_details_response(6, 700, SECONDS_PER_DAY, name="Gamma renamed"),
]
REVIEWS = [review(1, 700, 1, 0, 0), review(2, 700, 2, 2, 3), review(3, 600, 3, 1, 1)]


@pytest.fixture
def logs(spark):
    return make_dataframe(spark, "app_details", DETAILS + DETAILS[2:3]), make_dataframe(
        spark, "app_reviews", REVIEWS
    )


def collect_catalog_tables(store):
    return {name: sort_rows(store.read(name).collect()) for name in CATALOG_TABLES}


def assert_constraints_hold(store):
    assert (
        find_constraint_violations(
            {t.name: store.read(t.name) for t in WAREHOUSE_TABLES}
        ).collect()
        == []
    )


def test_catalog_load_is_atomic_and_idempotent(spark, store, logs, stop_at_commit):
    before = collect_catalog_tables(store)
    with pytest.raises(stop_at_commit()):
        ingest_catalog(store, *logs)
    store = TableStore(spark, store.root)
    assert collect_catalog_tables(store) == before

    assert ingest_catalog(store, *logs) == LoadCounts(inserted=2, skipped=2)
    after = collect_catalog_tables(store)
    inserted = {
        name: [row for row in rows if row not in before[name]]
        for name, rows in after.items()
    }
    assert all(after[name] == before[name] + inserted[name] for name in after)
    assert [row[:-1] for row in inserted["games"]] == [
        (
            6,
            600,
            "Foxtrot",
            4,
            2,
            date(2020, 12, 9),
            Decimal("59.99"),
            Decimal("100"),
            False,
        ),
        (7, 700, "Gamma", 5, 2, None, Decimal("0"), Decimal("66.67"), True),
    ]
    assert all(row[-1] is not None for row in inserted["games"])
    assert inserted["publishers"] == [(4, "Acme ", None, None), (5, "Zed", None, None)]
    assert inserted["developers"] == [(2, "Unknown", None)]
    assert inserted["genres"] == [(13, "Casual")]
    assert inserted["game_genres"] == [(7, 12), (7, 13)]
    assert_constraints_hold(store)

    assert ingest_catalog(store, *logs) == LoadCounts(inserted=0, skipped=4)
    assert collect_catalog_tables(store) == after


def test_daily_runs_resume_after_failed_commit(spark, store, logs, stop_at_commit):
    with pytest.raises(stop_at_commit(2)):
        ingest_catalog_daily(store, *logs)
    store = TableStore(spark, store.root)
    expected = [(date(2026, 2, 2), 4, 1, 3, 6, 6), (date(2026, 2, 3), 2, 1, 1, 7, 7)]
    assert store.read("catalog_runs").collect() == expected[:1]
    for _ in range(2):
        assert sorted(ingest_catalog_daily(store, *logs).collect()) == expected
    games = (
        store.read("games")
        .where("game_id > 5")
        .select("game_id", "title", "positive_review_pct")
    )
    assert sorted(games.collect()) == [
        (6, "Gamma", Decimal("66.67")),
        (7, "Foxtrot", None),
    ]


@pytest.mark.parametrize(
    "later", ["true", "response_id > 2"], ids=["whole log", "only the rest"]
)
def test_late_arriving_responses_update_their_daily_run(store, logs, later):
    all_details, reviews = logs
    initial_runs = ingest_catalog_daily(
        store, all_details.where("response_id <= 2"), reviews
    )
    assert initial_runs.collect() == [(date(2026, 2, 2), 2, 0, 2, 5, 5)]
    runs = ingest_catalog_daily(store, all_details.where(later), reviews)
    expected = [(date(2026, 2, 2), 4, 1, 3, 6, 6), (date(2026, 2, 3), 2, 1, 1, 7, 7)]
    assert sorted(runs.collect()) == expected

    late_details = make_dataframe(
        store.spark, "app_details", [make_details_response(7, 800, name="Straggler")]
    )
    runs = ingest_catalog_daily(store, late_details, reviews)
    assert sorted(runs.collect()) == [(date(2026, 2, 2), 5, 2, 3, 8, 8), expected[1]]


def test_merge_duplicates_is_atomic_and_idempotent(spark, tmp_path, stop_at_commit):
    sale = (1, 1, "2024-01-01", 1)
    tables = {
        "publishers": [
            (1, "Éclair"),
            (2, " éCLAIR "),
            (3, "Éclair\t"),
            (4, "unknown "),
            (5, "Unknown"),
        ],
        "developers": [(7, "Dune"), (8, "DUNE")],
        "games": [(1, None, "Go", 2, 8), (2, None, "go ", 1, 9), (3, None, "Go", 3, 7)]
        + [
            (4, None, "Go", 4),
            (5, None, "Go", 5),
            (6, None, "Go", 99),
            (7, None, "Go", 99),
        ],
        "game_genres": [(1, 1), (2, 1), (2, 3), (50, 1)],
        "game_sales": [
            (1, 1, *sale, "1"),
            (2, 2, *sale, "2"),
            (3, 5, *sale, "4"),
            (4, 50, *sale, "8"),
        ],
    }
    store = TableStore(spark, tmp_path / "store")
    store.adopt(write_tables(tmp_path, tables), MERGED_TABLES)
    with pytest.raises(stop_at_commit()):
        merge_duplicates(store)
    assert TableStore(spark, store.root).read("publishers").count() == 5

    merged = [
        row
        for row in sorted(collect_simplified_rows(merge_duplicates(store)))
        if row[3] > 1
    ]
    assert merged == [
        *(("developers", member, 7, 2, 2, 3) for member in (7, 8)),
        *(("games", member, 1, 2, 2, 3) for member in (1, 2)),
        *(("publishers", member, 1, 2, 2, 3) for member in (1, 2)),
        *(("publishers", member, 4, 2, 1, 4) for member in (4, 5)),
    ]
    after = {name: sort_rows(store.read(name).collect()) for name in store.table_names}
    assert [(game[0], *game[3:5]) for game in after["games"]][:4] == [
        (1, 1, 7),
        (3, 3, 7),
        (4, 4, None),
        (5, 4, None),
    ]
    assert after["game_genres"] == [(1, 1), (1, 3), (50, 1)]
    assert [row[:2] for row in after["game_sales"]] == [(1, 1), (2, 1), (3, 5), (4, 50)]
    assert len(after["retired_ids"]) == 4
    merge_duplicates(store)
    assert {name: sort_rows(store.read(name).collect()) for name in after} == after


def test_new_dimension_members_use_attributes_of_first_candidate(spark, small):
    candidates = [
        (3, "Reed", "Later"),
        (2, "Reed", "First"),
        (1, "Dune", "Ignored"),
        (4, "Moss", None),
    ]
    candidates = create_local_dataframe(
        spark, candidates, "seen int, name string, country string"
    )
    candidates = candidates.selectExpr("'developers' AS table_name", "*")
    new_members = build_dimension_rows(
        find_missing_members({"developers": small.developers}, candidates, ["seen"]),
        DEVELOPERS,
    )
    assert sorted(new_members.collect()) == [(2, "Reed", "First"), (3, "Moss", None)]


def test_delete_cascades_to_bridge_rows_and_keeps_games_with_sales(
    spark, store, stop_at_commit
):
    predicates = {"genres": "name = 'RPG'", "games": "game_id IN (2, 3, 5)"}
    before = collect_catalog_tables(store)
    with pytest.raises(stop_at_commit()):
        cascade_delete(store, **predicates)
    assert collect_catalog_tables(TableStore(spark, store.root)) == before

    assert sorted(cascade_delete(store, **predicates).collect()) == [
        ("games", 2, "refused", 1, 0, 2),
        ("games", 3, "refused", 1, 0, 0),
        ("games", 5, "deleted", 0, 1, 0),
        ("genres", 3, "deleted", 0, 2, 0),
    ]
    after = collect_catalog_tables(store)
    assert after["games"] == before["games"][:4]
    assert after["game_genres"] == [(1, 1), (2, 7), (2, 12)]
    assert_constraints_hold(store)
