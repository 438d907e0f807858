"""Catalog loads run repeatedly, so they must not collect the stored catalog to the driver."""

import pytest

from playledger import read_star
from playledger.operators import catalog
from playledger.operators.joins import BROADCAST_LIMIT_SETTING
from playledger.plans.catalog_load import compute_catalog_additions
from playledger.sources.responses import parse_app_details, parse_review_summaries
from playledger.sources.scratch import ScratchSpace
from playledger.sources.tables import read_table
from tests.compare import sort_rows, collect_rows


@pytest.fixture
def load(data_dir, capsys):
    def collect_rows_and_plans(session):
        dataset_dir = str(data_dir / "sf0.001")
        star = read_star(session, dataset_dir)
        details = parse_app_details(read_table(session, dataset_dir, "app_details"))
        reviews = parse_review_summaries(
            read_table(session, dataset_dir, "app_reviews")
        )
        apps = catalog.filter_new_games(
            catalog.select_loadable_apps(details), star.games
        )
        apps = catalog.attach_review_scores(apps, reviews)
        with ScratchSpace(session) as scratch:
            additions = compute_catalog_additions(
                star, scratch.materialize(apps), scratch
            ).rows
            for df in (apps, *additions.values()):
                df.explain()
            rows = {
                name: sort_rows(collect_rows(new_df.drop("created_at")))
                for name, new_df in additions.items()
            }
        return rows, capsys.readouterr().out

    return collect_rows_and_plans


def test_catalog_over_broadcast_limit_uses_sort_merge_join_with_same_results(
    spark, load
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    rows, plans = load(session)
    for key in ("appid", "publisher", "developer", "game_id"):
        assert (
            f"SortMergeJoin [{key}#" in plans
            and f"BroadcastHashJoin [{key}#" not in plans
        )
    assert rows["games"] and rows == load(spark)[0]
