"""Track title, publisher and price history (SCD Type 2); the catalog holds only initial values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playledger.operators import history
from playledger.operators.joins import lookup_join
from playledger.sources.responses import parse_app_details
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, TableStore

HISTORY_TABLE = "catalog_history"
OBSERVATIONS_TABLE = "catalog_sightings"

_TRACKED_COLUMNS_DDL = "title string, publisher string, price_cents bigint"
_OBSERVATIONS_DDL = (
    f"response_id bigint, appid bigint, fetched_at timestamp, {_TRACKED_COLUMNS_DDL}"
)
_HISTORY_DDL = (
    f"appid bigint, version_no int, {_TRACKED_COLUMNS_DDL}, responses bigint, "
    "valid_from timestamp, valid_to timestamp, fold_no int"
)
_MERGE_COUNT_KEY = "history_folds"
_VERSION_KEY = ["appid", "version_no"]


def merge_into_history(store: TableStore, details: DataFrame) -> None:
    """Merge landed responses into the stored history, regardless of batching or arrival order.

    A late-arriving response can split an existing version, so the tracked columns of every response
    are retained. Versions are rebuilt for apps with a new response. Only changed versions are
    written, and their previous rows are retracted. Responses that were already merged are ignored.
    """
    store.declare(OBSERVATIONS_TABLE, _OBSERVATIONS_DDL)
    store.declare(HISTORY_TABLE, _HISTORY_DDL)
    merge_no = store.notes.get(_MERGE_COUNT_KEY, 0) + 1
    with ScratchSpace(store.spark) as scratch:
        incoming = history.extract_observations(parse_app_details(details))
        new_observations = scratch.materialize(
            incoming.join(store.read(OBSERVATIONS_TABLE), "response_id", "left_anti")
        )
        affected_apps = scratch.materialize(new_observations.select("appid").distinct())
        stored_observations, stored_versions = scratch.materialize_all(
            {
                name: lookup_join(store.read(name), affected_apps, "appid", "semi")
                for name in (OBSERVATIONS_TABLE, HISTORY_TABLE)
            }
        ).values()
        rebuilt = history.build_versions(
            new_observations.unionByName(stored_observations)
        )
        changed = scratch.materialize(
            rebuilt.subtract(stored_versions.select(rebuilt.columns))
        )
        # A new response never merges two versions, so every stored version key still exists.
        outdated = stored_versions.join(changed, _VERSION_KEY, "left_semi").select(
            *_VERSION_KEY, "fold_no"
        )
        upserts = changed.withColumn("fold_no", lit(merge_no))
        changes = {
            OBSERVATIONS_TABLE: Append(new_observations),
            HISTORY_TABLE: Append(upserts, retracting=outdated),
        }
        store.commit(changes, {_MERGE_COUNT_KEY: merge_no})


def read_history_with_game_ids(store: TableStore, games: DataFrame) -> DataFrame:
    """Return the stored versions with each app's ``game_id``, or null if the app is not loaded."""
    versions = store.read(HISTORY_TABLE).drop("fold_no")
    game_ids = games.selectExpr("store_appid AS appid", "game_id")
    return lookup_join(versions, game_ids, "appid", "left", "version_no").select(
        *versions.columns, "game_id"
    )
