"""Incrementally load games into the catalog from app details responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.catalog import (
    RESPONSE_ORDER,
    select_loadable_apps,
    filter_new_games,
)
from playledger.plans.catalog_load import compute_catalog_additions
from playledger.sources.responses import parse_app_details
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, TableChange, TableStore
from playledger.streaming.runner import start_stream

# Lineage table that records the source response of each streamed game.
ORIGINS_TABLE = "game_origins"
_ORIGIN_COLUMNS = ["appid", "game_id", "fetched_at", "response_id"]
_ORIGINS_DDL = "appid bigint, game_id bigint, fetched_at timestamp, response_id bigint"


def stream_catalog(
    store: TableStore, details: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Insert a game for each app missing from the catalog, using its earliest loadable response.

    If an earlier response arrives late, the game is rebuilt from that response and keeps its id;
    only the folders that contain it are rewritten. Games that were not inserted by this stream are
    never updated.
    """
    store.declare(ORIGINS_TABLE, _ORIGINS_DDL)

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        star = store.star()
        candidates = scratch.materialize(
            select_loadable_apps(parse_app_details(batch_df))
        )
        origins = store.read(ORIGINS_TABLE).selectExpr(
            "appid", "game_id", f"{RESPONSE_ORDER} AS origin"
        )
        updates = (
            candidates.join(origins, "appid")
            .where(f"{RESPONSE_ORDER} < origin")
            .drop("origin")
        )
        inserts = filter_new_games(candidates, star.games)
        apps = scratch.materialize(
            updates.unionByName(inserts, allowMissingColumns=True)
        )
        app_count, update_count = apps.selectExpr("count(*)", "count(game_id)").first()
        if not app_count:
            return {}

        updated_ids = apps.where("game_id IS NOT NULL").select("game_id")
        if update_count:
            star = star.replace(
                game_genres=star.game_genres.join(updated_ids, "game_id", "left_anti")
            )
        additions = compute_catalog_additions(star, apps, scratch)
        rows_by_table = {
            **additions.rows,
            ORIGINS_TABLE: additions.apps.select(_ORIGIN_COLUMNS),
        }
        changes = {name: Append(df) for name, df in rows_by_table.items()}
        for name in ("games", "game_genres", ORIGINS_TABLE) if update_count else ():
            folders = store.folders_holding(name, updated_ids)
            unchanged_rows = store.read(name, folders).join(
                updated_ids, "game_id", "left_anti"
            )
            changes[name] = Append(
                rows_by_table[name].unionByName(unchanged_rows), instead_of=folders
            )
        return changes

    return start_stream("catalog", details, store, process_batch, interval)
