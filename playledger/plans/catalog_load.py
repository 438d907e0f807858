"""Jobs that change the catalog: loading new games, and deleting games or genres."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from playledger.functions.dates import to_utc_date
from playledger.operators import catalog
from playledger.operators.deletes import compute_delete_outcomes, apply_deletes
from playledger.operators.frames import WriteMetrics, union_all
from playledger.operators.numbering import assign_next_ids, compute_range_bounds
from playledger.schema import TABLES
from playledger.sources.responses import parse_app_details, parse_review_summaries
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, Replace, TableStore
from playledger.star import Star

log = logging.getLogger(__name__)

CATALOG_TABLES = ("publishers", "developers", "genres", "games", "game_genres")

# Lineage for each loaded game: its source response and the genre names in that response.
LOADED_APPS_TABLE = "loaded_apps"
_LOADED_APPS_DDL = "game_id bigint, response_id bigint, genres array<string>"

RUN_LOG_TABLE = "catalog_runs"
DELETE_LOG_TABLE = "delete_outcomes"
_RUN_LOG_DDL = (
    "run_date date, apps bigint, inserted bigint, skipped bigint, games_after bigint, "
    "last_game_id bigint"
)

# The details responses that the daily runs have already processed.
CONSUMED_RESPONSES_TABLE = "consumed_responses"
_CONSUMED_RESPONSES_DDL = "day date, response_id bigint, appid bigint"


@dataclass(frozen=True)
class LoadCounts:
    """Counts of the distinct apps that a load inserted and skipped."""

    inserted: int
    skipped: int


@dataclass(frozen=True)
class CatalogAdditions:
    """The apps to load with their ``game_id``, their count, and the new rows per catalog table."""

    count: int
    apps: DataFrame
    rows: dict[str, DataFrame]


def _assign_game_ids(
    apps: DataFrame, games: DataFrame, range_bounds: list[float]
) -> DataFrame:
    if "game_id" not in apps.columns:
        return assign_next_ids(apps, games, "game_id", ["appid"], range_bounds)
    assigned = _assign_game_ids(
        apps.where("game_id IS NULL").drop("game_id"), games, range_bounds
    )
    return assigned.unionByName(apps.where("game_id IS NOT NULL"))


def compute_catalog_additions(
    star: Star, apps: DataFrame, scratch: ScratchSpace
) -> CatalogAdditions:
    """Compute the rows that loading ``apps``, a materialized table, adds to the catalog.

    Apps that already have a ``game_id`` keep it. All new ids are assigned in app id order.
    """
    range_bounds = compute_range_bounds(apps, "appid")
    dimensions = {name: star[name] for name in ("publishers", "developers", "genres")}
    new_members = catalog.find_missing_members(
        dimensions,
        catalog.extract_member_names(apps),
        ["appid", "position"],
        range_bounds,
    )
    metrics = WriteMetrics(expr("count(*) AS apps"))
    with_ids = {
        "apps": metrics.watch(_assign_game_ids(apps, star.games, range_bounds)),
        "names": new_members,
    }
    apps, new_members = scratch.materialize_all(with_ids).values()
    new_rows = {
        name: catalog.build_dimension_rows(new_members, TABLES[name])
        for name in dimensions
    }
    updated_star = star.replace(
        **{name: star[name].union(df) for name, df in new_rows.items()}
    )
    new_rows["games"] = catalog.build_game_rows(updated_star, apps)
    new_rows["game_genres"] = catalog.build_genre_bridge(updated_star, apps)
    return CatalogAdditions(metrics.result().apps, apps, new_rows)


def _plan_load(
    store: TableStore,
    details: DataFrame,
    reviews: DataFrame | None,
    scratch: ScratchSpace,
) -> CatalogAdditions:
    store.declare(LOADED_APPS_TABLE, _LOADED_APPS_DDL)
    star = store.star()
    apps = catalog.filter_new_games(catalog.select_loadable_apps(details), star.games)
    if reviews is not None:
        apps = catalog.attach_review_scores(apps, reviews)
    additions = compute_catalog_additions(star, scratch.materialize(apps), scratch)
    additions.rows[LOADED_APPS_TABLE] = additions.apps.select(
        "game_id", "response_id", "genres"
    )
    return additions


def ingest_catalog(
    store: TableStore, details: DataFrame, reviews: DataFrame | None = None
) -> LoadCounts:
    """Insert the games from the landed responses that are not yet in the catalog.

    Games are written in one commit with their studios, genres and bridge rows. Existing games are
    never updated, so the load is idempotent. Without ``reviews``, new games have no review score.
    """
    with ScratchSpace(store.spark) as scratch:
        scores = None if reviews is None else parse_review_summaries(reviews)
        additions = _plan_load(store, parse_app_details(details), scores, scratch)
        (app_count,), inserted = (
            details.selectExpr("count(DISTINCT appid)").first(),
            additions.count,
        )
        if inserted:
            store.commit({name: Append(df) for name, df in additions.rows.items()})
    log.info(
        "catalog load: %d apps inserted, %d skipped", inserted, app_count - inserted
    )
    return LoadCounts(inserted, app_count - inserted)


def ingest_catalog_daily(
    store: TableStore, details: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Run the load for each UTC day with unprocessed responses, and return the run log.

    A run's games, log row and consumed responses are committed atomically, so an interruption
    cannot duplicate or lose a run. A late-arriving response causes its day to be reprocessed. That
    day's log row then counts both runs and reflects the catalog state after the later one.
    """
    store.declare(RUN_LOG_TABLE, _RUN_LOG_DDL)
    store.declare(CONSUMED_RESPONSES_TABLE, _CONSUMED_RESPONSES_DDL)
    utc_day = to_utc_date("fetched_at")
    landed = details.select(utc_day.alias("day"), "response_id")
    processed = catalog.shuffle_unless_tiny(store.read(CONSUMED_RESPONSES_TABLE))
    unprocessed = landed.join(processed, "response_id", "left_anti")
    days = sorted(day for (day,) in unprocessed.select("day").distinct().collect())
    parsed = {
        name: parse(responses.where(utc_day.isin(days))).withColumn("day", utc_day)
        for name, parse, responses in (
            ("details", parse_app_details, details),
            ("reviews", parse_review_summaries, reviews),
        )
    }
    with ScratchSpace(store.spark) as scratch:
        staged = scratch.materialize_all(parsed, partition_by="day")
        for day in days:
            batch = {name: df.where(col("day") == day) for name, df in staged.items()}
            additions = _plan_load(
                store, *(df.drop("day") for df in batch.values()), scratch
            )
            already_consumed = store.read(CONSUMED_RESPONSES_TABLE).where(
                col("day") == day
            )
            consumed = (
                batch["details"]
                .select(already_consumed.columns)
                .subtract(already_consumed)
            )
            changes = {name: Append(df) for name, df in additions.rows.items()}
            run_log = _build_run_log(
                store, day, already_consumed.union(consumed), additions.apps
            )
            store.commit(
                {
                    **changes,
                    CONSUMED_RESPONSES_TABLE: Append(consumed),
                    RUN_LOG_TABLE: Replace(run_log),
                }
            )
    return store.read(RUN_LOG_TABLE)


def _build_run_log(
    store: TableStore, day: date, responses: DataFrame, new_games: DataFrame
) -> DataFrame:
    """Return the run log with the row for ``day`` upserted from all its responses and new games."""
    runs = store.read(RUN_LOG_TABLE)
    is_same_day = col("run_date") == day
    count_inputs = [
        store.read("games").select("game_id"),
        new_games.selectExpr("game_id", "1 AS inserted"),
        runs.where(is_same_day).select("inserted"),
    ]
    log_row = union_all(count_inputs).select(
        lit(day).alias("run_date"),
        responses.selectExpr("count(DISTINCT appid)").scalar().alias("apps"),
        expr("coalesce(sum(inserted), 0) AS inserted"),
        expr("count(game_id) AS games_after"),
        expr("max(game_id) AS last_game_id"),
    )
    log_row = log_row.withColumn("skipped", expr("apps - inserted"))
    return runs.where(~is_same_day).unionByName(log_row).coalesce(1)


def cascade_delete(
    store: TableStore, genres: str | Column = "false", games: str | Column = "false"
) -> DataFrame:
    """Delete the matching genres and games with their bridge rows, and return each outcome.

    Deletes of games that have sales are rejected; the remaining deletes are still applied.
    """
    star = store.star()
    with ScratchSpace(store.spark) as scratch:
        outcomes = scratch.materialize(compute_delete_outcomes(star, genres, games))
        tables = {**apply_deletes(star, outcomes), DELETE_LOG_TABLE: outcomes}
        store.commit({name: Replace(df) for name, df in tables.items()})
    return store.read(DELETE_LOG_TABLE)
