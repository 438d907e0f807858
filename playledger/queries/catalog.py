"""Entry points for the full catalog load and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger.operators import catalog
from playledger.operators.frames import union_all
from playledger.operators.joins import with_names
from playledger.plans import catalog_load, catalog_merge
from playledger.plans.catalog_history import (
    merge_into_history,
    read_history_with_game_ids,
)
from playledger.queries.workspace import create_store_from_tables
from playledger.schema import DEVELOPERS, GAMES, GENRES, PUBLISHERS, Table
from playledger.sources import responses
from playledger.sources.store import TableStore
from playledger.sources.tables import read_star, read_table


def _load_parsed_details(spark: SparkSession, folder: str) -> DataFrame:
    return responses.parse_app_details(read_table(spark, folder, "app_details"))


def _load_catalog_store(
    spark: SparkSession, folder: str, with_reviews: bool
) -> TableStore:
    store = create_store_from_tables(spark, folder, catalog_load.CATALOG_TABLES)
    reviews = read_table(spark, folder, "app_reviews") if with_reviews else None
    catalog_load.ingest_catalog(
        store, read_table(spark, folder, "app_details"), reviews
    )
    return store


def _get_new_games(store: TableStore) -> DataFrame:
    return store.read("games").join(
        store.read(catalog_load.LOADED_APPS_TABLE), "game_id"
    )


def _flag_new_rows(store: TableStore, folder: str, table: Table) -> DataFrame:
    """Read a loaded table, setting ``is_new`` where the id exceeds the input table's maximum."""
    input_df = read_table(store.spark, folder, table.name)
    max_id = input_df.selectExpr(f"coalesce(max({table.id_column}), 0)").scalar()
    return store.read(table.name).withColumn("is_new", col(table.id_column) > max_id)


def read_app_details(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each app details response into typed columns, or report why it has no data."""
    return responses.read_app_details(read_table(spark, folder, "app_details"))


def read_review_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review counts and positive share for each review response."""
    return responses.read_review_summaries(read_table(spark, folder, "app_reviews"))


def dedupe_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct requested apps in id assignment order."""
    return catalog.dedupe_app_ids(read_table(spark, folder, "app_details"))


def filter_valid_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that describe a game with a title."""
    games = catalog.filter_valid_games(_load_parsed_details(spark, folder))
    return games.select("response_id", "appid", "title").distinct()


def normalize_game_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized catalog attributes for each loadable app, including those already loaded."""
    return catalog.select_loadable_apps(_load_parsed_details(spark, folder)).selectExpr(
        "appid",
        "title",
        "publisher",
        "developer",
        "array_join(genres, ', ') AS genres",
        "is_indie",
        f"CAST(base_price_usd AS {GAMES['base_price_usd'].type}) AS base_price_usd",
        "release_date",
    )


def new_games_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadable apps that are not yet in the catalog."""
    apps = catalog.select_loadable_apps(_load_parsed_details(spark, folder)).select(
        "appid", "response_id", "title"
    )
    return catalog.filter_new_games(apps, read_table(spark, folder, "games"))


def attach_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review score that each requested app would be loaded with."""
    apps = read_table(spark, folder, "app_details", ["appid"]).distinct()
    reviews = responses.parse_review_summaries(read_table(spark, folder, "app_reviews"))
    return catalog.attach_review_scores(apps, reviews)


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw release date string in the responses with its parsed date."""
    return catalog.normalize_release_dates(_load_parsed_details(spark, folder))


def catalog_app_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load, reporting whether each app would be inserted or why it would be skipped."""
    return catalog.classify_app_outcomes(
        _load_parsed_details(spark, folder), read_table(spark, folder, "games")
    )


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between current storefront data and previously loaded games."""
    return catalog.detect_catalog_drift(
        read_star(spark, folder), _load_parsed_details(spark, folder)
    )


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog, and return the inserted games with their studios and genre counts."""
    store = _load_catalog_store(spark, folder, with_reviews=True)
    return catalog.with_studio_names(store.star(), _get_new_games(store)).selectExpr(
        "game_id",
        "store_appid",
        "title",
        "publisher",
        "developer",
        "release_date",
        "base_price_usd",
        "positive_review_pct",
        "is_indie",
        "size(genres) AS genre_count",
    )


def append_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog, and return the ids assigned to the new games."""
    games = _get_new_games(_load_catalog_store(spark, folder, with_reviews=False))
    return games.select("game_id", "store_appid", "publisher_id", "developer_id")


def upsert_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog, and return every stored publisher, developer and genre."""
    store = _load_catalog_store(spark, folder, with_reviews=False)
    members = union_all(
        _flag_new_rows(store, folder, table)
        .withColumnRenamed(table.id_column, "member_id")
        .withColumn("table_name", lit(table.name))
        for table in (PUBLISHERS, DEVELOPERS, GENRES)
    )
    return members.select("table_name", "member_id", "name", "country", "is_new")


def build_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog, and return the genre bridge table rows for the new games."""
    store = _load_catalog_store(spark, folder, with_reviews=False)
    star = store.star()
    new_game_genres = _get_new_games(store).selectExpr(
        "store_appid", "game_id", "explode(genres) AS genre"
    )
    bridge = with_names(star.game_genres, star, "genre").join(
        new_game_genres, ["game_id", "genre"]
    )
    return bridge.select("store_appid", "game_id", "genre", "genre_id")


def ingest_catalog_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog in daily batches of responses, and return the run log."""
    store = create_store_from_tables(spark, folder, catalog_load.CATALOG_TABLES)
    response_logs = (
        read_table(spark, folder, name) for name in ("app_details", "app_reviews")
    )
    return catalog_load.ingest_catalog_daily(store, *response_logs)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete three genres and all unrated or poorly rated games, and return the outcome for each."""
    return catalog_load.cascade_delete(
        create_store_from_tables(
            spark, folder, ("genres", "games", "game_genres", "game_sales")
        ),
        genres="name IN ('Kart', 'Athletics', 'Pinball')",
        games="positive_review_pct IS NULL OR positive_review_pct < 70",
    )


def merge_catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate studios and games, and return the mapping from original to surviving ids."""
    return catalog_merge.merge_duplicates(
        create_store_from_tables(spark, folder, catalog_merge.MERGED_TABLES)
    )


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dated version history of each app's title, publisher and price."""
    store = create_store_from_tables(spark, folder, ["games"])
    merge_into_history(store, read_table(spark, folder, "app_details"))
    return read_history_with_game_ids(store, store.read("games"))
