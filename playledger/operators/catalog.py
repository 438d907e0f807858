"""Transform parsed store responses into catalog rows.

``details`` and ``reviews`` are the outputs of ``parse_app_details`` and ``parse_review_summaries``.
``apps`` has one row per app, with the columns of ``normalize_game_attributes``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playledger.functions.dates import DAY_FIRST_PATTERN, parse_release_date
from playledger.functions.text import strip_whitespace
from playledger.operators.frames import union_all
from playledger.operators.joins import (
    broadcast_if_few_rows,
    fits_broadcast,
    lookup_join,
    member_names,
    with_names,
)
from playledger.operators.numbering import with_row_numbers
from playledger.schema import DEVELOPERS, GAMES, GENRES, PUBLISHERS, TABLES, Table
from playledger.sources.scratch import materialize
from playledger.star import Star

UNKNOWN_STUDIO = "Unknown"
INDIE_GENRE = "Indie"

RESPONSE_ORDER = "struct(fetched_at, response_id)"
IS_GAME = "app_type <=> 'game'"
HAS_TITLE = "coalesce(title, '') <> ''"
FITS_COLUMN_LIMITS = f"""(
    length(title) <= {GAMES["title"].max_length}
    AND length(publisher) <= {PUBLISHERS["name"].max_length}
    AND length(developer) <= {DEVELOPERS["name"].max_length}
    AND forall(genres, genre -> length(genre) <= {GENRES["name"].max_length})
    AND try_cast(base_price_usd AS {GAMES["base_price_usd"].type}) IS NOT NULL
)"""

# The catalog would be rebroadcast on every load, so limit it to this fraction of the threshold.
_PER_RUN_BROADCAST_FACTOR = 1 / 16


def shuffle_unless_tiny(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless ``df`` is tiny.

    This stops Spark from collecting a growing table to the driver for a broadcast on every run.
    """
    return df if fits_broadcast(df, _PER_RUN_BROADCAST_FACTOR) else df.hint("merge")


def dedupe_app_ids(responses: DataFrame) -> DataFrame:
    """Return each distinct requested ``appid`` to load, with its ascending ``position``."""
    return with_row_numbers(
        materialize(responses.select("appid").distinct()), "position", ["appid"]
    )


def normalize_game_attributes(details: DataFrame) -> DataFrame:
    """Map responses to catalog columns. Only the title is trimmed; other names are kept as is."""
    return details.withColumns(
        {
            "title": strip_whitespace("name"),
            "publisher": expr(f"coalesce(first_publisher, '{UNKNOWN_STUDIO}')"),
            "developer": expr(f"coalesce(first_developer, '{UNKNOWN_STUDIO}')"),
            "genres": expr("coalesce(array_distinct(array_compact(genres)), array())"),
            "is_indie": expr(f"array_contains(genres, '{INDIE_GENRE}') IS TRUE"),
            "base_price_usd": expr("coalesce(price_cents, 0) * 0.01"),
            "release_date": parse_release_date("release_text"),
        }
    ).drop("name", "first_publisher", "first_developer", "price_cents", "release_text")


def filter_valid_games(details: DataFrame) -> DataFrame:
    """Return the normalized responses that describe a game with a title."""
    games = normalize_game_attributes(details).where(f"{IS_GAME} AND {HAS_TITLE}")
    return games.drop("status", "state", "app_type")


def _select_one_per_app(responses: DataFrame, agg_func: str) -> DataFrame:
    """Select one response per app, using partial aggregation to handle skewed apps."""
    value_columns = ", ".join(
        column for column in responses.columns if column != "appid"
    )
    chosen = expr(f"{agg_func}(struct({value_columns}), {RESPONSE_ORDER}) AS chosen")
    return responses.groupBy("appid").agg(chosen).select("appid", "chosen.*")


def first_response_per_app(responses: DataFrame) -> DataFrame:
    return _select_one_per_app(responses, "min_by")


def latest_per_app(responses: DataFrame) -> DataFrame:
    return _select_one_per_app(responses, "max_by")


def select_loadable_apps(details: DataFrame) -> DataFrame:
    """Return each app's first valid game response that fits the warehouse's column limits."""
    return first_response_per_app(filter_valid_games(details).where(FITS_COLUMN_LIMITS))


def _loaded_app_ids(games: DataFrame) -> DataFrame:
    return games.where("store_appid IS NOT NULL").selectExpr("store_appid AS appid")


def filter_new_games(apps: DataFrame, games: DataFrame) -> DataFrame:
    return apps.join(shuffle_unless_tiny(_loaded_app_ids(games)), "appid", "left_anti")


def filter_scored_reviews(reviews: DataFrame) -> DataFrame:
    """Return the review responses that have a score."""
    return reviews.where("total_reviews > 0").select(
        "appid", "response_id", "fetched_at", "total_reviews", "positive_review_pct"
    )


def attach_review_scores(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``positive_review_pct`` from each app's first scored response, or null."""
    scores = first_response_per_app(
        filter_scored_reviews(reviews).drop("total_reviews")
    )
    scores = scores.select("appid", "positive_review_pct")
    return apps.join(shuffle_unless_tiny(scores), "appid", "left")


def extract_member_names(apps: DataFrame) -> DataFrame:
    """Return each member ``name`` with its dimension ``table_name``, ``appid`` and ``position``."""
    name_map = "map('publishers', array(publisher), 'developers', array(developer), 'genres', genres)"
    names_by_table = apps.selectExpr(
        "appid", f"explode({name_map}) AS (table_name, names)"
    )
    return names_by_table.selectExpr(
        "table_name", "appid", "posexplode(names) AS (position, name)"
    )


def find_missing_members(
    dimensions: Mapping[str, DataFrame],
    candidates: DataFrame,
    order_by: Sequence[str],
    range_bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Return the first candidate for each ``name`` missing from its ``table_name`` dimension.

    Names are matched exactly. Each new member gets its dimension's next ``member_id``, in
    ``order_by`` order, and keeps its other columns. Ids for all ``dimensions`` are assigned in one
    pass, and existing members are never modified.
    """
    keys = ["table_name", "name"]
    existing = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "name", f"{TABLES[name].id_column} AS member_id"
        )
        for name, df in dimensions.items()
    )
    extra_columns = [
        column for column in candidates.columns if column not in (*keys, *order_by)
    ]
    first = expr(f"min(struct({', '.join([*order_by, *extra_columns])})) AS first")
    missing = (
        candidates.groupBy(keys)
        .agg(first)
        .join(shuffle_unless_tiny(existing), keys, "left_anti")
    )
    numbered = with_row_numbers(
        missing.select(*keys, "first.*"), "member_id", order_by, keys[:1], range_bounds
    )
    max_ids = existing.groupBy("table_name").agg(expr("max(member_id) AS greatest"))
    return (
        numbered.join(
            broadcast_if_few_rows(max_ids, len(dimensions)), "table_name", "left"
        )
        .withColumn("member_id", expr("member_id + coalesce(greatest, 0)"))
        .drop("greatest")
    )


def build_dimension_rows(new_members: DataFrame, table: Table) -> DataFrame:
    """Return one dimension's rows from ``find_missing_members``, conformed to its schema."""
    table_members = new_members.where(col("table_name") == table.name)
    return table.conform(table_members.withColumnRenamed("member_id", table.id_column))


def _ids_by_name(star: Star, role: str) -> DataFrame:
    """Return one id per name, so an accidental duplicate name cannot cause join fan-out."""
    return (
        member_names(star, role)
        .groupBy(role)
        .agg(F.min(f"{role}_id").alias(f"{role}_id"))
    )


def build_game_rows(star: Star, apps: DataFrame) -> DataFrame:
    """Build ``games`` rows from apps that have a ``game_id`` and whose studios are in ``star``."""
    games = apps.withColumnRenamed("appid", "store_appid")
    for role in ("publisher", "developer"):
        ids = shuffle_unless_tiny(_ids_by_name(star, role))
        games = lookup_join(
            games,
            ids,
            role,
            spread_by="game_id",
            keys_like=apps,
            allowance=_PER_RUN_BROADCAST_FACTOR,
        )
    return GAMES.conform(games)


def build_genre_bridge(star: Star, apps: DataFrame) -> DataFrame:
    """Return the game-genre links for ``apps`` that are not yet in ``game_genres``.

    A pair may already exist, because the bridge table can hold orphaned links to unused game ids.
    """
    genre_names = apps.selectExpr("game_id", "explode(genres) AS genre")
    links = lookup_join(genre_names, _ids_by_name(star, "genre"), "genre")
    keys = ["game_id", "genre_id"]
    return links.select(keys).join(
        shuffle_unless_tiny(star.game_genres), keys, "left_anti"
    )


def with_studio_names(star: Star, games: DataFrame) -> DataFrame:
    """Add the ``publisher`` and ``developer`` names to ``games``."""
    return with_names(games, star, "publisher", "developer", how="left")


def classify_app_outcomes(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return the expected load outcome for each requested app and the response that determines it.

    An app's outcome comes from its response that gets furthest through the load's validation.
    """
    outcomes = (
        "array('no_payload', 'not_a_game', 'blank_title', 'too_large', 'inserted')"
    )
    checks_passed = f"""CASE
        WHEN state <> 'ok' THEN 0
        WHEN NOT {IS_GAME} THEN 1
        WHEN NOT {HAS_TITLE} THEN 2
        WHEN NOT {FITS_COLUMN_LIMITS} THEN 3
        ELSE 4
    END AS passed"""
    apps = (
        normalize_game_attributes(details)
        .selectExpr("appid", "response_id", "fetched_at", checks_passed)
        .distinct()
        .groupBy("appid")
        .agg(
            expr("count(*) AS responses"),
            expr("max(passed) AS passed"),
            expr(f"min_by(response_id, struct(-passed, {RESPONSE_ORDER})) AS furthest"),
            expr(
                f"min_by(response_id, {RESPONSE_ORDER}) FILTER (WHERE passed >= 3) AS titled"
            ),
        )
    )
    loaded = _loaded_app_ids(games).distinct().withColumn("loaded", lit(True))
    is_already_loaded = "loaded AND titled IS NOT NULL"
    classified = apps.join(loaded, "appid", "left").selectExpr(
        "appid",
        "responses",
        f"IF({is_already_loaded}, 'already_loaded', {outcomes}[passed]) AS outcome",
        f"IF({is_already_loaded}, titled, furthest) AS response_id",
    )
    numbered = with_row_numbers(materialize(classified), "position", ["appid"])
    return numbered.select("appid", "position", "responses", "outcome", "response_id")


def normalize_release_dates(details: DataFrame) -> DataFrame:
    """Return each distinct release date string with its app count, parsed date and format."""
    format_expr = f"""CASE
        WHEN release_date IS NULL THEN 'none'
        WHEN release_text RLIKE r'{DAY_FIRST_PATTERN}' THEN 'day_first'
        ELSE 'month_first'
    END"""
    return (
        details.where("release_text IS NOT NULL")
        .groupBy("release_text")
        .agg(expr("count(DISTINCT appid) AS apps"))
        .withColumn("release_date", parse_release_date("release_text"))
        .withColumn("form", expr(format_expr))
    )


def detect_catalog_drift(star: Star, details: DataFrame) -> DataFrame:
    """Find loaded titles, publishers and prices that differ from the latest store response."""
    store_games = filter_valid_games(details).selectExpr(
        "appid",
        "response_id",
        "fetched_at",
        "title AS store_title",
        "publisher AS store_publisher",
        "base_price_usd AS store_price",
    )
    games = star.games.withColumnRenamed("store_appid", "appid")
    unpivot_expr = """stack(3,
        'title', title, store_title,
        'publisher', publisher, store_publisher,
        'price', CAST(base_price_usd AS string), CAST(store_price AS string)
    ) AS (field, warehouse_value, store_value)"""
    return (
        with_names(
            games.join(latest_per_app(store_games), "appid"),
            star,
            "publisher",
            how="left",
        )
        .selectExpr("game_id", unpivot_expr, "response_id")
        .where("NOT warehouse_value <=> store_value")
    )
