"""Streaming jobs that maintain current review scores and pair review and details responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.catalog import latest_per_app, filter_scored_reviews
from playledger.operators.frames import union_all
from playledger.operators.joins import join_many_to_many, lookup_join
from playledger.sources.responses import HTTP_SUCCESS_CONDITION, parse_review_summaries
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, TableChange, PartitionLayout, TableStore
from playledger.streaming.runner import start_stream

SCORES_TABLE = "review_scores"
PAIRS_TABLE = "response_pairs"
_RESPONSES_TABLE = "paired_responses"

PAIRING_WINDOW_SECONDS = 60

_SCORES_DDL = (
    "appid bigint, response_id bigint, fetched_at timestamp, total_reviews bigint, "
    "positive_review_pct decimal(5,2)"
)
_RESPONSES_DDL = "is_review boolean, response_id bigint, appid bigint, micros bigint, total_reviews bigint"
_PAIRS_DDL = "details_id bigint, reviews_id bigint, appid bigint, wait_seconds bigint, total_reviews bigint"

_MICROS_PER_SECOND = 1_000_000
_PAIRING_WINDOW_MICROS = PAIRING_WINDOW_SECONDS * _MICROS_PER_SECOND
_BY_DAY = PartitionLayout(
    "day", f"micros DIV {86_400 * _MICROS_PER_SECOND}", ("micros", "response_id")
)


def stream_review_scores(
    store: TableStore, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest scored response per app. Late-arriving older responses have no effect.

    Each batch appends one row per scored app without reading existing data. ``get_current_scores``
    deduplicates the rows on read, and periodic compaction removes the superseded ones.
    """
    store.declare(SCORES_TABLE, _SCORES_DDL)

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        return {
            SCORES_TABLE: Append(
                latest_per_app(filter_scored_reviews(parse_review_summaries(batch_df)))
            )
        }

    return start_stream(
        "review_scores",
        reviews,
        store,
        process_batch,
        interval,
        {SCORES_TABLE: latest_per_app},
    )


def get_current_scores(store: TableStore) -> DataFrame:
    """Return the latest scored response for each app."""
    return latest_per_app(store.read(SCORES_TABLE))


def compute_score_changes(scores: DataFrame, games: DataFrame) -> DataFrame:
    """Join current scores to games and compute the change in score since each game was loaded."""
    baseline_scores = games.selectExpr(
        "store_appid AS appid", "game_id", "positive_review_pct AS at_load"
    )
    return scores.join(baseline_scores, "appid", "left").selectExpr(
        "appid",
        "response_id",
        "total_reviews",
        "positive_review_pct",
        "game_id",
        "positive_review_pct - at_load AS score_change",
    )


def _extract_pairing_keys(batch_df: DataFrame) -> DataFrame:
    """Return the distinct responses with only the columns needed for pairing."""
    common_columns = ["response_id", "appid", "unix_micros(fetched_at) AS micros"]
    details = batch_df.where("NOT is_review").selectExpr("is_review", *common_columns)
    reviews = parse_review_summaries(batch_df.where("is_review"))
    reviews = reviews.selectExpr("true AS is_review", *common_columns, "total_reviews")
    return union_all([details, reviews]).distinct()


def _read_candidate_responses(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Read stored responses that could duplicate or pair with ``incoming``, by app and day."""
    window_bounds = incoming.selectExpr(
        f"explode(array(micros - {_PAIRING_WINDOW_MICROS}, micros + {_PAIRING_WINDOW_MICROS})) AS micros"
    )
    existing = store.read_for(_RESPONSES_TABLE, window_bounds)
    return lookup_join(
        existing,
        incoming.select("appid").distinct(),
        "appid",
        "left_semi",
        "response_id",
    )


def _find_new_pairs(responses: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the pairs in ``responses`` where at least one side is flagged ``is_new``.

    The join key includes a time bucket as wide as the pairing window, so each response is compared
    with only two buckets, however often its app is requested. Skewed keys on either side are
    spread across tasks.
    """
    bucket_expr = f"micros DIV {_PAIRING_WINDOW_MICROS}"
    details = responses.where("NOT is_review").selectExpr(
        "response_id AS details_id",
        "appid",
        "micros AS asked",
        "is_new AS details_are_new",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot",
    )
    reviews = responses.where("is_review").withColumn("slot", expr(bucket_expr))
    return (
        join_many_to_many(details, reviews, ["appid", "slot"], scratch)
        .where(
            f"(is_new OR details_are_new) AND micros - asked BETWEEN 0 AND {_PAIRING_WINDOW_MICROS}"
        )
        .selectExpr(
            "details_id",
            "response_id AS reviews_id",
            "appid",
            f"(micros - asked) DIV {_MICROS_PER_SECOND} AS wait_seconds",
            "total_reviews",
        )
    )


def stream_response_pairs(
    store: TableStore,
    details: DataFrame,
    reviews: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Pair each details response with the app's reviews that follow it within the pairing window.

    A pair is written by the batch in which the second of its two responses arrives.
    """
    store.declare(_RESPONSES_TABLE, _RESPONSES_DDL, _BY_DAY)
    store.declare(PAIRS_TABLE, _PAIRS_DDL)
    source = union_all(
        [
            details.drop("body").withColumn("is_review", lit(False)),
            reviews.withColumn("is_review", lit(True)),
        ]
    ).where(HTTP_SUCCESS_CONDITION)

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        incoming = scratch.materialize(_extract_pairing_keys(batch_df))
        existing = _read_candidate_responses(store, incoming)
        new_responses = incoming.join(
            existing, ["is_review", "response_id"], "left_anti"
        )
        responses = scratch.materialize(
            union_all([new_responses.withColumn("is_new", lit(True)), existing])
        )
        return {
            _RESPONSES_TABLE: Append(responses.where("is_new").drop("is_new")),
            PAIRS_TABLE: Append(_find_new_pairs(responses, scratch)),
        }

    return start_stream("response_pairs", source, store, process_batch, interval)


def read_response_pairs(store: TableStore) -> DataFrame:
    """Return the stored pairs, plus unmatched details responses with null review columns.

    Unmatched rows are computed on read, because a matching review can still arrive at any time.
    """
    pairs = store.read(PAIRS_TABLE)
    details = store.read(_RESPONSES_TABLE).where("NOT is_review")
    details_keys = details.selectExpr("response_id AS details_id", "appid")
    return union_all([pairs, details_keys.join(pairs, "details_id", "left_anti")])
