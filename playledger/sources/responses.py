"""Parse raw responses from the store's app details and reviews APIs into typed columns.

Both parsers support batch and streaming input, return one row per input row, and never fail on a
malformed body.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, inline

from playledger.functions.arithmetic import divide_and_round
from playledger.operators.frames import repartition_if_small

DETAILS_ENTRY_DDL = """
    success boolean,
    data struct<
        type: string,
        name: string,
        publishers: array<string>,
        developers: array<string>,
        genres: array<struct<description: string>>,
        price_overview: struct<initial: decimal(30,0)>,
        release_date: struct<date: string>
    >
"""
REVIEW_SUMMARY_DDL = "total_reviews bigint, total_positive bigint"

HTTP_SUCCESS_CONDITION = "status < 400"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_COLUMNS = ("response_id", "appid", "fetched_at", "status")


def _parse_json_fields(json_col: Column, ddl: str, **options: str) -> Column:
    """Parse a JSON string and expand its fields into columns.

    ``inline`` stops the optimizer from duplicating the parse in every later filter and projection.
    """
    return inline(array(from_json(json_col, ddl, {**_STRICT_JSON_OPTIONS, **options})))


def with_json_object(
    df: DataFrame,
    input_col: str,
    output_col: str,
    json_type: str,
    condition: str = "true",
) -> DataFrame:
    """Parse the JSON in ``input_col`` into a new column, ``output_col``.

    The result is null unless ``condition`` holds and the input is exactly one complete JSON object.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array between
    two sentinels. They hold the input's hash, which the input itself cannot contain, so the array
    has exactly these three elements only if the input is exactly one value.
    """
    sentinel_sql = """'{"seal":"', seal, '"}'"""
    wrapped_sql = f"""concat('{{"list":[', {sentinel_sql}, ',', {input_col}, ',', {sentinel_sql}, ']}}')"""
    element_type = re.sub("^struct<", "struct<seal string, ", json_type)
    ddl = f"list array<{element_type}>, broken string"
    fields = _parse_json_fields(
        expr(wrapped_sql), ddl, columnNameOfCorruptRecord="broken", timeZone="UTC"
    )
    sentinels_match = (
        "array_size(list) = 3 AND get(list, 0).seal = seal AND get(list, 2).seal = seal"
    )
    return (
        df.withColumn(
            "seal", expr(f"IF({condition}, string(xxhash64({input_col})), NULL)")
        )
        .select("*", fields)
        .selectExpr(
            *df.columns,
            f"IF(broken IS NULL AND {sentinels_match}, list[1], NULL) AS {output_col}",
        )
    )


def _parse_body_members(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``members``, a map from its top-level keys to their JSON strings.

    ``members`` is null unless the request succeeded and the body is one complete JSON object.
    """
    repartitioned_df = repartition_if_small(responses).select(
        *_ENVELOPE_COLUMNS, "body"
    )
    return with_json_object(
        repartitioned_df,
        "body",
        "members",
        "map<string, string>",
        HTTP_SUCCESS_CONDITION,
    ).drop("body")


def parse_app_details(responses: DataFrame) -> DataFrame:
    """Parse each details response into a ``state`` and, if that is 'ok', the app's raw fields."""
    entry_json = expr("try_element_at(members, CAST(appid AS string))")
    state_sql = f"""CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN NOT {HTTP_SUCCESS_CONDITION} THEN 'http_error'
        WHEN NOT readable THEN 'bad_body'
        WHEN app IS NULL THEN 'no_payload'
        ELSE 'ok'
    END AS state"""
    return (
        _parse_body_members(responses)
        .select("*", _parse_json_fields(entry_json, DETAILS_ENTRY_DDL))
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "members IS NOT NULL AS readable",
            "IF(success, data, NULL) AS app",
        )
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            state_sql,
            "app.type AS app_type",
            "app.name",
            "get(app.publishers, 0) AS first_publisher",
            "get(app.developers, 0) AS first_developer",
            "app.genres.description AS genres",
            "app.price_overview.initial AS price_cents",
            "app.release_date.date AS release_text",
        )
    )


def parse_review_summaries(responses: DataFrame) -> DataFrame:
    """Parse each review response into counts and a positive percentage. Failures have zero reviews."""
    summary_json = expr("try_element_at(members, 'query_summary')")
    positive_pct = divide_and_round(
        "100.0 * total_positive", "total_reviews", precision=5
    )
    return (
        _parse_body_members(responses)
        .select("*", _parse_json_fields(summary_json, REVIEW_SUMMARY_DDL))
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "members IS NOT NULL AS answered",
            "coalesce(total_reviews, 0) AS total_reviews",
            "coalesce(total_positive, 0) AS total_positive",
        )
        .withColumn("positive_review_pct", positive_pct)
    )


def read_app_details(responses: DataFrame) -> DataFrame:
    """Return the flattened, deduplicated details responses, including failures.

    Duplicates are dropped after parsing to avoid shuffling the response bodies.
    """
    return (
        parse_app_details(responses)
        .selectExpr(
            "response_id",
            "appid",
            "state",
            "app_type",
            "name",
            "first_publisher",
            "first_developer",
            "IF(state = 'ok', coalesce(array_size(genres), 0), NULL) AS genre_entries",
            "try_cast(price_cents AS bigint) AS price_cents",
            "release_text",
        )
        .distinct()
    )


def read_review_summaries(responses: DataFrame) -> DataFrame:
    """Return the flattened, deduplicated review responses, including failures."""
    return parse_review_summaries(responses).drop("fetched_at", "status").distinct()
