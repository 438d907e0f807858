"""Tests for JSON Lines response ingestion. All responses and malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from playledger import TableStore
from playledger.plans.catalog_load import ingest_catalog
from playledger.schema import APP_DETAILS
from playledger.sources.response_files import to_json_line, parse_lines, stream_lines
from playledger.streaming import landing
from tests.compare import sort_rows, collect_rows
from tests.samples import EDGE_CASE_DATASET, make_details_body, make_dataframe


def line(response_id, **overrides):
    response = {
        "response_id": response_id,
        "appid": 900,
        "fetched_at": "2026-02-02T10:00:00Z",
    }
    return json.dumps(
        response | {"status": 200, "body": make_details_body(900)} | overrides
    ).encode()


MALFORMED_LINES = [
    line(9)[:40],
    line(9)[:-1],
    line(9) + b" x",
    line(9) + line(9),
    line(9) + b"," + line(9),
]
MALFORMED_LINES += [
    b"",
    b"null",
    b"7",
    b"{}",
    b"[" + line(9) + b"]",
    line(9).replace(b'"', b"'"),
]
MALFORMED_LINES += [
    line(9, status="fine"),
    line(9, fetched_at="soon"),
    line(9, appid=None),
    line(9)[:40],
]


def test_responses_round_trip_through_json_lines(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    input_df = make_dataframe(
        session,
        "app_details",
        EDGE_CASE_DATASET["app_details"] + EDGE_CASE_DATASET["app_reviews"],
    )
    parsed_df = parse_lines(input_df.select(to_json_line().alias("line"))).select(
        APP_DETAILS.columns
    )
    assert sort_rows(collect_rows(parsed_df)) == sort_rows(collect_rows(input_df))


def test_stream_deduplicates_responses_and_quarantines_malformed_lines(
    spark, store, tmp_path, stop_at_commit
):
    def write_landing_file(relative_path, *lines):
        path = tmp_path / "in" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\n".join(lines))

    def ingest_available_files():
        log_store = TableStore(spark, tmp_path / "logs")
        lines_df = stream_lines(spark, f"{tmp_path}/in")
        landing.stream_response_files(log_store, lines_df).awaitTermination()
        return log_store

    invalid_utf8 = line(9, body="?").replace(b"?", b"\xff")
    write_landing_file(
        "app_details/monday/a.jsonl",
        line(1),
        *MALFORMED_LINES,
        line(1),
        line(2, status=None, body=""),
    )
    write_landing_file("app_details/_unfinished.jsonl", line(8))
    ingest_available_files()
    write_landing_file(
        "app_details/b.jsonl",
        line(3, body=None, note="more") + b"\r",
        line(1),
        invalid_utf8,
    )
    write_landing_file("app_reviews/c.jsonl", line(1, body="<html>"))
    stop_at_commit()
    with pytest.raises(StreamingQueryException):
        ingest_available_files()
    log_store = ingest_available_files()

    responses_df = landing.read_landed_responses(log_store).select(
        "log_name", "response_id", "body", "lines"
    )
    assert sort_rows(responses_df.collect()) == [
        ("app_details", 1, make_details_body(900), 3),
        ("app_details", 2, "", 1),
        ("app_details", 3, None, 1),
        ("app_details", None, None, len(MALFORMED_LINES) + 1),
        ("app_reviews", 1, "<html>", 1),
        ("app_reviews", None, None, 0),
    ]
    quarantined_rows = (
        log_store.read(landing.MALFORMED_LINES_TABLE)
        .where("file LIKE '%/monday/a.jsonl'")
        .collect()
    )
    assert sorted(row.line.encode() for row in quarantined_rows) == sorted(
        MALFORMED_LINES
    )
    assert ingest_catalog(store, *map(log_store.read, landing.LOG_TABLES)).inserted == 1
