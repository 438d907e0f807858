"""Store API responses as UTF-8 JSON Lines files, at any depth under a directory named after their log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_json, when

from playledger.operators.frames import union_all
from playledger.schema import APP_DETAILS, APP_REVIEWS
from playledger.sources.responses import with_json_object
from playledger.sources.tables import get_default_batch_bytes

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_json_line() -> Column:
    """Serialize a response as one JSON line, with a microsecond timestamp and explicit nulls."""
    return to_json(
        struct(*APP_DETAILS.columns),
        {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the raw lines of both response logs as ``log_name``, ``file`` and ``line`` columns.

    Files must be created atomically, for example by a rename. Names that start with a dot or an
    underscore are ignored, so writers can use those for in-progress files.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes or get_default_batch_bytes(spark),
    }
    return union_all(
        spark.readStream.options(**options)
        .text(f"{landing_dir}/{{{log.name}}}", lineSep="\n")
        .selectExpr(
            f"'{log.name}' AS log_name", "_metadata.file_path AS file", "value AS line"
        )
        for log in (APP_DETAILS, APP_REVIEWS)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into response columns, keeping the raw ``line`` only for malformed records.

    A valid line is well-formed UTF-8 and exactly one JSON object, with a response ID, an app ID and
    a timestamp, and no type mismatches. Timestamps without a time zone are read as UTC.
    """
    not_null_checks = (
        f"response.{f.name} IS NOT NULL" for f in APP_DETAILS.fields if f.required
    )
    is_valid = expr(" AND ".join(["is_valid_utf8(line)", *not_null_checks]))
    parsed_df = with_json_object(
        lines, "line", "response", f"struct<{APP_DETAILS.ddl}>"
    )
    column_updates = {
        "line": when(~is_valid, col("line")),
        "response": when(is_valid, col("response")),
    }
    return (
        parsed_df.withColumns(column_updates)
        .select(*lines.columns, "response.*")
        .drop("seal")
    )
