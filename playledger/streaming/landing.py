"""Ingest responses from JSON Lines files into the log tables that the catalog load reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.frames import union_all
from playledger.operators.joins import lookup_join
from playledger.schema import APP_DETAILS, APP_REVIEWS
from playledger.sources.response_files import parse_lines
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, TableChange, PartitionLayout, TableStore
from playledger.sources.tables import create_local_dataframe
from playledger.streaming.runner import start_stream

LOG_TABLES = (APP_DETAILS.name, APP_REVIEWS.name)
MALFORMED_LINES_TABLE = "damaged_lines"
# The number of duplicate lines per response, excluding the first occurrence.
DUPLICATE_LINES_TABLE = "repeated_lines"

_MALFORMED_LINES_DDL = "log_name string, file string, line string"
_DUPLICATE_LINES_DDL = "log_name string, response_id bigint, repeats bigint"
_BY_UTC_DAY = PartitionLayout(
    "day", "floor(unix_seconds(fetched_at) / 86400)", ("response_id",)
)


def _sum_duplicate_counts(repeats: DataFrame) -> DataFrame:
    return repeats.groupBy("log_name", "response_id").agg(
        expr("sum(repeats) AS repeats")
    )


def _deduplicate_batch(
    store: TableStore, log: str, valid_lines: DataFrame
) -> DataFrame:
    """Return the batch's distinct responses, each with a ``lines`` count and an ``is_new`` flag.

    Duplicates match in every column, so only the batch's day partitions and id range are scanned.
    """
    responses = valid_lines.groupBy(APP_DETAILS.columns).agg(expr("count(*) AS lines"))
    if not store.folders(log):
        return responses.withColumn("is_new", lit(True))
    id_range = valid_lines.selectExpr("min(response_id)", "max(response_id)").first()
    existing = store.read_for(log, valid_lines).where(
        col("response_id").between(*id_range)
    )
    incoming_ids = valid_lines.select("response_id").distinct()
    duplicates = lookup_join(
        existing.selectExpr("response_id", "false AS is_new"),
        incoming_ids,
        "response_id",
        "semi",
    )
    return responses.join(duplicates, "response_id", "left").fillna(True, ["is_new"])


def stream_response_files(
    store: TableStore, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate responses from ``stream_lines`` into their logs and quarantine malformed lines.

    The log tables have the names and schemas that the catalog load expects. A failed status or an
    invalid body does not make a line malformed: only the enclosing JSON record has to be valid.
    """
    for log in LOG_TABLES:
        store.declare(log, APP_DETAILS.ddl, _BY_UTC_DAY)
    store.declare(MALFORMED_LINES_TABLE, _MALFORMED_LINES_DDL)
    store.declare(DUPLICATE_LINES_TABLE, _DUPLICATE_LINES_DDL)

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        parsed = scratch.materialize(parse_lines(batch_df), partition_by="log_name")
        malformed_lines = parsed.where("line IS NOT NULL").select(
            "log_name", "file", "line"
        )
        valid_by_log = {
            log: parsed.where(f"log_name = '{log}' AND line IS NULL")
            for log in LOG_TABLES
        }
        deduplicated = scratch.materialize_all(
            {
                log: _deduplicate_batch(store, log, valid_by_log[log])
                for log in LOG_TABLES
            }
        )
        duplicate_counts = union_all(
            df.selectExpr(
                f"'{log}' AS log_name", "response_id", "lines - int(is_new) AS repeats"
            )
            for log, df in deduplicated.items()
        )
        rows_by_table = {
            log: deduplicated[log].where("is_new").select(APP_DETAILS.columns)
            for log in LOG_TABLES
        }
        rows_by_table |= {
            MALFORMED_LINES_TABLE: malformed_lines,
            DUPLICATE_LINES_TABLE: duplicate_counts.where("repeats > 0"),
        }
        return {name: Append(df) for name, df in rows_by_table.items()}

    return start_stream(
        "response_files",
        lines,
        store,
        process_batch,
        interval,
        {DUPLICATE_LINES_TABLE: _sum_duplicate_counts},
    )


def read_landed_responses(store: TableStore) -> DataFrame:
    """Return each stored response with its ``lines`` count, plus a malformed line count per log."""
    logs = union_all(
        store.read(log).selectExpr(f"'{log}' AS log_name", "*") for log in LOG_TABLES
    )
    logs_with_counts = logs.join(
        _sum_duplicate_counts(store.read(DUPLICATE_LINES_TABLE)),
        ["log_name", "response_id"],
        "left",
    )
    log_names = create_local_dataframe(
        store.spark, [(log,) for log in LOG_TABLES], "log_name string"
    )
    malformed_by_log = union_all(
        [log_names, store.read(MALFORMED_LINES_TABLE)]
    ).groupBy("log_name")
    return union_all(
        [
            logs_with_counts.selectExpr(*logs.columns, "1 + nvl(repeats, 0) AS lines"),
            malformed_by_log.agg(expr("count(line) AS lines")),
        ]
    )
