"""Upsert corrections into the fact table, keeping one row per game, platform, country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playledger.operators.feed import CELL, accepted_lines, screen_feed
from playledger.operators.joins import broadcast_if_small
from playledger.operators.rollups import SALE_MONTH
from playledger.schema import GAME_SALES, SALE_VALUE_COLUMNS
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import (
    BY_SALE_MONTH,
    Append,
    TableChange,
    Replace,
    TableStore,
)
from playledger.sources.tables import create_local_dataframe
from playledger.streaming.runner import start_stream
from playledger.streaming.sales import (
    LINES_TABLE,
    declare_line_tables,
    build_line_changes,
    filter_new_lines,
)

FACT_TABLE = GAME_SALES.name
_FACT_DDL = (
    f"{GAME_SALES.ddl}, month date, reported_at timestamp, superseded_lines bigint"
)
# Every correction increments superseded_lines, so these columns uniquely identify a row version.
_REVISION_COLUMNS = ["sale_id", "superseded_lines"]


def _get_latest_per_grain(df: DataFrame) -> DataFrame:
    """Return the latest row per grain key, with the number of lines it supersedes.

    Uses partial aggregation, so frequently corrected keys do not cause skew.
    """
    value_columns = ", ".join(
        c for c in df.columns if c not in (*CELL, "superseded_lines")
    )
    aggregated = df.groupBy(CELL).agg(
        expr(
            f"max_by(struct({value_columns}), struct(reported_at, sale_id)) AS latest"
        ),
        expr("sum(superseded_lines + 1) - 1 AS superseded_lines"),
    )
    return aggregated.select(*CELL, "latest.*", "superseded_lines")


def stream_corrections(
    store: TableStore, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid ``feed`` line for each grain key into ``game_sales``.

    Lines are ordered by ``reported_at``, then id, so a late-arriving older line only increments
    the row's ``superseded_lines``. A row's ``sale_id`` is the id of its source line. The fact table
    must be empty when the stream first starts.

    Each batch appends the new row versions and retracts the previous ones in the same commit, so
    writes are proportional to the batch size and reports never see duplicate keys. Periodic
    compaction removes the retracted rows. Tables exposed to SQL are refreshed after every batch
    and also exclude retracted rows.
    """
    store.declare(FACT_TABLE, _FACT_DDL, BY_SALE_MONTH)
    if "superseded_lines" not in store.read(FACT_TABLE).columns:
        if LINES_TABLE in store.table_names or not store.read(FACT_TABLE).isEmpty():
            raise ValueError(
                "corrections can only be streamed into a warehouse without sales"
            )
        store.commit(
            {
                FACT_TABLE: Replace(
                    create_local_dataframe(store.spark, [], _FACT_DDL), BY_SALE_MONTH
                )
            }
        )
    declare_line_tables(store)

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        new_lines = filter_new_lines(store, batch_df, scratch)
        validated_lines = screen_feed(new_lines, store.star(), scratch, "reported_at")
        lines = accepted_lines(validated_lines, "reported_at").selectExpr(
            "line_id AS sale_id",
            *SALE_VALUE_COLUMNS,
            SALE_MONTH,
            "reported_at",
            "0L AS superseded_lines",
        )
        updates = scratch.materialize(_get_latest_per_grain(lines))
        updated_keys = broadcast_if_small(updates.select(CELL))
        existing_rows = store.read_for(FACT_TABLE, updates).join(
            updated_keys, CELL, "left_semi"
        )
        existing_rows = scratch.materialize(existing_rows)
        latest_rows = _get_latest_per_grain(updates.unionByName(existing_rows))
        fact_change = Append(
            latest_rows, retracting=existing_rows.select(_REVISION_COLUMNS)
        )
        return {**build_line_changes(validated_lines), FACT_TABLE: fact_change}

    return start_stream(
        "corrections", feed, store, process_batch, interval, {FACT_TABLE: lambda df: df}
    )
