"""Ingest the sales feed continuously and update its summary tables in the same commits.

A batch reads only the ids of stored lines, for deduplication. Summaries never read stored lines:
each merges the batch into its own aggregates, which grow with the catalog rather than the feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.arithmetic import sum_money
from playledger.operators.feed import (
    accepted_lines,
    as_new_fact,
    rejected_lines,
    screen_feed,
)
from playledger.operators.frames import union_all
from playledger.operators.joins import broadcast_if_small, lookup_join, with_names
from playledger.operators.rollups import SALE_MONTH, SALE_QUARTER, sales_totals
from playledger.schema import SALE_VALUE_COLUMNS
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import (
    BY_SALE_MONTH,
    Append,
    TableChange,
    PartitionLayout,
    Replace,
    TableStore,
)
from playledger.streaming.runner import start_stream

LINES_TABLE = "streamed_sales"
QUARANTINE_TABLE = "streamed_quarantine"

CHART_TOP_N = 10
CHART_WINDOW_MONTHS = 3

_LINE_BASE_DDL = "line_id bigint, game_id bigint, platform_id bigint, country_id bigint, sale_date date"
_LINES_DDL = f"{_LINE_BASE_DDL}, units_sold int, revenue_usd decimal(14,2)"
_QUARANTINE_DDL = (
    f"{_LINE_BASE_DDL}, units_sold bigint, revenue_usd decimal(18,2), reasons string"
)
_SUMMARIES_PROPERTY = "sales_summaries"

_SOLD_GAMES_TABLE = "streamed_sold_games"
_SOLD_GAMES_DDL = "platform_id bigint, game_id bigint, quarter date"
_GAME_MONTHS_TABLE = "streamed_game_months"
_GAME_MONTHS_DDL = "game_id bigint, month date, units_sold bigint, revenue_usd decimal(24,2), sale_rows bigint"

IncrementalUpdate = Callable[
    [TableStore, DataFrame, ScratchSpace], dict[str, TableChange]
]


@dataclass(frozen=True)
class SummaryTable:
    """An incrementally maintained summary table.

    Given new lines, ``update`` returns the changes to the table and its supporting aggregates.
    """

    table: str
    ddl: str
    update: IncrementalUpdate


def declare_line_tables(store: TableStore) -> None:
    store.declare(LINES_TABLE, _LINES_DDL, replace(BY_SALE_MONTH, sort_by=("line_id",)))
    store.declare(QUARANTINE_TABLE, _QUARANTINE_DDL)


def build_line_changes(validated_lines: DataFrame) -> dict[str, TableChange]:
    """Build the changes that append accepted lines and quarantine rejected ones."""
    rejected = rejected_lines(validated_lines).select(
        "line_id", *SALE_VALUE_COLUMNS, "reasons"
    )
    return {
        LINES_TABLE: Append(accepted_lines(validated_lines)),
        QUARANTINE_TABLE: Append(rejected),
    }


def filter_new_lines(
    store: TableStore, batch_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines that no previous batch has loaded or quarantined.

    Duplicates match in every column, so only the batch's month partitions need to be read. Files
    are sorted by line id, so the id range filter also skips most of the data in those partitions.
    """
    if not store.folders(LINES_TABLE) and not store.folders(QUARANTINE_TABLE):
        return batch_df
    min_id, max_id = batch_df.selectExpr("min(line_id)", "max(line_id)").first()
    existing_dfs = [store.read_for(LINES_TABLE, batch_df), store.read(QUARANTINE_TABLE)]
    existing_ids = union_all(df.select("line_id") for df in existing_dfs)
    ids_in_range = existing_ids.where(col("line_id").between(min_id, max_id))
    duplicate_ids = lookup_join(
        ids_in_range, batch_df.select("line_id").distinct(), "line_id", "left_semi"
    )
    return scratch.materialize(
        batch_df.distinct().join(duplicate_ids, "line_id", "left_anti")
    )


def _build_month_offsets_expr(start_expr: str, offsets: range) -> str:
    """Build a SQL expression that explodes a row into one per month offset from ``start_expr``."""
    return f"explode(array({', '.join(f'add_months({start_expr}, {offset})' for offset in offsets)}))"


def _update_platform_performance(
    store: TableStore, lines: DataFrame, scratch: ScratchSpace
) -> dict[str, TableChange]:
    """Incrementally update units, revenue and distinct game counts per platform and quarter."""
    keys = ["platform_id", "game_id", "quarter"]
    store.declare(
        _SOLD_GAMES_TABLE,
        _SOLD_GAMES_DDL,
        PartitionLayout("in_quarter", "quarter", ("game_id",)),
    )
    game_totals = scratch.materialize(sales_totals(lines, *keys[:2], SALE_QUARTER))
    sold_games = store.read_for(_SOLD_GAMES_TABLE, game_totals)
    existing_keys = sold_games.join(
        broadcast_if_small(game_totals.select(keys)), keys, "left_semi"
    )
    new_keys = game_totals.select(keys).join(existing_keys, keys, "left_anti")
    platform_totals = sales_totals(
        union_all([game_totals, new_keys.withColumn("is_first", lit(True))]),
        "platform_id",
        "quarter",
        also=["count(is_first) AS games"],
    )
    increments = with_names(platform_totals, store.star(), "platform").selectExpr(
        "platform",
        "quarter",
        "units_sold",
        "revenue_usd AS revenue",
        "games AS distinct_games_sold",
    )
    performance = (
        union_all([store.read(PLATFORM_PERFORMANCE.table), increments])
        .groupBy("platform", "quarter")
        .agg(
            expr("sum(units_sold) AS units_sold"),
            sum_money("revenue").alias("revenue"),
            expr("sum(distinct_games_sold) AS distinct_games_sold"),
        )
    )
    return {
        PLATFORM_PERFORMANCE.table: Replace(performance),
        _SOLD_GAMES_TABLE: Append(new_keys),
    }


def _update_top_games(
    store: TableStore, lines: DataFrame, scratch: ScratchSpace
) -> dict[str, TableChange]:
    """Incrementally update the top games by revenue for each rolling window.

    Revenue never decreases, so only games with new lines can enter a ranking.
    """
    store.declare(
        _GAME_MONTHS_TABLE,
        _GAME_MONTHS_DDL,
        PartitionLayout("in_month", "month", ("game_id",)),
    )
    batch_totals = scratch.materialize(sales_totals(lines, "game_id", SALE_MONTH))
    affected_folders = store.folders_for(_GAME_MONTHS_TABLE, batch_totals)
    merged_totals = sales_totals(
        store.read(_GAME_MONTHS_TABLE, affected_folders).unionByName(batch_totals),
        "game_id",
        "month",
    )

    keys = ["period_start", "game_id"]
    month_offsets = range(1 - CHART_WINDOW_MONTHS, CHART_WINDOW_MONTHS)
    window_months = batch_totals.selectExpr(
        f"{_build_month_offsets_expr('month', month_offsets)} AS month"
    )
    existing_totals = store.read_for(_GAME_MONTHS_TABLE, window_months).join(
        broadcast_if_small(batch_totals.select("game_id")), "game_id", "left_semi"
    )
    period_rows = union_all(
        [batch_totals.withColumn("is_new", lit(True)), existing_totals]
    ).selectExpr(
        "*",
        f"{_build_month_offsets_expr('month', month_offsets[:CHART_WINDOW_MONTHS])} AS period_start",
    )
    changed_totals = (
        sales_totals(period_rows, *keys, also=["bool_or(is_new) AS changed"])
        .where("changed")
        .selectExpr(*keys, "units_sold AS total_units", "revenue_usd AS total_revenue")
    )

    def select_top_n(df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY period_start ORDER BY total_revenue DESC, game_id"
        ranked = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS position")
        return ranked.where(f"position <= {CHART_TOP_N}")

    candidates = (
        union_all([select_top_n(changed_totals), store.read(TOP_GAMES.table)])
        .groupBy(keys)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("total_units", "total_revenue")
            )
        )
    )
    rankings = (
        broadcast_if_small(scratch.materialize(select_top_n(candidates)))
        .join(store.read("games"), "game_id")
        .select(
            "period_start",
            "position",
            "game_id",
            "title",
            "total_units",
            "total_revenue",
        )
    )
    return {
        TOP_GAMES.table: Replace(rankings),
        _GAME_MONTHS_TABLE: Append(merged_totals, instead_of=affected_folders),
    }


PLATFORM_PERFORMANCE = SummaryTable(
    "platform_performance",
    "platform string, quarter date, units_sold bigint, revenue decimal(24,2), "
    "distinct_games_sold bigint",
    _update_platform_performance,
)
TOP_GAMES = SummaryTable(
    "top_games_chart",
    "period_start date, position int, game_id bigint, title string, total_units bigint, "
    "total_revenue decimal(24,2)",
    _update_top_games,
)


def _make_fact_appender(fact_df: DataFrame) -> IncrementalUpdate:
    """Return an update function that appends lines to the fact table.

    The last sale id is tracked in memory, so batches do not have to read the fact table.
    """
    (last_id,) = fact_df.selectExpr("coalesce(max(sale_id), 0)").first()

    def append_sales(
        store: TableStore, lines: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        nonlocal last_id
        sales = as_new_fact(lines).withColumn("sale_id", col("sale_id") + last_id)
        last_id += lines.count()
        return {"game_sales": Append(sales)}

    return append_sales


def stream_sales(
    store: TableStore,
    feed: DataFrame,
    summaries: Sequence[SummaryTable] = (PLATFORM_PERFORMANCE, TOP_GAMES),
    interval: str | None = None,
    into_fact: bool = False,
) -> StreamingQuery:
    """Deduplicate the streaming ``feed``, load valid lines and quarantine the rest.

    Lines are validated against the store's dimension tables. A summary must include every loaded
    line, so ``summaries`` cannot change once the stream has committed a batch. With ``into_fact``,
    the same commits also append the loaded lines to ``game_sales`` with sequential ids, making
    them visible to reports.
    """
    summary_names = sorted(summary.table for summary in summaries)
    if store.notes.setdefault(_SUMMARIES_PROPERTY, summary_names) != summary_names:
        raise ValueError(
            f"this stream keeps the summaries {store.notes[_SUMMARIES_PROPERTY]}"
        )
    declare_line_tables(store)
    for summary in summaries:
        store.declare(summary.table, summary.ddl)
    update_fns = [summary.update for summary in summaries]
    if into_fact:
        update_fns.append(_make_fact_appender(store.read("game_sales")))

    def process_batch(
        batch_df: DataFrame, scratch: ScratchSpace
    ) -> dict[str, TableChange]:
        validated_lines = screen_feed(
            filter_new_lines(store, batch_df, scratch), store.star(), scratch
        )
        lines = accepted_lines(validated_lines)
        changes = build_line_changes(validated_lines)
        for update_fn in update_fns:
            changes |= update_fn(store, lines, scratch)
        return changes

    return start_stream(
        "sales", feed.drop("reported_at"), store, process_batch, interval
    )
