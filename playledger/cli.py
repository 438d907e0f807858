"""Command-line interface, run with ``python -m playledger <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import lookups, quality
from playledger.operators.calendars import Calendar
from playledger.plans import (
    catalog_history,
    catalog_load,
    catalog_merge,
    dashboard,
    database_load,
    database_sync,
    end_to_end,
    publish,
    sales_load,
    setup,
)
from playledger.plans.guarded import GuardedStore
from playledger.queries import get_query_registry
from playledger.schema import WAREHOUSE_TABLES
from playledger.session import build_session
from playledger.sources import dump, jdbc, layout, portable
from playledger.sources.response_files import stream_lines
from playledger.sources.store import TableStore
from playledger.sources.tables import read_star, read_table, stream_table
from playledger.star import Star
from playledger.streaming import catalog, corrections, landing, reviews, sales

_MAX_DISPLAY_ROWS = 100

# Options for all commands. Each command accepts those that match its function's parameter names.
_OPTIONS = {
    "name": {"required": True, "help": "which query or table"},
    "tables": {
        "required": True,
        "help": "folder with a <table>.parquet for each input table",
    },
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "output": {"required": True, "help": "folder to publish to"},
    "source": {"required": True, "help": "file or folder to read"},
    "url": {"required": True, "help": "JDBC URL of the database"},
    "lists": {
        "help": "folder with platforms, countries and genres; else the built-in lists"
    },
    "database": {
        "help": "give the tables and views lasting names in this catalog database"
    },
    "weights": {"help": "folder with market_weights; else the built-in weights"},
    "into_fact": {
        "action": "store_true",
        "help": "also add the lines to the fact for reports",
    },
    "by_market": {
        "action": "store_true",
        "help": "also keep a copy by platform and country",
    },
    "start": {"type": date.fromisoformat, "help": "first day of sale"},
    "end": {"type": date.fromisoformat, "help": "last day of sale"},
    "title": {"help": "exact title of the game"},
    "platform": {"help": "exact name of the platform"},
    "country": {"help": "exact name of the country"},
    "save_to": {"help": "write the result to this new Parquet folder"},
    "genres": {"default": "false", "help": "SQL condition on genres"},
    "games": {"default": "false", "help": "SQL condition on games"},
    "file_format": {"default": "parquet", "choices": portable.FORMATS},
    "language": {
        "default": "pt",
        "choices": ("pt", "en"),
        "help": "language of month names",
    },
    "where": {
        "nargs": 2,
        "action": "append",
        "metavar": ("TABLE", "CONDITION"),
        "default": [],
    },
    "rename": {
        "nargs": 2,
        "action": "append",
        "metavar": ("HERE", "IN_SOURCE"),
        "default": [],
    },
    "interval": {
        "help": "run until stopped, a batch every e.g. '1 minute'; else just catch up"
    },
}

COMMANDS: dict[str, Callable] = {}


def _command(run: Callable) -> Callable:
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


def _open(spark: SparkSession, warehouse: str) -> Star:
    """Read the warehouse from a table store, falling back to a directory of Parquet tables."""
    store = TableStore(spark, warehouse)
    return store.star() if store.table_names else read_star(spark, warehouse)


def _read_response_log(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a response log from a ``land-responses`` store, falling back to a plain directory."""
    store = TableStore(spark, tables)
    return (
        store.read(name)
        if name in store.table_names
        else read_table(spark, tables, name)
    )


@_command
def build(spark, tables, output, database):
    """Run or resume the end-to-end pipeline."""
    return end_to_end.build_warehouse(spark, tables, output, database, GuardedStore)


@_command
def create(spark, warehouse, lists, database):
    """Replace the warehouse with a new one containing only seed data."""
    setup.create_warehouse(
        GuardedStore(spark, warehouse), lists and read_star(spark, lists), database
    )


@_command
def first_plan(spark, warehouse, tables, lists, weights):
    """Bootstrap a new warehouse from seed data and build its initial demand plan."""
    logs = (_read_response_log(spark, tables, log) for log in landing.LOG_TABLES)
    lists = lists and read_star(spark, lists)
    weights = weights and read_table(spark, weights, "market_weights")
    return setup.bootstrap_demand_plan(
        GuardedStore(spark, warehouse), *logs, lists, weights
    )


@_command
def adopt(spark, warehouse, tables):
    """Initialize the warehouse from existing Parquet tables without copying them."""
    GuardedStore(spark, warehouse).adopt(
        tables, [table.name for table in WAREHOUSE_TABLES]
    )


@_command
def restore(spark, warehouse, source, rename):
    """Overwrite the warehouse with the contents of an INSERT dump."""
    store = GuardedStore(spark, warehouse)
    setup.restore_from_dump(store, source, dict(rename))
    return store.star().row_counts(*(table.name for table in WAREHOUSE_TABLES))


@_command
def copy_from_database(spark, warehouse, url, rename):
    """Overwrite the eight warehouse tables with data from a relational database."""
    source = jdbc.read_jdbc_star(spark, jdbc.Database(url), dict(rename))
    store = GuardedStore(spark, warehouse)
    store.start_over({table.name: source[table.name] for table in WAREHOUSE_TABLES})
    return store.star().row_counts(*(table.name for table in WAREHOUSE_TABLES))


@_command
def load_catalog(spark, warehouse, tables):
    """Ingest new games from the landed store responses."""
    logs = (_read_response_log(spark, tables, log) for log in landing.LOG_TABLES)
    return catalog_load.ingest_catalog(GuardedStore(spark, warehouse), *logs)


@_command
def load_catalog_daily(spark, warehouse, tables):
    """Run the catalog load for each day with unprocessed responses."""
    logs = (_read_response_log(spark, tables, log) for log in landing.LOG_TABLES)
    runs_df = catalog_load.ingest_catalog_daily(GuardedStore(spark, warehouse), *logs)
    return runs_df.orderBy("run_date")


@_command
def fold_history(spark, warehouse, tables):
    """Merge landed responses into the change history of titles, publishers and prices."""
    details_df = _read_response_log(spark, tables, "app_details")
    catalog_history.merge_into_history(TableStore(spark, warehouse), details_df)


@_command
def append(spark, warehouse, name, source):
    """Append Parquet rows to a warehouse table unless any violates a key or check constraint."""
    store = GuardedStore(spark, warehouse)
    row_count, violations = store.offer(name, spark.read.parquet(source))
    if violations:
        raise SystemExit(f"refused {violations}; see {store.refusals.root}")
    return f"appended {row_count} rows"


@_command
def append_sales(spark, warehouse, tables):
    """Append valid sales feed records to the fact table, skipping duplicates."""
    feed_df = read_table(spark, tables, "sales_feed")
    sales_load.append_sales_feed(GuardedStore(spark, warehouse), feed_df)


@_command
def reload_sales(spark, warehouse, tables):
    """Overwrite the fact table with the valid sales feed records."""
    feed_df = read_table(spark, tables, "sales_feed")
    return sales_load.reload_sales(GuardedStore(spark, warehouse), feed_df)


@_command
def merge_sales(spark, warehouse, tables):
    """Merge the sales feed into the fact table."""
    store = GuardedStore(spark, warehouse)
    sales_load.merge_sales_feed(store, read_table(spark, tables, "sales_feed"))
    return quality.sales_load_summary(store.read("game_sales"))


@_command
def lay_out_sales(spark, warehouse, by_market):
    """Write the fact table in a layout organized by month and game."""
    store = GuardedStore(spark, warehouse)
    layout.write_sales_layout(store, store.read("game_sales"), by_market)


@_command
def compact(spark, warehouse):
    """Compact tables that appends have fragmented across multiple directories."""
    store = GuardedStore(spark, warehouse)
    store.compact(
        *(name for name in store.table_names if not store.single_location(name))
    )


@_command
def delete(spark, warehouse, genres, games):
    """Delete genres and games with no sales, cascading to their bridge table rows."""
    return catalog_load.cascade_delete(GuardedStore(spark, warehouse), genres, games)


@_command
def merge_duplicates(spark, warehouse):
    """Merge duplicate studios and games."""
    return catalog_merge.merge_duplicates(GuardedStore(spark, warehouse)).where(
        "group_size > 1"
    )


@_command
def check(spark, warehouse):
    """List warehouse constraint violations and exit with status 1 if there are any."""
    star = _open(spark, warehouse)
    violations_df = quality.find_constraint_violations(
        {table.name: star[table.name] for table in WAREHOUSE_TABLES}
    )
    violations = sorted(violations_df.collect())
    for table, columns, rule, row_count in violations:
        print(f"{table}({columns}): {rule} is broken by {row_count} rows")
    if violations:
        raise SystemExit(1)
    return "all constraints hold"


@_command
def publish_results(spark, warehouse, output):
    """Publish the results of the ten business queries."""
    return publish.publish_business_results(
        _open(spark, warehouse), TableStore(spark, output)
    )


@_command
def publish_sql(spark, warehouse, database):
    """Register tables and views in the SQL catalog and keep them in sync with later loads."""
    database = database or "playledger"
    GuardedStore(spark, warehouse).publish_as(database)
    return publish.get_published_control_totals(spark, database)


@_command
def lookup(spark, database, start, end, title, platform, country):
    """Look up individual sales through the SQL catalog, minimizing the data scanned."""
    sales_filter = lookups.Lookup(start, end, title, platform, country)
    return lookups.lookup_sales(spark, database or "playledger", sales_filter)


@_command
def refresh_model(spark, warehouse, output, language):
    """Refresh the report model tables that a BI tool imports."""
    star = _open(spark, warehouse)
    model_store = TableStore(spark, output)
    return publish.refresh_report_model(star, model_store, Calendar(language=language))


@_command
def refresh_dashboard(spark, warehouse, output, where, language):
    """Refresh the dataset for each dashboard visual."""
    filters = {
        table: " AND ".join(f"({c})" for t, c in where if t == table)
        for table, _ in where
    }
    star = _open(spark, warehouse)
    target_store = TableStore(spark, output)
    return dashboard.refresh_dashboard(
        star, target_store, filters, Calendar(language=language)
    )


@_command
def export_dump(spark, warehouse, output):
    """Export the warehouse as INSERT statements."""
    return dump.export_insert_dump(_open(spark, warehouse), output)


@_command
def export_snapshot(spark, warehouse, output, file_format):
    """Export a warehouse snapshot using portable data types."""
    return portable.export_portable_snapshot(
        _open(spark, warehouse), output, file_format
    )


@_command
def copy_to_database(spark, warehouse, url):
    """Overwrite the rows in a relational database's eight tables with the warehouse data."""
    database = jdbc.Database(url)
    jdbc.write_jdbc_tables(_open(spark, warehouse), database)
    return quality.table_checksums(jdbc.read_jdbc_star(spark, database))


@_command
def load_database(spark, warehouse, url, output):
    """Reload a database that enforces key constraints, quarantining rows it would reject."""
    star = _open(spark, warehouse)
    quarantine = TableStore(spark, output)
    return database_load.load_constrained_database(star, jdbc.Database(url), quarantine)


@_command
def sync_database(spark, url, tables, output):
    """Sync restated sales and changed scores to a relational database in one transaction."""
    changes = read_table(spark, tables, "sales_feed"), _read_response_log(
        spark, tables, "app_reviews"
    )
    counts = database_sync.sync_database(
        jdbc.Database(url), *changes, TableStore(spark, output)
    )
    return f"{counts.deleted} sales deleted, {counts.inserted} inserted, {counts.rescored} games rescored"


@_command
def land_responses(spark, output, source, interval):
    """Ingest JSON Lines response files into typed log tables, quarantining malformed lines."""
    store = TableStore(spark, output)
    lines_df = stream_lines(spark, source)
    landing.stream_response_files(store, lines_df, interval).awaitTermination()


@_command
def stream_sales(spark, warehouse, tables, interval, into_fact):
    """Stream the sales feed, keeping the platform totals and charts up to date."""
    store = GuardedStore(spark, warehouse)
    feed_df = stream_table(spark, tables, "sales_feed")
    sales.stream_sales(
        store, feed_df, interval=interval, into_fact=into_fact
    ).awaitTermination()


@_command
def stream_corrections(spark, warehouse, tables, interval):
    """Upsert the latest record per game, platform, country and month into the fact table."""
    store = GuardedStore(spark, warehouse)
    feed_df = stream_table(spark, tables, "sales_feed")
    corrections.stream_corrections(store, feed_df, interval).awaitTermination()


@_command
def stream_catalog(spark, warehouse, tables, interval):
    """Ingest new games from the stream of app details responses."""
    details_df = stream_table(spark, tables, "app_details")
    catalog.stream_catalog(
        GuardedStore(spark, warehouse), details_df, interval
    ).awaitTermination()


@_command
def stream_scores(spark, output, tables, interval):
    """Update each app's review score from the stream of review responses."""
    reviews_df = stream_table(spark, tables, "app_reviews")
    reviews.stream_review_scores(
        TableStore(spark, output), reviews_df, interval
    ).awaitTermination()


@_command
def stream_pairs(spark, output, tables, interval):
    """Join streaming app details responses to subsequent review responses."""
    logs = (stream_table(spark, tables, log) for log in ("app_details", "app_reviews"))
    reviews.stream_response_pairs(
        TableStore(spark, output), *logs, interval
    ).awaitTermination()


@_command
def show(spark, warehouse, name):
    """Print the first rows of a table in the warehouse or any other published store."""
    store = TableStore(spark, warehouse)
    if name not in store.table_names:
        raise SystemExit(
            f"no table {name}; there are: {', '.join(sorted(store.table_names))}"
        )
    return store.read(name)


@_command
def query(spark, name, tables, save_to):
    """Run a registered query against a directory of tables."""
    registry = get_query_registry()
    if name not in registry:
        raise SystemExit(f"no query {name}; there are: {', '.join(sorted(registry))}")
    result_df = registry[name](spark, tables)
    return result_df.write.parquet(save_to) if save_to else result_df


def _get_parameter_names(run: Callable) -> list[str]:
    return list(inspect.signature(run).parameters)[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, run in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for option in _get_parameter_names(run):
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    result = COMMANDS[arguments.pop("command")](build_session(), **arguments)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)
