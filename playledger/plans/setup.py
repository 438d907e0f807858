"""Jobs that seed a warehouse, bootstrap its first demand plan, or restore it from a dump."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playledger.operators.calendars import Calendar
from playledger.operators.frames import union_all
from playledger.operators.markets import build_demand_plan
from playledger.operators.numbering import compute_range_bounds, with_row_numbers
from playledger.plans.catalog_load import ingest_catalog
from playledger.schema import (
    COUNTRIES,
    GENRES,
    MARKET_WEIGHTS,
    PLATFORMS,
    WAREHOUSE_TABLES,
)
from playledger.seeds import seed_dimensions, seed_market_weights
from playledger.sources.dump_reader import DumpReader, MalformedDumpError
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Replace, TableStore
from playledger.star import Star

SEED_TABLES = (PLATFORMS, COUNTRIES, GENRES)
DEMAND_PLAN_TABLE = "demand_plan"


def create_warehouse(
    store: TableStore, seed_data: Star | None = None, database: str | None = None
) -> None:
    """Replace the eight tables by empty ones, but for the platforms, countries and genres.

    Those come from ``lists``, or else from ``seeds``, and are renumbered from 1 in id order. With a
    ``database``, the tables and views also get lasting names there for SQL users.
    """
    seed_data = seed_data or seed_dimensions(store.spark)
    seed_dfs = {
        table: seed_data[table.name].withColumnRenamed(table.id_column, "given_id")
        for table in SEED_TABLES
    }
    bounds = compute_range_bounds(union_all(seed_dfs.values()), "given_id")
    store.start_over(
        {
            table.name: table.conform(
                with_row_numbers(df, table.id_column, ["given_id"], cuts=bounds)
            )
            for table, df in seed_dfs.items()
        }
    )
    if database:
        store.publish_as(database)


def bootstrap_demand_plan(
    store: TableStore,
    details: DataFrame,
    reviews: DataFrame | None = None,
    seed_data: Star | None = None,
    weights: DataFrame | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Initialize an empty warehouse, build its first demand plan, and return the stored plan.

    Seed data and market weights default to the built-in values; an empty ``weights`` table also
    falls back to the default. The catalog is loaded from the storefront responses. An existing
    warehouse is reused, so the job is safe to rerun after an interruption.
    """
    if not store.table_names:
        create_warehouse(store, seed_data)
    if weights is None or weights.isEmpty():
        weights = seed_market_weights(store.spark)
    ingest_catalog(store, details, reviews)
    plan = build_demand_plan(store.star(), weights, calendar)
    store.commit(
        {MARKET_WEIGHTS.name: Replace(weights), DEMAND_PLAN_TABLE: Replace(plan)}
    )
    return store.read(DEMAND_PLAN_TABLE)


def restore_from_dump(
    store: TableStore, location: str, name_mapping: Mapping[str, str] | None = None
) -> None:
    """Overwrite the warehouse with the contents of a dump. See ``DumpReader`` for the arguments.

    Nothing is published if a statement is malformed or row counts differ from those the dump declares.
    """
    with ScratchSpace(store.spark) as scratch:
        reader = DumpReader(location, scratch, name_mapping)
        expected_counts = reader.announced_rows()

        def validate_row_counts(restored: Star) -> None:
            for name, count in restored.row_counts(
                *(table.name for table in WAREHOUSE_TABLES)
            ).items():
                if count != (expected := expected_counts.get(name, 0)):
                    raise MalformedDumpError(
                        f"malformed dump: {name} has {count}/{expected} rows"
                    )

        tables = {table.name: reader.rows(table.name) for table in WAREHOUSE_TABLES}
        store.start_over(tables, check=validate_row_counts if expected_counts else None)
