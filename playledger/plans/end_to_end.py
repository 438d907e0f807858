"""The end-to-end pipeline, from raw inputs to a loaded and exported warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.functions.arithmetic import sum_narrow_money
from playledger.operators.quality import summarize_tables
from playledger.plans.catalog_load import ingest_catalog
from playledger.plans.publish import VIEWS, create_view
from playledger.plans.sales_load import reload_sales
from playledger.schema import GAME_SALES, WAREHOUSE_TABLES
from playledger.sources.dump import export_insert_dump
from playledger.sources.portable import export_portable_snapshot
from playledger.sources.store import TableStore
from playledger.sources.tables import read_star, read_table

_FINISHED_STAGES_PROPERTY = "finished_stages"
_INITIAL_ROWS_PROPERTY = "starting_rows"


def build_warehouse(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    database: str | None = None,
    store_type: type[TableStore] = TableStore,
) -> DataFrame:
    """Build ``warehouse``, ``dump`` and ``snapshot`` under ``output_folder``; summarize each table.

    The warehouse is initialized with the input dimension tables and an empty fact table. Finished
    stages are checkpointed in the store and skipped on restart. A stage interrupted before its
    checkpoint is rerun, which is safe because every stage is idempotent. A finished build is left
    unchanged; load later inputs with the individual jobs. If ``database`` is given, the tables and
    views are registered there persistently.
    """
    store = store_type(spark, f"{output_folder}/warehouse")

    def read_input(name: str) -> DataFrame:
        return read_table(spark, input_folder, name)

    def initialize_warehouse() -> None:
        input_star = read_star(spark, input_folder)
        table_names = [
            table.name for table in WAREHOUSE_TABLES if table is not GAME_SALES
        ]
        store.start_over({name: input_star[name] for name in table_names})
        store.notes[_INITIAL_ROWS_PROPERTY] = store.star().row_counts(*table_names)

    stages = {
        "start": initialize_warehouse,
        "catalog": lambda: ingest_catalog(
            store, read_input("app_details"), read_input("app_reviews")
        ),
        "sales": lambda: reload_sales(store, read_input("sales_feed")),
        "dump": lambda: export_insert_dump(store.star(), f"{output_folder}/dump"),
        "snapshot": lambda: export_portable_snapshot(
            store.star(), f"{output_folder}/snapshot"
        ),
    }
    for name, run_stage in stages.items():
        finished_stages = store.notes.get(_FINISHED_STAGES_PROPERTY, [])
        if name not in finished_stages:
            run_stage()
            store.commit({}, {_FINISHED_STAGES_PROPERTY: [*finished_stages, name]})

    if database:
        store.publish_as(database)
    # Temporary views are session-scoped, so recreate them on every run.
    star = store.star()
    for view in VIEWS:
        create_view(star, view)

    summary_inputs = {
        table.name: star[table.name].select() for table in WAREHOUSE_TABLES
    }
    summary_inputs[GAME_SALES.name] = star.game_sales
    initial_counts = ", ".join(
        f"'{name}', {n}L" for name, n in store.notes[_INITIAL_ROWS_PROPERTY].items()
    )
    return summarize_tables(
        summary_inputs,
        "table_name",
        expr("sum(units_sold) AS total_units"),
        sum_narrow_money("revenue_usd").alias("total_revenue"),
    ).selectExpr(
        "table_name",
        "row_count",
        f"row_count - coalesce(map({initial_counts})[table_name], 0) AS rows_added",
        "total_units",
        "total_revenue",
    )
