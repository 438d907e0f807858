"""Jobs that publish the business results and the reporting model from one warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from playledger.functions.arithmetic import MONEY_TYPE, sum_money
from playledger.operators import business
from playledger.operators.calendars import (
    Calendar,
    auto_date_hierarchy,
    build_date_dimension,
)
from playledger.operators.measures import with_game_category
from playledger.operators.quality import summarize_tables
from playledger.operators.rollups import sales_totals
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Replace, TableStore
from playledger.star import Star

# Grouping keys of the two rollups used to avoid scanning the fact table once per query.
ROLLUPS = {
    "markets": ("platform_id", "country_id", "trunc(sale_date, 'month') AS sale_date"),
    "games": ("game_id", "platform_id"),
}

# Each query's operator, source rollup and revenue column.
BUSINESS_QUERIES = {
    "platform_sales": (business.platform_sales, "markets", "total_revenue"),
    "top_publishers": (business.top_publishers, "games", "total_revenue"),
    "top_genre_per_platform": (business.top_genre_per_platform, "games", "revenue"),
    "country_revenue": (business.country_revenue, "markets", "total_revenue"),
    "quarterly_revenue": (business.quarterly_revenue, "markets", "total_revenue"),
    "monthly_growth": (business.monthly_growth, "markets", "revenue"),
    "average_ticket": (business.average_ticket, "markets", "NULL"),
    "top_games": (business.top_games, "games", "total_revenue"),
    "indie_comparison": (business.indie_comparison, "games", "total_revenue"),
    "underrated_games": (business.underrated_games, "games", "total_revenue"),
}

# Each view's operator and revenue column.
VIEWS = {
    "vw_executive_summary": (business.vw_executive_summary, "revenue_usd"),
    "vw_platform_performance": (business.vw_platform_performance, "revenue"),
    "vw_genre_revenue": (business.vw_genre_revenue, "revenue_usd"),
}


def create_view(star: Star, name: str) -> DataFrame:
    """Create or replace one of ``VIEWS`` as a temporary view, and return it."""
    VIEWS[name][0](star).createOrReplaceTempView(name)
    return star.spark.table(name)


def get_published_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, units and revenue of each warehouse table and view in ``database``."""
    objects = {
        table.name: spark.table(f"{database}.{table.name}").select()
        for table in WAREHOUSE_TABLES
    }
    revenue_columns = {"game_sales": "revenue_usd"} | {
        name: spec[-1] for name, spec in VIEWS.items()
    }
    for name, column in revenue_columns.items():
        measure_exprs = (
            "bigint(units_sold) AS units",
            f"CAST({column} AS {MONEY_TYPE}) AS revenue",
        )
        objects[name] = spark.table(f"{database}.{name}").selectExpr(*measure_exprs)
    views = [
        table.name
        for table in spark.catalog.listTables(database)
        if table.tableType == "VIEW"
    ]
    object_type = (
        when(col("object_name").isin(views), "view")
        .otherwise("table")
        .alias("object_type")
    )
    aggregates = expr("sum(units) AS total_units"), sum_money("revenue").alias(
        "total_revenue"
    )
    summary = summarize_tables(objects, "object_name", *aggregates)
    return summary.select("object_name", object_type, *summary.columns[1:])


def publish_business_results(star: Star, target: TableStore) -> DataFrame:
    """Write the ten query results in one commit, create the three views, and return control totals.

    The views are temporary views over ``star``. Use ``TableStore.publish_as`` for persistent ones.
    """
    totals = {
        name: sales_totals(star.game_sales, *keys) for name, keys in ROLLUPS.items()
    }
    with ScratchSpace(star.spark) as scratch:
        rollups = scratch.materialize_all(totals)
        target.commit(
            {
                name: Replace(query(star.replace(game_sales=rollups[rollup])))
                for name, (query, rollup, _) in BUSINESS_QUERIES.items()
            }
        )
    published = {
        name: (target.read(name), spec[-1]) for name, spec in BUSINESS_QUERIES.items()
    }
    published |= {
        name: (create_view(star, name), spec[-1]) for name, spec in VIEWS.items()
    }
    revenues = {
        name: df.selectExpr(f"CAST({column} AS {MONEY_TYPE}) AS revenue")
        for name, (df, column) in published.items()
    }
    return summarize_tables(
        revenues, "result_name", sum_money("revenue").alias("revenue_total")
    )


def refresh_report_model(
    star: Star, model: TableStore, calendar: Calendar = Calendar()
) -> DataFrame:
    """Overwrite the tables that a BI tool imports, and return a summary of the stored model.

    The model extends the warehouse with the game category, genre view and three date dimensions.
    """
    date_dimensions = {
        "sale_calendar": build_date_dimension(star.spark, calendar),
        "release_calendar": auto_date_hierarchy(
            star.games, ("release_date",), calendar.language
        ),
        "created_calendar": auto_date_hierarchy(
            star.games, ("created_at",), calendar.language
        ),
    }
    tables = {
        **{table.name: star[table.name] for table in WAREHOUSE_TABLES},
        "games": with_game_category(star.games),
        "vw_genre_revenue": business.vw_genre_revenue(star),
        **date_dimensions,
    }
    model.commit({name: Replace(df) for name, df in tables.items()})

    summary_columns = {name: ["calendar_date"] for name in date_dimensions}
    summary_columns |= {
        "games": ["category"],
        "game_sales": ["revenue_usd"],
        "vw_genre_revenue": ["revenue_usd"],
    }
    return summarize_tables(
        {
            name: model.read(name).select(summary_columns.get(name, []))
            for name in tables
        },
        "table_name",
        expr("min(calendar_date) AS first_date"),
        expr("max(calendar_date) AS last_date"),
        sum_money("revenue_usd").alias("revenue_usd"),
        expr("count_if(category = 'Indie') AS indie_rows"),
    ).withColumn("indie_rows", expr("IF(table_name = 'games', indie_rows, NULL)"))
