"""Entry points that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.catalog import with_studio_names
from playledger.operators.quality import SALE_DIMENSIONS
from playledger.plans.catalog_load import CATALOG_TABLES
from playledger.queries.workspace import create_empty_store, create_store_from_tables
from playledger.sources.store import TableStore
from playledger.sources.tables import read_table, stream_table
from playledger.streaming import catalog, corrections, reviews, sales


def _run_sales_stream(
    spark: SparkSession, folder: str, *summaries: sales.SummaryTable
) -> TableStore:
    store = create_store_from_tables(spark, folder, SALE_DIMENSIONS)
    feed_stream = stream_table(spark, folder, "sales_feed")
    sales.stream_sales(store, feed_stream, summaries).awaitTermination()
    return store


def stream_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed into a fact table and return the loaded rows."""
    lines_df = _run_sales_stream(spark, folder).read(sales.LINES_TABLE)
    return lines_df.selectExpr("*", "trunc(sale_date, 'month') AS month")


def stream_platform_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed and return the stored totals by platform and quarter."""
    store = _run_sales_stream(spark, folder, sales.PLATFORM_PERFORMANCE)
    return store.read(sales.PLATFORM_PERFORMANCE.table)


def stream_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed and return the stored top ten games for each three-month period."""
    return _run_sales_stream(spark, folder, sales.TOP_GAMES).read(sales.TOP_GAMES.table)


def stream_sales_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the streaming sales feed and return one row per game, platform, country and month."""
    store = create_store_from_tables(spark, folder, SALE_DIMENSIONS)
    feed_stream = stream_table(spark, folder, "sales_feed")
    corrections.stream_corrections(store, feed_stream).awaitTermination()
    return store.read("game_sales").selectExpr(
        *("game_id", "platform_id", "country_id", "month", "sale_id AS line_id"),
        *("sale_date", "units_sold", "revenue_usd", "superseded_lines"),
    )


def stream_catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream app details responses into the catalog and return the newly inserted games."""
    store = create_store_from_tables(spark, folder, CATALOG_TABLES)
    catalog.stream_catalog(
        store, stream_table(spark, folder, "app_details")
    ).awaitTermination()
    new_games_df = store.read("games").join(
        store.read(catalog.ORIGINS_TABLE), "game_id"
    )
    return with_studio_names(store.star(), new_games_df).select(
        "store_appid",
        "game_id",
        "response_id",
        "title",
        "publisher",
        "developer",
        "base_price_usd",
        "is_indie",
    )


def stream_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review responses and return each app's current score and its change since loading."""
    store = create_empty_store(spark)
    reviews_stream = stream_table(spark, folder, "app_reviews")
    reviews.stream_review_scores(store, reviews_stream).awaitTermination()
    return reviews.compute_score_changes(
        reviews.get_current_scores(store), read_table(spark, folder, "games")
    )


def stream_pair_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both response logs and return each app details response joined to its reviews."""
    store = create_empty_store(spark)
    response_streams = (
        stream_table(spark, folder, name) for name in ("app_details", "app_reviews")
    )
    reviews.stream_response_pairs(store, *response_streams).awaitTermination()
    return reviews.read_response_pairs(store)
