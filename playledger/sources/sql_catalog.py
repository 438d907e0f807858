"""Register the stored warehouse as tables and views in the Spark catalog.

They last as long as the catalog, so they persist across applications if the session has a metastore.

In addition to ``game_sales``, two views expose the fact table with a ``sale_month`` column. If the
fact table is partitioned by month, they are backed by partitioned tables, and filtering on that
column prunes partitions. ``sales_by_game`` is sorted for lookups by game, and ``sales_by_market``
for lookups by platform and country.

An external table cannot filter out soft-deleted rows. So from the first commit that retracts sales,
both views exclude those rows, and ``game_sales`` becomes a view as well.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import batched
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import SparkSession

from playledger.functions.arithmetic import MONEY_TYPE
from playledger.operators.joins import hash_join_hint
from playledger.schema import GAME_SALES, WAREHOUSE_TABLES, Field, Table
from playledger.star import Star

# The catalog stores views as SQL text. These mirror the views and plans in ``operators.business``.
VIEW_DEFINITIONS = {
    "vw_executive_summary": """
        SELECT /*+ {games}(titles), {platforms}(platforms), {countries}(countries) */
            sale_month AS month, platforms.name AS platform,
            countries.name AS country, game_title, publisher, is_indie, positive_review_pct,
            units_sold, revenue_usd
        FROM {db}.sales_by_game
        JOIN (
            SELECT game_id, title AS game_title, name AS publisher, is_indie, positive_review_pct
            FROM {db}.games JOIN {db}.publishers USING (publisher_id)
        ) AS titles USING (game_id)
        JOIN {db}.platforms USING (platform_id)
        JOIN {db}.countries USING (country_id)""",
    "vw_platform_performance": """
        SELECT name AS platform, quarter, sum(units) AS units_sold,
            CAST(sum(revenue) AS {money}) AS revenue, count(*) AS distinct_games_sold
        FROM (
            SELECT platform_id, game_id, trunc(sale_month, 'quarter') AS quarter,
                sum(units_sold) AS units, sum(revenue_usd) AS revenue
            FROM {db}.sales_by_game GROUP BY ALL
        )
        JOIN {db}.platforms USING (platform_id)
        GROUP BY name, quarter""",
    "vw_genre_revenue": """
        SELECT name AS genre, CAST(sum(revenue) AS {money}) AS revenue_usd, sum(units) AS units_sold
        FROM (
            SELECT game_id, sum(units_sold) AS units, sum(revenue_usd) AS revenue
            FROM {db}.game_sales GROUP BY game_id
        )
        LEFT SEMI JOIN {db}.games USING (game_id)
        JOIN (SELECT DISTINCT game_id, genre_id FROM {db}.game_genres) USING (game_id)
        JOIN {db}.genres USING (genre_id)
        GROUP BY name""",
}

# Dimensions joined to unaggregated sales. Their join hints are chosen by table size at each commit.
_HASH_JOIN_TABLES = ("games", "platforms", "countries")
_PARTITIONS_PER_STATEMENT = 500
_SALE_COLUMNS_SQL = ", ".join(GAME_SALES.columns)


class FactPartitions(NamedTuple):
    """The ``sale_month=<date>`` partition directories backing each fact view, if any."""

    sales_by_game: Sequence[str] = ()
    sales_by_market: Sequence[str] = ()


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_column_ddl(field: Field) -> str:
    parts = [
        field.name,
        f"varchar({field.max_length})" if field.max_length else field.type,
    ]
    if field.default:
        parts.append(f"DEFAULT {field.default}")
    if field.comment:
        parts.append(f"COMMENT {_quote_literal(field.comment)}")
    return " ".join(parts)


def build_table_ddl(table: Table, database: str, location: str) -> str:
    """Build the DDL for an external table with the declared types, lengths, defaults and comments."""
    columns = ", ".join(map(_build_column_ddl, table.fields))
    comment = f" COMMENT {_quote_literal(table.comment)}" if table.comment else ""
    return (
        f"CREATE TABLE {database}.{table.name} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup true){comment} LOCATION {_quote_literal(location)}"
    )


def _build_location_glob(paths: Sequence[str]) -> str:
    """Combine paths into one glob pattern, since a catalog table has a single location."""
    if len(paths) == 1:
        return paths[0]
    escaped = [re.sub(r"([\\{},*?\[\]])", r"\\\1", path) for path in paths]
    common_dir = commonprefix(escaped).rpartition("/")[0]
    return (
        f"{common_dir}/{{{','.join(path[len(common_dir) + 1 :] for path in escaped)}}}"
    )


def _create_partitioned_fact(
    spark: SparkSession,
    name: str,
    db_location: str,
    partition_dirs: Sequence[str],
    key_types: Mapping[str, str],
) -> None:
    """Create a table with one partition per directory. Each month has one directory per load.

    The schema is the fact table's columns plus the retraction key columns in ``key_types``.
    """
    extra_columns = [
        f"{key} {sql_type}"
        for key, sql_type in key_types.items()
        if key not in GAME_SALES.columns
    ]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join([GAME_SALES.ddl, *extra_columns])}) USING parquet "
        f"PARTITIONED BY (sale_month date, part int) LOCATION {_quote_literal(db_location)}"
    )
    partition_specs = (
        f"PARTITION (sale_month = '{path.rpartition('=')[2]}', part = {index}) "
        f"LOCATION {_quote_literal(path)}"
        for index, path in enumerate(partition_dirs)
    )
    for batch in batched(partition_specs, _PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(batch)}")


def _create_fact_version_tables(
    spark: SparkSession,
    name: str,
    db_location: str,
    partition_dirs: Sequence[str],
    retraction_dirs: Sequence[str],
) -> str:
    """Create the backing tables for one fact table version and return the FROM clause that reads it."""
    key_types = (
        dict(spark.read.parquet(retraction_dirs[-1]).dtypes) if retraction_dirs else {}
    )
    _create_partitioned_fact(spark, name, db_location, partition_dirs, key_types)
    if not retraction_dirs:
        return name
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_retracted ({', '.join(map(' '.join, key_types.items()))}) "
        f"USING parquet OPTIONS (recursiveFileLookup true) "
        f"LOCATION {_quote_literal(_build_location_glob(retraction_dirs))}"
    )
    return f"{name} LEFT ANTI JOIN {name}_retracted USING ({', '.join(key_types)})"


def _get_view_source(spark: SparkSession, view: str) -> str | None:
    """Return a fact view's ``source`` property, or None if the view or property is missing."""
    if not spark.catalog.tableExists(view):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get("source")


def _create_or_replace_view(
    spark: SparkSession, view: str, source: str, query: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES (source = '{source}') AS {query}"
    )


def _register_fact_view(
    spark: SparkSession,
    database: str,
    view: str,
    db_location: str,
    partition_dirs: Sequence[str],
    retraction_dirs: Sequence[str],
) -> None:
    """Atomically point a fact view at its new partitions and retractions.

    Partitions cannot be swapped atomically, so each version gets its own backing tables. The
    previous version's tables are kept for queries that have already resolved the view.
    """
    version_hash = sha256(
        repr([*partition_dirs, *retraction_dirs]).encode()
    ).hexdigest()[:16]
    source = f"{view}_parts_{version_hash}" if partition_dirs else GAME_SALES.name
    previous_source = _get_view_source(spark, f"{database}.{view}")
    if source == previous_source:
        return
    relation = f"{database}.{source}"
    month_sql = "trunc(sale_date, 'month') AS sale_month"
    if partition_dirs:
        relation = _create_fact_version_tables(
            spark, relation, db_location, partition_dirs, retraction_dirs
        )
        month_sql = "sale_month"
    _create_or_replace_view(
        spark,
        f"{database}.{view}",
        source,
        f"SELECT {_SALE_COLUMNS_SQL}, {month_sql} FROM {relation}",
    )
    for table in spark.sql(
        f"SHOW TABLES IN {database} LIKE '{view}_parts_*'"
    ).collect():
        match = re.fullmatch(
            f"({view}_parts_[0-9a-f]{{16}})(_retracted)?", table.tableName
        )
        if match and match[1] not in (source, previous_source):
            spark.sql(f"DROP TABLE {database}.{table.tableName}")


def register_warehouse(
    spark: SparkSession,
    database: str,
    root: str,
    table_paths: Mapping[str, Sequence[str]],
    fact_partitions: FactPartitions = FactPartitions(),
    retraction_dirs: Sequence[str] = (),
) -> None:
    """Point the eight tables of ``database`` at their ``table_paths``, and define the views.

    Missing objects are created, and no data is copied. Other sessions that have already read a
    table see the change after ``REFRESH TABLE``. ``retraction_dirs`` hold the keys of rows in
    ``fact_partitions`` that no table or view should expose. When ``game_sales`` changes from a table
    to a view or back, it is briefly missing from the catalog.
    """
    db_location = f"{root}/{database}.db"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(db_location)}"
    )
    table_types = {
        t.name: t.tableType
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    }
    if managed_tables := sorted(
        name for name in table_paths if table_types.get(name) == "MANAGED"
    ):
        raise ValueError(f"the managed tables {managed_tables} would lose their files")
    fact_table = f"{database}.{GAME_SALES.name}"
    was_view = (
        table_types.get(GAME_SALES.name) == "VIEW"
        and _get_view_source(spark, fact_table) == "sales_by_game"
    )
    is_view = bool(fact_partitions.sales_by_game and (retraction_dirs or was_view))
    if was_view and not is_view:
        spark.sql(f"DROP VIEW {fact_table}")
        del table_types[GAME_SALES.name]
    for table in WAREHOUSE_TABLES:
        if table is GAME_SALES and is_view:
            continue
        location = _build_location_glob(table_paths[table.name] or [db_location])
        if table.name in table_types:
            spark.sql(
                f"ALTER TABLE {database}.{table.name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            spark.sql(build_table_ddl(table, database, location))
    for view, partition_dirs in fact_partitions._asdict().items():
        _register_fact_view(
            spark, database, view, db_location, partition_dirs, retraction_dirs
        )
    if is_view and not was_view:
        spark.sql(f"DROP TABLE IF EXISTS {fact_table}")
        _create_or_replace_view(
            spark,
            fact_table,
            "sales_by_game",
            f"SELECT {_SALE_COLUMNS_SQL} FROM {database}.sales_by_game",
        )
    hints = {
        name: hash_join_hint(spark.table(f"{database}.{name}"))
        for name in _HASH_JOIN_TABLES
    }
    for name, definition in VIEW_DEFINITIONS.items():
        query = definition.format(db=database, money=MONEY_TYPE, **hints)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def read_star_schema(spark: SparkSession, database: str) -> Star:
    return Star(spark, lambda name: spark.table(f"{database}.{name}"))
