"""Integrity checks. Parquet enforces no constraints, so those in ``schema`` are checked here.

``tables`` maps table names to DataFrames; each check covers only the tables passed to it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, bool_and, col, expr, get, lit

from playledger.functions.arithmetic import sum_narrow_money
from playledger.operators.frames import union_all
from playledger.operators.rollups import (
    DISTINCT_GAMES,
    SALE_MONTH,
    game_set_totals,
    id_bitmap_sql,
    id_block_sql,
    sales_totals,
)
from playledger.schema import (
    APP_DETAILS,
    APP_REVIEWS,
    GAME_SALES,
    MAX_REVENUE,
    MAX_UNITS,
    SALE_MEASURE_COLUMNS,
    SALE_VALUE_COLUMNS,
    SALES_FEED,
    TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

Tables = Mapping[str, DataFrame]

SALE_DIMENSIONS = ("games", "platforms", "countries")


class EmptyDimensionError(RuntimeError):
    """Raised when sales are loaded or planned while a required dimension is empty."""


def require_dimensions(star: Star) -> dict[str, int]:
    """Return the row counts of games, platforms and countries; raise if any of them is empty."""
    counts = star.row_counts(*SALE_DIMENSIONS)
    empty = [name for name, count in counts.items() if count == 0]
    if empty:
        raise EmptyDimensionError(
            f"no rows in {', '.join(empty)}; load the dimensions first"
        )
    return counts


def sales_load_summary(sales: DataFrame) -> DataFrame:
    """Return one row of control totals: row count, units and revenue."""
    return sales_totals(sales).selectExpr(
        "sale_rows AS row_count",
        "units_sold AS total_units",
        "revenue_usd AS total_revenue",
    )


def row_rules(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield a table's row constraints as (column, rule name, SQL predicate for a violation)."""
    for field in table.fields:
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.max_length:
            yield field.name, "max_length", f"length({field.name}) > {field.max_length}"
        if field.non_negative:
            yield field.name, "non_negative", f"{field.name} < 0"
    if table is SALES_FEED:
        yield "units_sold", "range", f"units_sold NOT BETWEEN {-MAX_UNITS - 1} AND {MAX_UNITS}"
        yield "revenue_usd", "range", f"abs(revenue_usd) > {MAX_REVENUE}"


def check_row_constraints(tables: Tables) -> DataFrame:
    """Count the rows that violate each null, length, sign and range rule, in one scan per table."""

    def count_violations(name: str) -> DataFrame:
        rule_exprs = [
            f"('{column}', '{rule}', count(*), count_if({violation}))"
            for column, rule, violation in row_rules(TABLES[name])
        ]
        return (
            tables[name]
            .selectExpr(f"array({', '.join(rule_exprs)}) AS rules")
            .selectExpr(
                f"'{name}' AS table_name",
                "inline(rules) AS (column_name, rule, checked_rows, violations)",
            )
        )

    return union_all(map(count_violations, tables))


def _unique_keys(tables: Tables) -> list[tuple[Table, list[str]]]:
    """List the keys to check for duplicates. Repeated app requests are allowed but reported."""
    keys = []
    for table in (TABLES[name] for name in tables):
        extra_keys = [["appid"]] if table in (APP_DETAILS, APP_REVIEWS) else []
        keys += [(table, key) for key in table.unique_keys + extra_keys]
    return keys


def _key_values(tables: Tables) -> list[DataFrame]:
    """Return each key's non-null values as ``part_<i>`` columns, tagged with its ``key_no``."""
    return [
        tables[table.name]
        .dropna(subset=columns)
        .selectExpr(
            f"{key_no} AS key_no", *(f"{c} AS part_{i}" for i, c in enumerate(columns))
        )
        for key_no, (table, columns) in enumerate(_unique_keys(tables))
    ]


def _verify_unique_id_keys(key_dfs: list[DataFrame]) -> set[int]:
    """Return the ``key_no`` of each id key that has no duplicates, without shuffling every id.

    A block of ids has no duplicates if its bitmap's bit count equals its row count.
    """
    id_dfs = [df for df in key_dfs if df.dtypes[1:] == [("part_0", "bigint")]]
    if not id_dfs:
        return set()
    blocks = (
        union_all(id_dfs)
        .groupBy("key_no", expr(id_block_sql("part_0")))
        .agg(expr(f"count(*) = bit_count({id_bitmap_sql('part_0')}) AS sound"))
    )
    results = blocks.groupBy("key_no").agg(bool_and("sound")).collect()
    return {key_no for key_no, is_unique in results if is_unique}


def _key_names(tables: Tables) -> DataFrame:
    names = [
        (i, table.name, ",".join(key))
        for i, (table, key) in enumerate(_unique_keys(tables))
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_dataframe(
        spark, names, "key_no int, table_name string, key_name string"
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return each duplicate key value as a string, with its ``row_count``.

    Keys with the same data types share one aggregation, so ids are grouped as numbers, not strings.
    """
    key_dfs = _key_values(tables)
    unique_key_nos = _verify_unique_id_keys(key_dfs)
    dfs_by_schema = defaultdict(list)
    for key_no, df in enumerate(key_dfs):
        dfs_by_schema[tuple(df.dtypes)].append(
            df.limit(0) if key_no in unique_key_nos else df
        )
    duplicates = []
    for dfs in dfs_by_schema.values():
        values = union_all(dfs)
        parts_sql = ", ".join(f"CAST({part} AS string)" for part in values.columns[1:])
        counts = values.groupBy(values.columns).count().where("count > 1")
        duplicates.append(
            counts.selectExpr(
                "key_no", f"concat_ws(',', {parts_sql}) AS key_value", "count"
            )
        )
    return (
        union_all(duplicates)
        .join(_key_names(tables), "key_no")
        .selectExpr("table_name", "key_name", "key_value", "count AS row_count")
    )


def check_unique_keys(tables: Tables, duplicates: DataFrame) -> DataFrame:
    """Summarize ``find_duplicate_keys`` with one row per key, including keys without duplicates."""
    key_no_dfs = (df.select("key_no") for df in _key_values(tables))
    checked_counts = union_all(key_no_dfs).groupBy("key_no").count()
    duplicate_stats = duplicates.groupBy("table_name", "key_name").agg(
        expr("count(*) AS repeated"),
        expr("sum(row_count - 1) AS surplus"),
        expr("max(row_count) AS most"),
    )
    return (
        _key_names(tables)
        .join(checked_counts, "key_no", "left")
        .join(duplicate_stats, ["table_name", "key_name"], "left")
        .selectExpr(
            "table_name",
            "key_name",
            "coalesce(count, 0) AS checked_rows",
            "coalesce(repeated, 0) AS repeated_keys",
            "coalesce(surplus, 0) AS surplus_rows",
            "coalesce(most, IF(count > 0, 1, 0)) AS most_rows",
        )
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its orphan row count.

    Ids are aggregated before the lookup, so the join processes each of them once.
    """
    foreign_keys = [
        (name, field)
        for name in tables
        for field in TABLES[name].fields
        if field.parent
    ]
    parents = sorted({field.parent for _, field in foreign_keys})
    stack_args = defaultdict(list)
    for fk_no, (name, field) in enumerate(foreign_keys):
        stack_args[name].append(f"{fk_no}, {parents.index(field.parent)}, {field.name}")
    referenced_ids = union_all(
        tables[name].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (link_no, parent_no, id)"
        )
        for name, args in stack_args.items()
    )
    parent_ids = union_all(
        tables[name].selectExpr(
            f"{parent_no} AS parent_no", f"{TABLES[name].id_column} AS id"
        )
        for parent_no, name in enumerate(parents)
    )
    labels = create_local_dataframe(
        referenced_ids.sparkSession,
        [
            (fk_no, name, field.name, field.parent)
            for fk_no, (name, field) in enumerate(foreign_keys)
        ],
        "link_no int, table_name string, column_name string, parent_table string",
    )
    return (
        referenced_ids.where("id IS NOT NULL")
        .groupBy("link_no", "parent_no", "id")
        .agg(expr("count(*) AS orphan_rows"))
        .join(parent_ids, ["parent_no", "id"], "left_anti")
        .join(labels, "link_no")
        .selectExpr(
            "table_name",
            "column_name",
            "id AS missing_id",
            "parent_table",
            "orphan_rows",
        )
    )


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Return each violated row, unique or foreign key constraint, with its violation count."""
    row_violations = check_row_constraints(tables).drop("checked_rows")
    duplicates = find_duplicate_keys(tables).selectExpr(
        "table_name", "key_name", "'unique'", "row_count - 1"
    )
    orphans = check_foreign_keys(tables).selectExpr(
        "table_name", "column_name", "'foreign_key'", "orphan_rows"
    )
    return (
        row_violations.union(duplicates)
        .union(orphans)
        .groupBy("table_name", "column_name", "rule")
        .agg(expr("sum(violations) AS violations"))
        .where("violations > 0")
    )


def check_fact_grain(sales: DataFrame) -> DataFrame:
    """Return the (game, platform, country, month) combinations that have more than one row.

    ``copies`` counts the rows that duplicate an earlier one in every column except the sale id.
    """
    distinct_sales = (
        sales.groupBy(SALE_VALUE_COLUMNS)
        .agg(expr("count(*) AS sale_rows"), expr("min(sale_id) AS sale_id"))
        .withColumns({c: expr(f"{c} * sale_rows") for c in SALE_MEASURE_COLUMNS})
    )
    dim_keys = ["game_id", "platform_id", "country_id"]
    extra_aggs = ["min(sale_id) AS first_sale_id", "sum(sale_rows - 1) AS copies"]
    return (
        sales_totals(distinct_sales, *dim_keys, SALE_MONTH, also=extra_aggs)
        .withColumnRenamed("sale_rows", "row_count")
        .where("row_count > 1")
        .select(
            *dim_keys,
            "month",
            "row_count",
            "first_sale_id",
            *SALE_MEASURE_COLUMNS,
            "copies",
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return the row count, null count, exact distinct count and total text length per column.

    All columns share one aggregation, with values encoded as bigint where their type allows.
    """
    bigint_casts = {
        "bigint": "{}",
        "int": "CAST({} AS bigint)",
        "date": "CAST(unix_date({}) AS bigint)",
        "decimal": "CAST({} * 100 AS bigint)",
    }
    columns = [(name, field) for name in tables for field in TABLES[name].fields]
    stack_args = defaultdict(list)
    for column_no, (name, field) in enumerate(columns):
        number_sql = bigint_casts.get(field.kind, "CAST(NULL AS bigint)").format(
            field.name
        )
        text_sql = "NULL" if field.kind in bigint_casts else field.name
        stack_args[name].append(
            f"{column_no}, {number_sql}, CAST({text_sql} AS string)"
        )
    unpivoted = union_all(
        tables[name].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (column_no, number, text)"
        )
        for name, args in stack_args.items()
    )
    # Non-null grouping keys use the hash aggregation fast path; nulls are derived from the counts.
    keys = [
        "column_no",
        f"coalesce({id_block_sql('number')}, 0)",
        "coalesce(text, '') AS value",
    ]
    column_stats = (
        unpivoted.groupBy(*map(expr, keys))
        .agg(
            expr("count(*) AS cells"),
            expr("count(number) AS numbers"),
            expr("count(text) AS texts"),
            expr(
                f"coalesce(bit_count({id_bitmap_sql('number')}), 0) AS distinct_numbers"
            ),
        )
        .groupBy("column_no")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(cells - numbers - texts) AS null_count"),
            expr("sum(distinct_numbers) + count_if(texts > 0) AS distinct_count"),
            expr("sum(texts * length(value)) AS text_length"),
        )
    )
    labels = create_local_dataframe(
        unpivoted.sparkSession,
        [(i, name, field.name, field.type) for i, (name, field) in enumerate(columns)],
        "column_no int, table_name string, column_name string, type string",
    )
    return (
        labels.join(column_stats, "column_no", "left")
        .fillna(0)
        .withColumn("text_length", expr("IF(type = 'string', text_length, NULL)"))
        .drop("column_no", "type")
    )


def summarize_tables(
    tables: Tables, label_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per table, including empty ones, with its ``row_count`` and ``aggregates``.

    Columns missing from a table are filled with nulls, so all tables share one aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    tagged = [df.selectExpr(f"{i} AS _no", "*") for i, df in enumerate(tables.values())]
    placeholders = create_local_dataframe(
        spark, [(i,) for i in range(len(tables))], "_no int"
    )
    # Add table names last, since aggregating a string would force a sort-based aggregation.
    return (
        union_all([*tagged, placeholders])
        .groupBy("_no")
        .agg(expr("count(*) - 1 AS row_count"), *aggregates)
        .select(get(lit(list(tables)), "_no").alias(label_column), "*")
        .drop("_no")
    )


def table_checksums(star: Star) -> DataFrame:
    """Compute per-table checksums to detect missing, duplicated or altered rows in a copy."""

    def select_checksum_inputs(table: Table) -> DataFrame:
        nulls_sql = " + ".join(f"int({column} IS NULL)" for column in table.columns)
        string_columns = [
            field.name for field in table.fields if field.kind == "string"
        ]
        length_sql = (
            " + ".join(f"coalesce(length({column}), 0)" for column in string_columns)
            or "0"
        )
        measures = SALE_MEASURE_COLUMNS if table is GAME_SALES else ()
        return star[table.name].selectExpr(
            f"{nulls_sql} AS nulls",
            f"{table.id_column} AS id",
            f"{length_sql} AS length",
            *measures,
        )

    names = [table.name for table in WAREHOUSE_TABLES]
    checksums = summarize_tables(
        {table.name: select_checksum_inputs(table) for table in WAREHOUSE_TABLES},
        "table_name",
        expr("coalesce(sum(nulls), 0) AS null_cells"),
        expr("sum(CAST(id AS decimal(38,0))) AS id_sum"),
        expr("coalesce(sum(length), 0) AS text_length"),
        expr("sum(units_sold) AS total_units"),
        sum_narrow_money("revenue_usd").alias("total_revenue"),
    )
    table_no = array_position(lit(names), col("table_name")).cast("int")
    return checksums.select(
        "table_name", table_no.alias("table_no"), *checksums.columns[1:]
    )


def monthly_inventory(sales: DataFrame) -> DataFrame:
    """Summarize a fact table by month: row count, distinct games, date and id ranges, totals."""
    bounds = {
        "first_date": ("min", "sale_date"),
        "last_date": ("max", "sale_date"),
        "min_sale_id": ("min", "sale_id"),
        "max_sale_id": ("max", "sale_id"),
    }
    row_aggs = [
        f"{agg_fn}({column}) AS {name}" for name, (agg_fn, column) in bounds.items()
    ]
    block_aggs = [f"{agg_fn}({name}) AS {name}" for name, (agg_fn, _) in bounds.items()]
    blocks = game_set_totals(sales, SALE_MONTH, also=row_aggs)
    return sales_totals(blocks, "month", also=[DISTINCT_GAMES, *block_aggs]).selectExpr(
        "month",
        "sale_rows AS row_count",
        "distinct_games AS games",
        *bounds,
        *SALE_MEASURE_COLUMNS,
    )
