"""Compare a DataFrame with reference results that DuckDB computes from the same tables."""

import math
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb

from playledger.schema import TABLES

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_simplified_rows(df):
    """Collect rows with dates as strings and decimals as floats, to keep expected values short."""
    converters = {date: date.isoformat, Decimal: float}
    return [
        tuple(converters.get(type(v), lambda x: x)(v) for v in row)
        for row in df.collect()
    ]


def sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or all(map(same_value, left, right)), f"{left} != {right}"


def assert_matches_sql(df, connection, query):
    """Assert that ``df`` has the same columns, types and rows as the query result.

    Row order is checked only if the query ends with an ``ORDER BY`` line.
    """
    relation = connection.sql(query)
    types = (str(sql_type).lower() for sql_type in relation.types)
    expected_types = {c: SPARK_TYPES.get(t, t) for c, t in zip(relation.columns, types)}
    assert dict(df.dtypes) == expected_types, f"{df.dtypes} != {expected_types}"
    column_indices = [relation.columns.index(column) for column in df.columns]
    expected = [
        tuple(row[index] for index in column_indices) for row in relation.fetchall()
    ]
    actual = collect_rows(df)
    if not re.search(r"\nORDER BY [^\n)]*\Z", query):
        sort_indices = [
            index for index, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
        ]

        def sort_key(row):
            return [(row[index] is None, row[index]) for index in sort_indices]

        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert_same_rows(actual, expected)


def _get_shuffle_sizes(plan):
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "ShuffleQueryStage" and plan.mapStats().isDefined():
        yield list(plan.mapStats().get().bytesByPartitionId())
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        yield from _get_shuffle_sizes(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    for index in range(plan.children().size()):
        yield from _get_shuffle_sizes(plan.children().apply(index))


def get_largest_shuffle_share(df):
    """Measure skew as the largest partition's fraction of the bytes in the largest shuffle.

    ``df`` must already have been collected.
    """
    partition_sizes = max(
        _get_shuffle_sizes(df._jdf.queryExecution().executedPlan()), key=sum
    )
    return max(partition_sizes) / sum(partition_sizes)
