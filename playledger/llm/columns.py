"""Column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_MAX_DOC_ID = 2**63 - 1


def document_key() -> list[Column]:
    """``doc`` orders the corpus, rows without an id last; ``version`` tells an id's texts apart."""
    doc = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc.alias("doc"), xxhash64(col("text").cast("string")).alias("version")]


def word_count(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def is_valid_vector(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    entries = vector.cast("array<double>")
    # NaN is the greatest of all numbers, and a vain search among nulls gives null instead of false.
    return (array_max(entries) < inf) & array_contains(entries, -inf).eqNullSafe(False)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def quoted_col(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns of ``rows`` whose names do not clash with any of ``names``."""
    taken = {name.lower() for name in names}
    return [
        quoted_col(column) for column in rows.columns if column.lower() not in taken
    ]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that ``rows`` does not have yet."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct, computed once per row. They replace columns of their names."""
    fields = inline(array(record))
    return rows.select(*columns_except(rows, rows.select(fields).columns), fields)
