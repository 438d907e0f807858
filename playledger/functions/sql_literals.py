"""Format and parse the SQL literals used in INSERT dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
)

from playledger.functions.dates import format_iso_timestamp
from playledger.schema import Field, Table

_QUOTE_SQL = "chr(39)"

# Possessive quantifiers prevent recursion in the regex engine, regardless of string length.
_STRING_LITERAL_PATTERN = "(?:'[^']*+')++"
_ANY_LITERAL_PATTERN = f"{_STRING_LITERAL_PATTERN}(?:::[a-z]+)?|[^(), ]++"

_LITERAL_PATTERNS_BY_TYPE = {
    "bigint": r"-?\d++",
    "int": r"-?\d++",
    "decimal": r"-?\d++(?:\.\d\d?)?",
    "boolean": "true|false",
    "string": _STRING_LITERAL_PATTERN,
    "date": "'[^']++'::date",
    "timestamp_ntz": "'[^']++'::timestamp",
}


def _format_literal(field: Field, value: str) -> Column:
    if field.kind == "timestamp_ntz":
        text = concat(lit("'"), format_iso_timestamp(value), lit("'::timestamp"))
        return coalesce(text, lit("NULL"))
    text = f"CAST({value} AS string)"
    if field.kind == "string":
        text = f"concat({_QUOTE_SQL}, replace({text}, {_QUOTE_SQL}, repeat({_QUOTE_SQL}, 2)), {_QUOTE_SQL})"
    elif field.kind == "date":
        text = f"concat({_QUOTE_SQL}, {text}, {_QUOTE_SQL}, '::date')"
    return expr(f"coalesce({text}, 'NULL')")


def format_row_tuple(table: Table, struct_col: str) -> Column:
    """Format a struct with the columns of ``table`` as a SQL tuple: ``(7, 'O''Neil', NULL)``."""
    literals = (
        _format_literal(field, f"{struct_col}.{field.name}") for field in table.fields
    )
    return concat(lit("("), concat_ws(", ", *literals), lit(")"))


def build_tuple_pattern(table: Table) -> str:
    """Build a regex that matches the tuples produced by ``format_row_tuple``."""
    field_patterns = (
        f"(?:{_LITERAL_PATTERNS_BY_TYPE[field.kind]}{'' if field.required else '|NULL'})"
        for field in table.fields
    )
    return rf"\({', '.join(field_patterns)}\)"


def split_tuple_literals(text: str, table: Table) -> Column:
    """Split a tuple into literals. Tables without string columns use a much faster comma split."""
    if any(field.kind == "string" for field in table.fields):
        return regexp_extract_all(text, lit(_ANY_LITERAL_PATTERN), 0)
    return expr(f"split(replace(btrim({text}, '()'), ', ', ','), ',')")


def parse_literal(literal: str, field: Field) -> Column:
    """Parse a literal that matches the field's pattern, failing the job if it cannot be cast."""
    if field.kind == "string":
        unquoted = f"substring({literal}, 2, length({literal}) - 2)"
        value = f"replace({unquoted}, repeat({_QUOTE_SQL}, 2), {_QUOTE_SQL})"
    else:
        is_quoted = field.kind in ("date", "timestamp_ntz")
        text = f"split_part({literal}, {_QUOTE_SQL}, 2)" if is_quoted else literal
        error = f"raise_error(concat('malformed dump: bad {field.name} ', {literal}))"
        value = f"coalesce(try_cast({text} AS {field.type}), {error})"
    return expr(f"IF({literal} = 'NULL', NULL, {value}) AS {field.name}")
