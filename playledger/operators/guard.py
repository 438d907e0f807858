"""Find the rows in a batch that violate the warehouse's constraints.

Only the batch is validated. Reads of the existing table are limited to its key columns, within the
batch's key range. Foreign keys are not checked, since tables may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playledger.operators.joins import lookup_join
from playledger.operators.quality import row_rules
from playledger.operators.rollups import id_bitmap_sql, id_block_sql
from playledger.schema import Table
from playledger.sources.scratch import ScratchSpace


def row_violation_conditions(table: Table) -> dict[str, str]:
    """Map each row-level rule to the SQL condition that detects a violation.

    Range checks are included because incoming numeric types may be wider than the table's.
    """
    conditions = {
        f"{column}:{rule}": condition for column, rule, condition in row_rules(table)
    }
    for field in table.fields:
        if field.kind != "string":
            cast_expr = f"try_cast({field.name} AS {field.type})"
            conditions[f"{field.name}:range"] = (
                f"{field.name} IS NOT NULL AND {cast_expr} IS NULL"
            )
    return conditions


def is_invalid_sql(table: Table) -> str:
    """Return SQL that is true if a row matches any of ``row_violation_conditions``, else false."""
    return f"({' OR '.join(f'({condition})' for condition in row_violation_conditions(table).values())}) IS TRUE"


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once.

    Ids are first checked with 64-bit bitmaps, as a fast path for batches without duplicates.
    """
    if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
        (id_column,) = keys.columns
        with_blocks = keys.withColumn("_block", expr(id_block_sql(id_column)))
        duplicate_count = expr(
            f"count(*) - bit_count({id_bitmap_sql(id_column)}) AS _surplus"
        )
        duplicate_blocks = (
            with_blocks.groupBy("_block").agg(duplicate_count).where("_surplus > 0")
        )
        if duplicate_blocks.isEmpty():
            return keys.limit(0)
    return keys.groupBy(keys.columns).count().where("count > 1").drop("count")


def _find_existing_keys(keys: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the keys already in ``existing``. Ids above the existing maximum skip every file."""
    leading_key = col(keys.columns[0])
    in_range = existing.where(
        leading_key.between(
            *keys.select(F.min(leading_key), F.max(leading_key)).first()
        )
    )
    return lookup_join(
        in_range.select(keys.columns), keys.distinct(), keys.columns, "left_semi"
    )


def find_violating_rows(
    table: Table, batch: DataFrame, existing: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``batch`` rows flagged ``is_invalid`` or ``conflicts``, with their ``reasons``.

    ``batch`` should be materialized. A row conflicts if another row, in the batch or in
    ``existing``, has the same key or unique value. Strings match exactly, and nulls never match.
    """
    conflicting_keys = {}
    for key in table.unique_keys:
        keys = batch.select(key).dropna()
        conflicting_keys[f"{'+'.join(key)}:unique"] = (
            _find_duplicate_keys(keys)
            .union(_find_existing_keys(keys, existing))
            .distinct()
        )
    df = batch.select(table.columns)
    conflict_flags = {}
    for i, (rule, keys) in enumerate(scratch.materialize_all(conflicting_keys).items()):
        conflict_flags[rule] = f"_clash{i}"
        flagged = keys.withColumn(conflict_flags[rule], lit(True))
        df = lookup_join(df, flagged, keys.columns, "left", keys_like=batch)
    checks = row_violation_conditions(table) | conflict_flags
    reasons_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return df.selectExpr(
        *table.columns,
        f"{is_invalid_sql(table)} AS is_invalid",
        f"({' OR '.join(conflict_flags.values())}) IS TRUE AS conflicts",
        f"concat_ws(',', {reasons_sql}) AS reasons",
    ).where("is_invalid OR conflicts")
