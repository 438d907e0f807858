"""Read an INSERT dump back into tables, in parallel even if it is one large file."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from playledger.functions.sql_literals import (
    parse_literal,
    split_tuple_literals,
    build_tuple_pattern,
)
from playledger.operators.frames import WriteMetrics, union_all
from playledger.operators.joins import hash_join_hint, lookup_join
from playledger.operators.numbering import with_row_numbers, with_running_totals
from playledger.schema import TABLES, WAREHOUSE_TABLES
from playledger.sources.dump import build_insert_prefix
from playledger.sources.editions import VersionedOutput
from playledger.sources.scratch import ScratchSpace, materialize

_INSERT_PREFIX = "INSERT INTO "
_POSITION_COLUMNS = ("file", "block", "sequence")
_COMMENTS_ONLY_PATTERN = r"\A(?:\s++|--[^\n]*+)*+\z"
# More than 100 times the size of a full statement containing the warehouse's widest rows.
_MAX_REJOINED_BYTES = 64 * 2**20


class MalformedDumpError(ValueError):
    """The dump is truncated or contains something other than comments and expected statements."""


def _read_fragments(spark: SparkSession, location: str) -> DataFrame:
    """Split the dump at lines starting with ``INSERT INTO``, recording each fragment's position."""
    fragments_df = spark.read.text(location, lineSep=f"\n{_INSERT_PREFIX}").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS sequence",
        "value AS text",
    )
    quote_count_expr = "octet_length(text) - octet_length(replace(text, chr(39)))"
    return fragments_df.withColumn("unbalanced", expr(f"({quote_count_expr}) % 2"))


def _merge_split_statements(fragments_df: DataFrame) -> DataFrame:
    """Reassemble statements that were split inside a string literal.

    A split statement spans from one fragment with an odd quote count to the next, so a running
    count of those fragments per file identifies each fragment's statement. An unmatched quote
    would merge everything after it into one statement, so this is checked before aggregating the
    text. Only fragment positions are sorted; the text of intact statements bypasses the sort.
    """
    unbalanced_files_df = materialize(
        fragments_df.where("unbalanced = 1").groupBy("file").count()
    )
    if unclosed := unbalanced_files_df.where("count % 2 = 1").first():
        raise MalformedDumpError(
            f"malformed dump: a quote is never closed in {unclosed.file}"
        )
    positions_df = fragments_df.select(*_POSITION_COLUMNS, "unbalanced")
    candidates_df = lookup_join(
        positions_df, unbalanced_files_df, "file", "left_semi", spread_by="sequence"
    )
    running_counts_df = with_running_totals(
        candidates_df, {"seen": "unbalanced"}, ["block", "sequence"], ["file"]
    )
    split_fragments_df = running_counts_df.where("unbalanced = 1 OR seen % 2 = 1")
    statement_ids_df = materialize(
        split_fragments_df.selectExpr("sequence", "(seen + 1) DIV 2 AS statement_no")
    )
    statement_ids_df = statement_ids_df.hint(hash_join_hint(statement_ids_df))
    by_statement = fragments_df.join(statement_ids_df, "sequence").groupBy(
        "file", "statement_no"
    )
    sizes_df = by_statement.agg(expr("sum(octet_length(text)) AS size"))
    if oversized := sizes_df.where(col("size") > _MAX_REJOINED_BYTES).first():
        raise MalformedDumpError(
            f"malformed dump: a quoted text runs on in {oversized.file}"
        )
    sorted_fragments_expr = "sort_array(collect_list((block, sequence, text))).text"
    merged_df = by_statement.agg(
        array_join(expr(sorted_fragments_expr), f"\n{_INSERT_PREFIX}").alias("text"),
        expr("min((block, sequence)) AS start"),
    ).select("file", "start.*", "text")
    intact_df = fragments_df.join(statement_ids_df, "sequence", "left_anti")
    return union_all(
        df.select(*_POSITION_COLUMNS, "text") for df in (intact_df, merged_df)
    )


def _with_table_name(fragments_df: DataFrame, table_pattern: str) -> DataFrame:
    table_name = regexp_extract(
        "text", rf"\A(?:{_INSERT_PREFIX})?({table_pattern}) \(", 1
    )
    fallback = when(col("text").rlike(_COMMENTS_ONLY_PATTERN), "comment").otherwise(
        "unknown"
    )
    return fragments_df.withColumn(
        "table_name", coalesce(nullif(table_name, lit("")), fallback)
    )


def read_dump_statements(spark: SparkSession, location: str) -> DataFrame:
    """Read the statements in an ``export_insert_dump`` folder and number them within each table."""
    table_names = [table.name for table in WAREHOUSE_TABLES]
    first_id = regexp_extract("text", r"\n\((-?\d+)", 1).try_cast("bigint")

    def stage_fragments(fragments_df: DataFrame) -> DataFrame:
        labeled_df = _with_table_name(fragments_df, "|".join(table_names))
        return materialize(labeled_df.withColumn("first_id", first_id))

    split_metrics = WriteMetrics(expr("count_if(unbalanced = 1) AS inside_texts"))
    staged_df = stage_fragments(split_metrics.watch(_read_fragments(spark, location)))
    if split_metrics.result().inside_texts:
        staged_df = stage_fragments(_merge_split_statements(staged_df))
    statements_df = staged_df.where("table_name <> 'comment'")
    # Sort only the statement positions, then join the row numbers back to the text.
    positions_df = statements_df.select("table_name", "first_id", *_POSITION_COLUMNS)
    chunk_numbers_df = with_row_numbers(
        positions_df, "chunk_no", ["first_id", *_POSITION_COLUMNS], ["table_name"]
    )
    chunk_numbers_df = materialize(chunk_numbers_df.select("sequence", "chunk_no"))
    # Comments contain no semicolons, so the last semicolon ends the statement. After splitting on
    # quotes, the even-indexed segments are outside string literals.
    body_expr = "left(text, length(text) - length(substring_index(text, ';', -1)))"
    prefix_expr = f"IF(startswith(text, '{_INSERT_PREFIX}'), '', '{_INSERT_PREFIX}')"
    unquoted_expr = (
        "array_join(filter(split(statement, chr(39)), (part, n) -> n % 2 = 0), '')"
    )
    return (
        statements_df.join(
            chunk_numbers_df.hint(hash_join_hint(chunk_numbers_df)), "sequence"
        )
        .withColumn(
            "table_no", array_position(lit(table_names), col("table_name")).cast("int")
        )
        .withColumn("statement", expr(f"concat({prefix_expr}, {body_expr})"))
        .withColumn("row_count", expr(f"regexp_count({unquoted_expr}, chr(10))"))
        .select("table_no", "table_name", "chunk_no", "row_count", "statement")
    )


class DumpReader:
    """Read a SQL dump, staging statements by table so that each is parsed only once.

    ``location`` is a dump file, a folder of dump files, or the root of ``export_insert_dump``.
    ``names`` maps warehouse table and column names to the names used in the dump.
    """

    def __init__(
        self,
        location: str,
        scratch: ScratchSpace,
        names: Mapping[str, str] | None = None,
    ):
        self._as_dumped = {
            table.name: table.renamed(names) for table in WAREHOUSE_TABLES
        }
        self._any_table = "|".join(
            re.escape(table.name) for table in self._as_dumped.values()
        )

        def stage_fragments(fragments_df: DataFrame) -> DataFrame:
            return scratch.materialize(
                _with_table_name(fragments_df, self._any_table), "table_name"
            )

        versions = VersionedOutput(scratch.spark, str(location))
        fragments_df = _read_fragments(
            scratch.spark, versions.current() or str(location)
        )
        if len(fragments_df.inputFiles()) < versions.manifest().get("files", 1):
            raise MalformedDumpError(
                f"malformed dump: files are missing from {location}"
            )
        staged_df = stage_fragments(fragments_df)
        if not staged_df.where("unbalanced = 1").isEmpty():
            staged_df = stage_fragments(_merge_split_statements(staged_df))
        unrecognized = (
            staged_df.where("table_name = 'unknown'")
            .selectExpr("left(text, 60)")
            .first()
        )
        if unrecognized:
            raise MalformedDumpError(f"malformed dump: cannot read {unrecognized[0]!r}")
        self._statements = staged_df

    def announced_rows(self) -> dict[str, int]:
        """Return the per-table row counts declared in the dump's comments."""
        row_count_pattern = rf"(?m)^-- ({self._any_table}) \((\d+) rows\)$"
        # Comments contain no quotes, so text after a fragment's last quote is outside any literal.
        trailing_text = substring_index("text", "'", -1)
        comments_df = self._statements.where(trailing_text.contains("-- ")).select(
            explode(regexp_extract_all(trailing_text, lit(row_count_pattern), 0)).alias(
                "comment"
            )
        )
        table_name, row_count = (
            regexp_extract("comment", row_count_pattern, group) for group in (1, 2)
        )
        counts = dict(
            comments_df.groupBy(table_name)
            .agg(F.sum(row_count.cast("bigint")))
            .collect()
        )
        return {
            canonical_name: counts[t.name]
            for canonical_name, t in self._as_dumped.items()
            if t.name in counts
        }

    def rows(self, name: str) -> DataFrame:
        """Return a table's rows. Evaluation fails if a statement is truncated or malformed.

        A statement is valid if rebuilding it from its well-formed tuples reproduces its text.
        """
        table = self._as_dumped[name]
        text = regexp_replace("text", rf"\A{_INSERT_PREFIX}", "")
        matched_tuples = regexp_extract_all("text", lit(build_tuple_pattern(table)), 0)
        prefix = lit(build_insert_prefix(table).removeprefix(_INSERT_PREFIX))
        rebuilt = concat(prefix, array_join("tuples", ",\n"), lit(";"))
        validated_tuples_expr = f"""IF(
            startswith(text, rebuilt) AND substring(text, length(rebuilt) + 1) RLIKE r'{_COMMENTS_ONLY_PATTERN}',
            tuples,
            raise_error('malformed dump: a statement of {table.name} is cut off or invalid')
        )"""
        # Explode a single-element array so the optimizer cannot inline and recompute the expression.
        return (
            self._statements.where(col("table_name") == table.name)
            .select(text.alias("text"), explode(array(matched_tuples)).alias("tuples"))
            .withColumn("rebuilt", rebuilt)
            .selectExpr(f"explode({validated_tuples_expr}) AS tuple")
            .select(
                explode(array(split_tuple_literals("tuple", table))).alias("literals")
            )
            .select(
                [
                    parse_literal(f"literals[{i}]", field)
                    for i, field in enumerate(table.fields)
                ]
            )
            .toDF(*TABLES[name].columns)
        )
