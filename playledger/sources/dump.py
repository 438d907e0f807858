"""Write the warehouse as a SQL text dump of multi-row INSERT statements."""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from playledger.functions.sql_literals import format_row_tuple
from playledger.operators.frames import ROWS_PER_SORT, union_all
from playledger.operators.numbering import compute_range_bounds, with_range_id
from playledger.schema import GAME_GENRES, GAME_SALES, WAREHOUSE_TABLES, Table
from playledger.sources.editions import VersionedOutput
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

ROWS_PER_STATEMENT = 500

# Render the large tables after the shuffle: they contain only numbers and dates, which are much
# smaller in their native types than as SQL text.
_DEFERRED_RENDER_TABLES = (GAME_GENRES, GAME_SALES)
_RANGES_PER_FILE = 16
_FILE_ASSIGNMENT_DDL = "table_no int, _range int, file_no int, rows_before long, file_start long, table_rows long"


def build_insert_prefix(table: Table) -> str:
    return f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES\n"


def _build_table_lookup_expr(values: list) -> str:
    """Build a SQL expression that indexes into ``values`` by the row's 1-based ``table_no``."""
    return f"element_at(array({', '.join(map(repr, values))}), table_no)"


def _assign_ranges_to_files(
    range_counts: list[Row], rows_per_file: int
) -> tuple[list[tuple], int]:
    """Assign each key range to the files it overlaps, and return the assignments and file count.

    Each file contains up to ``rows_per_file`` rows of one table, from offset ``file_start``. It is
    assigned whole ranges, and ``rows_before`` is the first range's row offset within the table.
    """
    table_row_counts = Counter()
    for table_no, _, row_count in range_counts:
        table_row_counts[table_no] += row_count
    assignments = []
    files = {}
    table_offsets = Counter()
    for table_no, range_id, row_count in sorted(range_counts):
        offset = table_offsets[table_no]
        for file_start in range(
            offset - offset % rows_per_file, offset + row_count, rows_per_file
        ):
            file_info = files.setdefault(
                (table_no, file_start), (len(files), offset, file_start)
            )
            assignments.append(
                (table_no, range_id, *file_info, table_row_counts[table_no])
            )
        table_offsets[table_no] += row_count
    return assignments, max(len(files), 1)


def _build_keyed_rows(star: Star, table: Table) -> DataFrame:
    """Return the table number, key columns and rendered SQL ``tuple`` for each row.

    Tables with deferred rendering get a struct column named after the table instead of ``tuple``.
    """
    key_exprs = (f"{column} AS key_{i}" for i, column in enumerate(table.key))
    struct_expr = f"struct({', '.join(table.columns)}) AS {table.name}"
    keyed_df = star[table.name].selectExpr(
        f"{WAREHOUSE_TABLES.index(table) + 1} AS table_no", *key_exprs, struct_expr
    )
    if table in _DEFERRED_RENDER_TABLES:
        return keyed_df
    return keyed_df.withColumn("tuple", format_row_tuple(table, table.name)).drop(
        table.name
    )


def build_dump_statements(
    star: Star, chunk_rows: int = ROWS_PER_STATEMENT
) -> DataFrame:
    """Build one INSERT ``statement`` per ``chunk_rows`` rows, parent tables first, in key order.

    Partitions and the rows within them are in load order. A first pass reads only the keys to
    count rows in many narrow key ranges. A single shuffle then sends each range to every file it
    overlaps, where the rows are numbered. Each task sorts one file, so a larger warehouse produces
    more files rather than larger ones.
    """
    keyed_df = union_all(_build_keyed_rows(star, table) for table in WAREHOUSE_TABLES)
    range_bounds = compute_range_bounds(keyed_df, "key_0", _RANGES_PER_FILE)
    ranged_df = with_range_id(keyed_df, "key_0", range_bounds)
    range_counts = ranged_df.groupBy("table_no", "_range").count().collect()
    avg_rows_per_range = sum(row_count for _, _, row_count in range_counts) / (
        len(range_bounds) + 1
    )
    chunks_per_file = ceil(
        min(_RANGES_PER_FILE * avg_rows_per_range, ROWS_PER_SORT) / chunk_rows
    )
    rows_per_file = chunk_rows * max(1, chunks_per_file)
    assignments, num_files = _assign_ranges_to_files(range_counts, rows_per_file)

    position_expr = "rows_before + row_number() OVER (PARTITION BY file_no ORDER BY key_0, key_1) - 1"
    deferred_tuples = (
        when(col(t.name).isNotNull(), format_row_tuple(t, t.name))
        for t in _DEFERRED_RENDER_TABLES
    )
    prefix_expr = _build_table_lookup_expr(
        [build_insert_prefix(table) for table in WAREHOUSE_TABLES]
    )
    return (
        # Safe to broadcast: ``compute_range_bounds`` caps the range count regardless of table size.
        ranged_df.join(
            broadcast(
                create_local_dataframe(star.spark, assignments, _FILE_ASSIGNMENT_DDL)
            ),
            ["table_no", "_range"],
        )
        .repartitionById(num_files, "file_no")
        .withColumn("position", expr(position_expr))
        .where(f"position - file_start BETWEEN 0 AND {rows_per_file - 1}")
        .withColumn("chunk_no", expr(f"position DIV {chunk_rows} + 1"))
        .withColumn("tuple", coalesce("tuple", *deferred_tuples))
        .groupBy("file_no", "table_no", "table_rows", "chunk_no")
        .agg(expr("sort_array(collect_list((position, tuple))).tuple AS tuples"))
        .sortWithinPartitions("chunk_no")
        .selectExpr(
            "table_no",
            f"{_build_table_lookup_expr([table.name for table in WAREHOUSE_TABLES])} AS table_name",
            "chunk_no",
            "size(tuples) AS row_count",
            rf"concat({prefix_expr}, array_join(tuples, ',\n'), ';') AS statement",
            "table_rows",
        )
    )


def write_dump(statements_df: DataFrame, root: str) -> str:
    """Write ``build_dump_statements`` output as the current version under ``root``.

    Return the version's folder. The files are UTF-8 text, and executing them in filename order
    loads the warehouse.
    """
    comment_expr = r"concat('-- ', table_name, ' (', table_rows, ' rows)\n')"
    text_df = statements_df.selectExpr(
        f"concat(IF(chunk_no = 1, {comment_expr}, ''), statement)"
    )
    output = VersionedOutput(statements_df.sparkSession, str(root))
    version = output.begin()
    text_df.write.mode("append").text(output.files.location(version), lineSep="\n")
    part_files = [
        name for name in output.files.list(version) if name.startswith("part-")
    ]
    output.seal(version, {"files": len(part_files)})
    return output.current()


def export_insert_dump(
    star: Star, root: str, chunk_rows: int = ROWS_PER_STATEMENT
) -> str:
    """Export ``star``, replacing the current dump under ``root``, and return the output folder."""
    return write_dump(build_dump_statements(star, chunk_rows), root)
