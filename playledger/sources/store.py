"""Parquet table store with atomic multi-table commits.

Jobs update several tables at once: a game must never be visible without its studios and genre
links. A commit writes its rows to a new version, whose manifest lists the directories that make up
each table. Unchanged directories are referenced again rather than copied.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from playledger.operators.frames import range_partition
from playledger.schema import (
    GAME_SALES,
    TABLES_BY_DEPENDENCY_LEVEL,
    TABLES,
    WAREHOUSE_TABLES,
)
from playledger.session import run_concurrently
from playledger.sources.editions import VersionedOutput
from playledger.sources.files import FileSystemClient
from playledger.sources.sql_catalog import FactPartitions, register_warehouse
from playledger.sources.tables import create_local_dataframe, get_table_location
from playledger.star import Star

ENFORCE_CONSTRAINTS_PROPERTY = "guarded"
_DATABASES_PROPERTY = "sql_databases"
_REORDERED_COPY_SUFFIX = "_reordered"

# Parquet skips pages using min/max statistics, so small pages make lookups more selective.
PARQUET_PAGE_ROWS = 2000

# Applies ``DataFrame.observe`` to a DataFrame just before it is written.
WriteObserver = Callable[[DataFrame], DataFrame]


def _noop_observer(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions a table by a SQL expression into sorted ``<column>=<value>`` directories.

    The expression must be non-null and low-cardinality, like a month. ``sort_by`` should end in a
    unique column, so that a skewed key can be split across tasks. With ``also_by``, every partition
    gets a second copy sorted by those columns.
    """

    column: str
    expression: str
    sort_by: tuple[str, ...]
    also_by: tuple[str, ...] = ()

    def write(
        self, rows: DataFrame, location: str, observer: WriteObserver = _noop_observer
    ) -> None:
        def write_sorted(
            df: DataFrame,
            sort_cols: list[str],
            output_path: str,
            observer: WriteObserver,
        ) -> None:
            # Range partitioning samples the input in an extra pass, so attach the observer after it.
            sorted_df = observer(range_partition(df, *sort_cols)).sortWithinPartitions(
                *sort_cols
            )
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", PARQUET_PAGE_ROWS
            )
            writer.partitionBy(self.column).parquet(output_path)

        keyed_df = rows.withColumn(self.column, expr(self.expression))
        write_sorted(keyed_df, [self.column, *self.sort_by], location, observer)
        if self.also_by:
            written_df = rows.sparkSession.read.schema(keyed_df.schema).parquet(
                location
            )
            write_sorted(
                written_df,
                [self.column, *self.also_by],
                location + _REORDERED_COPY_SUFFIX,
                _noop_observer,
            )


BY_SALE_MONTH = PartitionLayout(
    "sale_month",
    "trunc(sale_date, 'month')",
    ("game_id", "platform_id", "country_id", "sale_id"),
)
BY_MONTH_AND_MARKET = replace(
    BY_SALE_MONTH, also_by=("platform_id", "country_id", "sale_id")
)


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``, keeping its layout unless a new one is given."""

    rows: DataFrame
    layout: PartitionLayout | None = None
    watch: WriteObserver = _noop_observer


@dataclass(frozen=True)
class Append:
    """Append ``rows`` using the table's layout, replacing any directories in ``instead_of``.

    New columns are added to the table's schema and are null in existing rows. ``retracting`` holds
    the keys of stored rows to soft-delete; readers filter them out until the table is rewritten.
    """

    rows: DataFrame
    instead_of: Collection[str] = ()
    retracting: DataFrame | None = None


TableChange = Replace | Append


@dataclass(frozen=True)
class _StoredTable:
    ddl: str
    folders: list[str]
    layout: PartitionLayout | None = None
    # The directory that holds the entire table and nothing else, until the first append.
    whole_in: str | None = None
    retracted_in: Sequence[str] = ()

    @property
    def is_by_month(self) -> bool:
        return bool(self.layout) and self.layout.expression == BY_SALE_MONTH.expression


class _TableRegistry(dict[str, _StoredTable]):
    def __missing__(self, name: str) -> _StoredTable:
        raise LookupError(
            f"the store has no table {name}; create, adopt or restore it first"
        )


class TableStore:
    """Manages the tables under one root directory. Each commit also saves job progress in ``notes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._editions = VersionedOutput(spark, str(root))
        self.root = self._editions.files.root
        manifest = self._editions.manifest()
        self.notes: dict = manifest.get("notes", {})
        self._tables = _TableRegistry()
        for name, entry in manifest.get("tables", {}).items():
            layout = entry.pop("layout")
            self._tables[name] = _StoredTable(
                **entry, layout=layout and PartitionLayout(**layout)
            )

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def declare(
        self, name: str, ddl: str, layout: PartitionLayout | None = None
    ) -> None:
        """Declare an empty table if it does not exist. The next commit persists it."""
        self._tables.setdefault(name, _StoredTable(ddl, [], layout))

    def adopt(self, source_dir: str, names: Collection[str]) -> None:
        """Register existing Parquet tables from ``source_dir`` without copying or ever modifying them."""
        source_root = FileSystemClient(self.spark, str(source_dir)).root
        external_tables = {
            n: _StoredTable(TABLES[n].ddl, [get_table_location(source_root, n)])
            for n in names
        }
        self._publish(
            self._editions.begin(), self._tables | external_tables, self.notes
        )

    def folders(self, name: str) -> list[str]:
        return list(self._tables[name].folders)

    def location(self, path: str) -> str:
        """Resolve a manifest path. Internal paths are relative to the root, so a store can be moved."""
        return path if ":/" in path else f"{self.root}/{path}"

    def single_location(self, name: str) -> str | None:
        """Return a table's location if the store wrote it to a single directory, otherwise None."""
        path = self._tables[name].whole_in
        return path and self.location(path)

    def read(self, name: str, paths: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the directories in ``paths``."""
        return self._read(self._tables[name], paths)

    def read_parts(self, name: str, partition_values: Collection) -> DataFrame:
        """Read the partitions matching ``partition_values``. Spark prunes the rest."""
        return self._read_parts(self._tables[name], partition_values)

    def read_for(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` would be written to, or the whole table if unpartitioned."""
        table = self._tables[name]
        if not (table.layout and table.folders):
            return self.read(name)
        partition_values = rows.selectExpr(table.layout.expression).distinct().collect()
        return self.read_parts(name, [value for (value,) in partition_values])

    def star(self) -> Star:
        """Return a snapshot of the warehouse tables that is unaffected by later commits."""
        return self._star(_TableRegistry(self._tables))

    def folders_for(self, name: str, rows: DataFrame) -> list[str]:
        """Return the directories that merging ``rows`` would replace, or all if unpartitioned."""
        table = self._tables[name]
        if not (table.layout and table.folders):
            return self.folders(name)
        partition_values = (
            rows.selectExpr(f"CAST({table.layout.expression} AS string)")
            .distinct()
            .collect()
        )
        suffixes = tuple(
            f"/{table.layout.column}={value}" for (value,) in partition_values
        )
        return [path for path in table.folders if path.endswith(suffixes)]

    def folders_holding(
        self, name: str, keys_df: DataFrame, placed_like: DataFrame | None = None
    ) -> list[str]:
        """Find the directories containing rows that match ``keys_df`` by scanning the key columns.

        With ``placed_like``, only the partitions that those rows would be written to are scanned.
        """
        table_paths = self.folders(name)
        if not table_paths:
            return []
        # A table registered with ``adopt`` can be a single file instead of a directory.
        source_path_sql = (
            "regexp_replace(_metadata.file_path, '/part-[^/]*$', '') AS holder"
        )
        stored_df = (
            self.read(name) if placed_like is None else self.read_for(name, placed_like)
        )
        stored_keys_df = stored_df.selectExpr(*keys_df.columns, source_path_sql)
        matches = (
            stored_keys_df.join(keys_df, keys_df.columns, "left_semi")
            .select("holder")
            .distinct()
            .collect()
        )
        matched_paths = {unquote(urlsplit(row.holder).path) for row in matches}
        matched_paths |= set(map(posixpath.dirname, matched_paths))
        return [
            path
            for path in table_paths
            if urlsplit(self.location(path)).path in matched_paths
        ]

    @property
    def databases(self) -> list[str]:
        """The Spark catalog databases in which the warehouse is registered."""
        return self.notes.get(_DATABASES_PROPERTY, [])

    def publish_as(self, database: str) -> None:
        """Register the warehouse as persistent tables and views in a Spark catalog database.

        Every later commit, from any application, updates them to point at the new version.
        """
        tables_with_retractions = (
            name for name, table in self._tables.items() if table.retracted_in
        )
        if tables_to_compact := list(
            filter(self._is_named_by_folders, tables_with_retractions)
        ):
            self.compact(*tables_to_compact)
        self._name_tables(database)
        self.commit({}, {_DATABASES_PROPERTY: sorted({*self.databases, database})})

    def commit(
        self, changes: Mapping[str, TableChange], properties: Mapping | None = None
    ) -> None:
        """Write all changes concurrently, then publish them atomically along with ``properties``."""
        version_dir = self._editions.begin()
        written_tables = run_concurrently(
            self.spark,
            lambda name: self._write(name, changes[name], version_dir),
            changes,
        )
        self._publish(
            version_dir,
            self._tables | written_tables,
            {**self.notes, **(properties or {})},
        )

    def start_over(
        self,
        tables: Mapping[str, DataFrame],
        check: Callable[[Star], None] | None = None,
    ) -> None:
        """Rebuild the warehouse from ``tables``, discarding all previous tables and job progress.

        Omitted warehouse tables are created empty. Parent tables are written before their children,
        so an error in a small table surfaces before the fact table write starts. ``check`` validates
        the written warehouse before it is published, and can reject it by raising.
        """
        version_dir = self._editions.begin()
        written_tables = {}

        def write_table(name: str) -> _StoredTable:
            df = (
                tables[name]
                if name in tables
                else create_local_dataframe(self.spark, [], TABLES[name].ddl)
            )
            return self._write_rows(df, f"{version_dir}/{name}")

        for level in TABLES_BY_DEPENDENCY_LEVEL:
            written_tables |= run_concurrently(
                self.spark, write_table, [table.name for table in level]
            )
        if check:
            check(self._star(written_tables))
        retained_properties = {
            key: value
            for key, value in self.notes.items()
            if key == _DATABASES_PROPERTY
        }
        self._publish(version_dir, written_tables, retained_properties)

    def compact(self, *names: str) -> None:
        """Rewrite tables that repeated appends have fragmented across many directories."""
        self.commit({name: Replace(self.read(name)) for name in names})

    def vet(
        self,
        name: str,
        read_added: Callable[[], DataFrame],
        read_retained: Callable[[], DataFrame],
    ) -> None:
        """Pre-commit hook: subclasses validate a table's added and retained rows, raising to reject."""
        if (
            self.notes.get(ENFORCE_CONSTRAINTS_PROPERTY)
            and TABLES.get(name) in WAREHOUSE_TABLES
        ):
            raise PermissionError(
                f"{self.root} enforces its keys; open it as a GuardedStore"
            )

    def _publish(
        self, version_dir: str, tables: Mapping[str, _StoredTable], properties: dict
    ) -> None:
        for name, table in tables.items():
            existing_paths = set(self.folders(name) if name in self._tables else ())
            if added_paths := [
                path for path in table.folders if path not in existing_paths
            ]:
                retained_paths = [
                    path for path in table.folders if path in existing_paths
                ]
                self.vet(
                    name,
                    *(
                        partial(self._read, table, paths)
                        for paths in (added_paths, retained_paths)
                    ),
                )
        entries = {name: asdict(table) for name, table in tables.items()}
        self._editions.seal(version_dir, {"tables": entries, "notes": properties})
        self._tables, self.notes = _TableRegistry(tables), properties
        for database in self.databases:
            self._name_tables(database)

    def _is_named_by_folders(self, name: str) -> bool:
        """Return whether a table's catalog entry would expose its retracted rows."""
        return (
            TABLES.get(name) in WAREHOUSE_TABLES and not self._tables[name].is_by_month
        )

    def _name_tables(self, database: str) -> None:
        def get_locations(name: str) -> list[str]:
            table_dir = self.single_location(name)
            return (
                [table_dir]
                if table_dir
                else list(map(self.location, self.folders(name)))
            )

        table_paths = {
            table.name: get_locations(table.name) for table in WAREHOUSE_TABLES
        }
        fact_table = self._tables[GAME_SALES.name]
        fact_partitions = FactPartitions()
        if fact_table.is_by_month:
            partition_dirs = list(map(self.location, fact_table.folders))
            reordered_dirs = [
                f"{parent}{_REORDERED_COPY_SUFFIX}/{partition}"
                for parent, partition in map(posixpath.split, partition_dirs)
            ]
            fact_partitions = FactPartitions(
                partition_dirs,
                reordered_dirs if fact_table.layout.also_by else partition_dirs,
            )
        retraction_dirs = list(map(self.location, fact_table.retracted_in))
        register_warehouse(
            self.spark,
            database,
            self.root,
            table_paths,
            fact_partitions,
            retraction_dirs,
        )

    def _star(self, tables: Mapping[str, _StoredTable]) -> Star:
        def read_sales_for_months(months: Collection[date]) -> DataFrame:
            return self._read_parts(fact_table, months).select(GAME_SALES.columns)

        fact_table = tables.get(GAME_SALES.name)
        return Star(
            self.spark,
            lambda name: self._read(tables[name]).select(TABLES[name].columns),
            read_sales_for_months if fact_table and fact_table.is_by_month else None,
        )

    def _read_parts(
        self, table: _StoredTable, partition_values: Collection
    ) -> DataFrame:
        if not table.folders:
            return self._read(table)
        # A table's partitions span several version directories, which partition discovery must accept.
        reader = self.spark.read.options(
            basePath=self.root, ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(table.ddl).parquet(*map(self.location, table.folders))
        pruned_df = df.where(col(table.layout.column).isin(list(partition_values)))
        return self._unretracted(pruned_df.drop(table.layout.column), table)

    def _read(
        self, table: _StoredTable, paths: Collection[str] | None = None
    ) -> DataFrame:
        selected_paths = table.folders if paths is None else paths
        if not selected_paths:
            return create_local_dataframe(self.spark, [], table.ddl)
        df = self.spark.read.schema(table.ddl).parquet(
            *map(self.location, selected_paths)
        )
        return self._unretracted(df, table)

    def _unretracted(self, rows: DataFrame, table: _StoredTable) -> DataFrame:
        if not table.retracted_in:
            return rows
        keys_df = self.spark.read.parquet(*map(self.location, table.retracted_in))
        return rows.join(
            keys_df,
            [rows[name] == keys_df[name] for name in keys_df.columns],
            "left_anti",
        )

    def _write(self, name: str, change: TableChange, version_dir: str) -> _StoredTable:
        table_dir = f"{version_dir}/{name}"
        if isinstance(change, Replace):
            existing_table = self._tables.get(name)
            layout = change.layout or (existing_table and existing_table.layout)
            return self._write_rows(change.rows, table_dir, layout, change.watch)
        existing_table, replaced_paths = self._tables[name], set(change.instead_of)
        existing_schema = StructType.fromDDL(existing_table.ddl)
        new_fields = [
            field
            for field in change.rows.schema
            if field.name not in existing_schema.names
        ]
        aligned_df = change.rows.to(StructType(existing_schema.fields + new_fields))
        appended = self._write_rows(aligned_df, table_dir, existing_table.layout)
        retained_paths = [
            path for path in existing_table.folders if path not in replaced_paths
        ]
        if not retained_paths:
            return appended
        retraction_dirs = list(existing_table.retracted_in)
        if change.retracting is not None:
            if self.databases and self._is_named_by_folders(name):
                raise ValueError(
                    f"the SQL name of {name} shows whole folders and cannot hide rows"
                )
            retraction_dirs += self._write_rows(
                change.retracting, f"{table_dir}_retracted"
            ).folders
        return _StoredTable(
            appended.ddl,
            retained_paths + appended.folders,
            appended.layout,
            retracted_in=retraction_dirs,
        )

    def _write_rows(
        self,
        rows: DataFrame,
        table_dir: str,
        layout: PartitionLayout | None = None,
        observer: WriteObserver = _noop_observer,
    ) -> _StoredTable:
        ddl = ", ".join(
            f"`{c.replace('`', '``')}` {sql_type}" for c, sql_type in rows.dtypes
        )
        if layout is None:
            observer(rows).write.parquet(self.location(table_dir))
            return _StoredTable(ddl, [table_dir], whole_in=table_dir)
        layout.write(rows, self.location(table_dir), observer)
        partition_dirs = [
            f"{table_dir}/{entry}"
            for entry in self._editions.files.list(table_dir)
            if "=" in entry
        ]
        return _StoredTable(ddl, partition_dirs, layout, whole_in=table_dir)
