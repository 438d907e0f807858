"""The star schema tables that operators take as input."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def _table(name: str) -> property:
    return property(lambda star: star[name], doc=f"The ``{name}`` table.")


class Star:
    """A snapshot of the eight warehouse tables, each loaded lazily on first access.

    If the fact table is partitioned by month, ``sales_of_months`` reads the partitions for the
    given month start dates.
    """

    publishers = _table("publishers")
    developers = _table("developers")
    genres = _table("genres")
    platforms = _table("platforms")
    countries = _table("countries")
    games = _table("games")
    game_genres = _table("game_genres")
    game_sales = _table("game_sales")

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        sales_of_months: Callable[[Collection[date]], DataFrame] | None = None,
    ):
        self.spark = spark
        self.sales_of_months = sales_of_months
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replace(self, **tables: DataFrame) -> Star:
        """Return a copy of this snapshot with the given tables replaced."""
        return Star(
            self.spark,
            lambda name: tables[name] if name in tables else self[name],
            None if "game_sales" in tables else self.sales_of_months,
        )

    def row_counts(self, *names: str) -> dict[str, int]:
        """Count the rows of several tables in a single job, without reading any columns."""
        tagged_dfs = [self[name].select(lit(index)) for index, name in enumerate(names)]
        union_df = reduce(DataFrame.union, tagged_dfs).toDF("table_no")
        counts = dict(union_df.groupBy("table_no").count().collect())
        return {name: counts.get(index, 0) for index, name in enumerate(names)}
