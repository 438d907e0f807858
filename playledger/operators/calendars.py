"""Calendar tables for planning and reporting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, quarter, trunc, year

from playledger.functions.dates import month_name
from playledger.operators.rollups import sales_totals
from playledger.star import Star

# Date columns of the games table that each get their own date hierarchy.
GAME_DATE_COLUMNS = ("release_date", "created_at")


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range and the language used for its month names."""

    start: date = date(2023, 1, 1)
    end: date = date(2025, 12, 31)
    language: str = "pt"

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError("the calendar ends before it starts")

    @property
    def first_month(self) -> str:
        """The first day of the first month, as a SQL literal."""
        return f"DATE '{self.start.replace(day=1)}'"

    @property
    def month_count(self) -> int:
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate testing whether a date falls within the calendar."""
        return f"{date_expr} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def covers_month_of(self, date_expr: str) -> str:
        """Return a SQL predicate testing whether a date falls in one of the calendar's months."""
        return f"{date_expr} BETWEEN {self.first_month} AND last_day(DATE '{self.end}')"

    def attributes(self, date_expr: str) -> dict[str, Column]:
        """Return the date attribute columns that reports group and filter by."""
        return {
            "calendar_date": expr(date_expr),
            "year": expr(f"year({date_expr})"),
            "month_number": expr(f"month({date_expr})"),
            "month_name": month_name(date_expr, self.language),
            "quarter": expr(f"concat('T', quarter({date_expr}))"),
            "month": expr(f"trunc({date_expr}, 'month')"),
        }

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with its first day as ``month``."""
        offsets = spark.range(self.month_count, numPartitions=1)
        return offsets.selectExpr(
            f"add_months({self.first_month}, CAST(id AS int)) AS month"
        )


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return one row per calendar day, with its date attributes."""
    offsets = spark.range((calendar.end - calendar.start).days + 1, numPartitions=1)
    date_expr = f"date_add(DATE '{calendar.start}', CAST(id AS int))"
    return offsets.withColumns(calendar.attributes(date_expr)).drop("id")


def prune_sales_partitions(star: Star, dates: DataFrame) -> DataFrame:
    """Prune the sales fact table to the months in the first column of ``dates``.

    The whole table is returned if it is not partitioned by month.
    """
    if not star.sales_of_months:
        return star.game_sales
    months = dates.select(trunc(dates.columns[0], "month")).distinct().collect()
    return star.sales_of_months([month for (month,) in months])


def daily_sales(sales: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """The date dimension with each day's revenue and units, null on days without sales."""
    totals = sales_totals(
        sales.where(calendar.covers("sale_date")), "sale_date"
    ).selectExpr(
        "sale_date AS calendar_date",
        "revenue_usd AS total_revenue",
        "units_sold AS total_units",
    )
    date_dim = build_date_dimension(sales.sparkSession, calendar).drop("month")
    return date_dim.join(totals, "calendar_date", "left")


def unpivot_dates_sql(columns: tuple[str, ...]) -> str:
    """SQL that turns a row into one (``date_column``, ``calendar_date``) per date column."""
    pairs = ", ".join(f"'{column}', CAST({column} AS date)" for column in columns)
    return f"stack({len(columns)}, {pairs}) AS (date_column, calendar_date)"


def auto_date_hierarchy(
    df: DataFrame, columns: tuple[str, ...] = GAME_DATE_COLUMNS, language: str = "pt"
) -> DataFrame:
    """Build a daily calendar for each date column, covering the full years its values span."""
    date_ranges = (
        df.selectExpr(unpivot_dates_sql(columns))
        .groupBy("date_column")
        .agg(
            expr("trunc(min(calendar_date), 'year') AS first_day"),
            expr("make_date(year(max(calendar_date)), 12, 31) AS last_day"),
        )
    )
    days = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, first_day))) AS step"
    )
    return days.selectExpr(
        "date_column", "date_add(first_day, step) AS calendar_date"
    ).withColumns(
        {
            "year": year("calendar_date"),
            "quarter_number": quarter("calendar_date"),
            "quarter": expr("concat('Qtr ', quarter(calendar_date))"),
            "month_number": F.month("calendar_date"),
            "month_name": month_name("calendar_date", language),
            "day": dayofmonth("calendar_date"),
        }
    )


def games_per_day(games: DataFrame, language: str = "pt") -> DataFrame:
    """Return the release date and load date calendars, with a daily count of ``games``."""
    keys = ["date_column", "calendar_date"]
    counts = (
        games.selectExpr(unpivot_dates_sql(GAME_DATE_COLUMNS)).groupBy(keys).count()
    )
    days = auto_date_hierarchy(games, GAME_DATE_COLUMNS, language).join(
        counts, keys, "left"
    )
    return days.withColumn("games", expr("coalesce(count, 0)")).drop("count")
