"""Single source of truth for table schemas: columns, types, keys, constraints and defaults.

Readers, DDL, integrity checks and exports are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is a SQL expression. For a foreign key, ``parent`` is the referenced table and
    ``cascades`` enables ``ON DELETE CASCADE``.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    non_negative: bool = False
    parent: str | None = None
    cascades: bool = False
    default: str | None = None
    comment: str | None = None

    @property
    def kind(self) -> str:
        """The base type without precision or scale, such as ``decimal``."""
        return self.type.partition("(")[0]


@dataclass(frozen=True)
class Table:
    """A table schema whose first ``key_width`` columns form the primary key.

    ``indexes`` lists the secondary indexes to create in relational databases.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    comment: str | None = None
    indexes: tuple[tuple[str, ...], ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def unique_keys(self) -> list[list[str]]:
        """The primary key, followed by each column with a unique constraint."""
        return [self.key, *([field.name] for field in self.fields if field.unique)]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def renamed(self, name_mapping: Mapping[str, str] | None) -> Table:
        """Return a copy with table and column names mapped to those used by a source."""
        name_mapping = name_mapping or {}
        fields = (
            replace(field, name=name_mapping.get(field.name, field.name))
            for field in self.fields
        )
        return replace(
            self, name=name_mapping.get(self.name, self.name), fields=tuple(fields)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this schema, using defaults for missing optional columns."""
        input_columns = set(df.columns)
        select_exprs = []
        for field in self.fields:
            if field.required and field.name not in input_columns:
                raise ValueError(f"{self.name}.{field.name} is required")
            value_expr = (
                field.name if field.name in input_columns else field.default or "NULL"
            )
            select_exprs.append(f"CAST({value_expr} AS {field.type}) AS {field.name}")
        return df.selectExpr(*select_exprs)


PUBLISHERS = Table(
    "publishers",
    (
        Field("publisher_id", "bigint", required=True),
        Field("name", "string", required=True, unique=True, max_length=150),
        Field("country", "string", max_length=100),
        Field("founded_year", "int"),
    ),
)

DEVELOPERS = Table(
    "developers",
    (
        Field("developer_id", "bigint", required=True),
        Field("name", "string", required=True, unique=True, max_length=150),
        Field("country", "string", max_length=100),
    ),
)

GENRES = Table(
    "genres",
    (
        Field("genre_id", "bigint", required=True),
        Field("name", "string", required=True, unique=True, max_length=100),
    ),
)

PLATFORMS = Table(
    "platforms",
    (
        Field("platform_id", "bigint", required=True),
        Field("name", "string", required=True, unique=True, max_length=100),
        Field("company", "string", max_length=100),
        Field("launch_year", "int"),
        Field(
            "revenue_cut_pct",
            "decimal(5,2)",
            comment="Percent of revenue that the store keeps",
        ),
    ),
)

COUNTRIES = Table(
    "countries",
    (
        Field("country_id", "bigint", required=True),
        Field("name", "string", required=True, unique=True, max_length=100),
        Field("iso_code", "string", max_length=2),
        Field("region", "string", max_length=50),
    ),
)

GAMES = Table(
    "games",
    (
        Field("game_id", "bigint", required=True),
        Field(
            "store_appid",
            "bigint",
            unique=True,
            comment="Id of the app in the source store",
        ),
        Field("title", "string", required=True, max_length=255),
        Field("publisher_id", "bigint", parent="publishers"),
        Field("developer_id", "bigint", parent="developers"),
        Field("release_date", "date"),
        Field("base_price_usd", "decimal(10,2)"),
        Field("positive_review_pct", "decimal(5,2)"),
        Field("is_indie", "boolean", default="false"),
        Field("created_at", "timestamp_ntz", default="localtimestamp()"),
    ),
    indexes=(("publisher_id",), ("developer_id",), ("release_date",)),
)

GAME_GENRES = Table(
    "game_genres",
    (
        Field("game_id", "bigint", required=True, parent="games", cascades=True),
        Field("genre_id", "bigint", required=True, parent="genres", cascades=True),
    ),
    key_width=2,
)

GAME_SALES = Table(
    "game_sales",
    (
        Field("sale_id", "bigint", required=True),
        Field("game_id", "bigint", required=True, parent="games"),
        Field("platform_id", "bigint", required=True, parent="platforms"),
        Field("country_id", "bigint", required=True, parent="countries"),
        Field("sale_date", "date", required=True),
        Field("units_sold", "int", required=True, non_negative=True),
        Field("revenue_usd", "decimal(14,2)", required=True, non_negative=True),
    ),
    comment="Sales in gross US dollars, meant to be one row per game, platform, country and month",
    indexes=(
        ("game_id",),
        ("platform_id",),
        ("country_id",),
        ("sale_date",),
        ("sale_date", "game_id"),
    ),
)

SALES_FEED = Table(
    "sales_feed",
    (
        Field("line_id", "bigint"),
        Field("reported_at", "timestamp"),
        Field("game_id", "bigint", required=True, parent="games"),
        Field("platform_id", "bigint", required=True, parent="platforms"),
        Field("country_id", "bigint", required=True, parent="countries"),
        Field("sale_date", "date", required=True),
        Field("units_sold", "bigint", required=True, non_negative=True),
        Field("revenue_usd", "decimal(18,2)", required=True, non_negative=True),
    ),
    comment="Unchecked sales lines; the rules are those a line must meet to be loaded",
)

_RESPONSE_FIELDS = (
    Field("response_id", "bigint", required=True),
    Field("appid", "bigint", required=True),
    Field("fetched_at", "timestamp", required=True),
    Field("status", "int"),
    Field("body", "string"),
)

APP_DETAILS = Table("app_details", _RESPONSE_FIELDS)
APP_REVIEWS = Table("app_reviews", _RESPONSE_FIELDS)

MARKET_WEIGHTS = Table(
    "market_weights",
    (
        Field("name", "string", required=True),
        Field("dimension", "string", required=True),
        Field("weight", "decimal(6,4)", required=True),
    ),
    key_width=2,
)

# Load order: every table comes after the tables its foreign keys reference.
TABLES_BY_DEPENDENCY_LEVEL = (
    (PUBLISHERS, DEVELOPERS, GENRES, PLATFORMS, COUNTRIES),
    (GAMES,),
    (GAME_GENRES, GAME_SALES),
)
WAREHOUSE_TABLES = tuple(
    table for level in TABLES_BY_DEPENDENCY_LEVEL for table in level
)
RAW_INPUT_TABLES = (SALES_FEED, APP_DETAILS, APP_REVIEWS, MARKET_WEIGHTS)
TABLES = {table.name: table for table in WAREHOUSE_TABLES + RAW_INPUT_TABLES}

# Columns shared by the feed and the fact table, and the upper limits of the fact table's measures.
SALE_VALUE_COLUMNS = GAME_SALES.columns[1:]
SALE_MEASURE_COLUMNS = ("units_sold", "revenue_usd")
MAX_UNITS = 2**31 - 1
MAX_REVENUE = "999999999999.99"
