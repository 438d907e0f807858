"""Merge duplicate publishers, developers and games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from playledger.functions.arithmetic import MONEY_TYPE
from playledger.operators.catalog import UNKNOWN_STUDIO
from playledger.operators.frames import union_all
from playledger.operators.joins import broadcast_if_small, join_dimension, lookup_join
from playledger.operators.rollups import sales_totals
from playledger.schema import TABLES
from playledger.sources.scratch import materialize
from playledger.sources.store import Append, Replace, TableStore
from playledger.star import Star

MERGED_TABLES = ("publishers", "developers", "games", "game_genres", "game_sales")

# Maps every id retired by any merge to its current surviving id.
RETIRED_IDS_TABLE = "retired_ids"
_RETIRED_IDS_DDL = "table_name string, member_id bigint, kept_id bigint"


def _group_by_match_key(members: DataFrame) -> DataFrame:
    """Add ``kept_id`` and ``group_size`` per match key (``likeness``). Null keys never match."""
    groups = members.where("likeness IS NOT NULL").groupBy("likeness")
    group_stats = groups.agg(expr("min(member_id) AS lowest"), expr("count(*) AS size"))
    joined = lookup_join(
        members,
        materialize(group_stats.where("size > 1")),
        "likeness",
        "left",
        "member_id",
    )
    group_exprs = ("nvl(lowest, member_id) AS kept_id", "nvl(size, 1) AS group_size")
    return materialize(joined.selectExpr("member_id", *group_exprs, "likeness"))


def find_duplicate_groups(star: Star) -> dict[str, DataFrame]:
    """Map each publisher, developer and game ``member_id`` to its surviving ``kept_id``.

    Names are compared after trimming and lowercasing. Games match on title and deduplicated
    publisher. Games without a known, named publisher never match, as a title alone is ambiguous.
    """
    groups = {
        name: _group_by_match_key(
            star[name].selectExpr(
                f"{TABLES[name].id_column} AS member_id",
                "lower(trim(name)) AS likeness",
            )
        )
        for name in ("publishers", "developers")
    }
    known_publishers = groups["publishers"].where(
        col("likeness") != UNKNOWN_STUDIO.lower()
    )
    publisher_mapping = known_publishers.selectExpr(
        "member_id AS publisher_id", "kept_id AS owner"
    )
    games = join_dimension(
        star.games, publisher_mapping, "publisher_id", "left"
    ).selectExpr(
        "game_id AS member_id", "concat(owner, ':', lower(trim(title))) AS likeness"
    )
    return {**groups, "games": _group_by_match_key(games)}


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the retired ids in ``column`` with their surviving ids."""
    lookup = id_mapping.selectExpr(f"member_id AS {column}", "kept_id AS _kept")
    joined = join_dimension(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_kept", column)).select(df.columns)


def _apply_merges(store: TableStore, id_mappings: dict[str, DataFrame]) -> None:
    tables = {}
    for name, id_mapping in id_mappings.items():
        key = TABLES[name].id_column
        retired_ids = id_mapping.selectExpr(f"member_id AS {key}")
        tables[name] = join_dimension(store.read(name), retired_ids, key, "left_anti")
    for name in ("publishers", "developers"):
        tables["games"] = _remap_ids(
            tables["games"], TABLES[name].id_column, id_mappings[name]
        )
    tables["game_genres"] = _remap_ids(
        store.read("game_genres"), "game_id", id_mappings["games"]
    ).distinct()

    store.declare(RETIRED_IDS_TABLE, _RETIRED_IDS_DDL)
    tables[RETIRED_IDS_TABLE] = union_all(
        _remap_ids(
            store.read(RETIRED_IDS_TABLE).where(col("table_name") == name),
            "kept_id",
            id_mapping,
        ).union(id_mapping.select(lit(name), "member_id", "kept_id"))
        for name, id_mapping in id_mappings.items()
    )
    retired_games = broadcast_if_small(
        id_mappings["games"].selectExpr("member_id AS game_id")
    )
    folders = store.folders_holding("game_sales", retired_games)
    sales_write = Append(
        _remap_ids(store.read("game_sales", folders), "game_id", id_mappings["games"]),
        folders,
    )
    store.commit(
        {name: Replace(df) for name, df in tables.items()} | {"game_sales": sales_write}
    )


def merge_duplicates(store: TableStore) -> DataFrame:
    """Keep the lowest id in each group from ``find_duplicate_groups`` and remap references to it.

    The five tables and ``RETIRED_IDS_TABLE`` are updated in one commit. Sales rows are never
    combined or dropped, and only fact table folders containing a retired game are rewritten.
    Returns one row per original publisher, developer and game, with its survivor's sales totals.
    """
    groups = find_duplicate_groups(store.star())
    id_mappings = {
        name: df.where("member_id <> kept_id") for name, df in groups.items()
    }
    _apply_merges(
        store,
        {name: materialize(df.drop("likeness")) for name, df in id_mappings.items()},
    )

    merged = store.star()
    game_totals = materialize(sales_totals(merged.game_sales, "game_id")).join(
        merged.games, "game_id"
    )
    return union_all(
        df.join(
            sales_totals(game_totals, f"{TABLES[name].id_column} AS kept_id"),
            "kept_id",
            "left",
        ).selectExpr(
            f"'{name}' AS table_name",
            *("member_id", "kept_id", "group_size", "nvl(sale_rows, 0) AS sale_rows"),
            f"CAST(nvl(revenue_usd, 0) AS {MONEY_TYPE}) AS total_revenue",
        )
        for name, df in groups.items()
    )
