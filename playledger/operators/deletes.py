"""Delete genres and games without leaving orphaned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playledger.operators.frames import union_all
from playledger.operators.joins import lookup_join
from playledger.star import Star


def compute_delete_outcomes(
    star: Star, genre_filter: str | Column, game_filter: str | Column
) -> DataFrame:
    """Return the outcome of deleting each matching genre and then each matching game.

    Deletes cascade to bridge rows but never to sales, so deleting a game with sales is refused.
    """
    genres_to_delete = star.genres.where(genre_filter).select("genre_id")
    links_by_genre = star.game_genres.groupBy("genre_id").count()
    genre_outcomes = genres_to_delete.join(
        links_by_genre, "genre_id", "left"
    ).selectExpr(
        "'genres' AS table_name",
        "genre_id AS member_id",
        "'deleted' AS outcome",
        "0L AS blocking_sales",
        "coalesce(count, 0) AS links_removed",
        "0L AS links_left",
    )
    remaining_links = lookup_join(
        star.game_genres, genres_to_delete, "genre_id", "left_anti"
    )
    game_outcomes = (
        star.games.where(game_filter)
        .select("game_id")
        .join(
            star.game_sales.groupBy("game_id").agg(expr("count(*) AS sales")),
            "game_id",
            "left",
        )
        .join(
            remaining_links.groupBy("game_id").agg(expr("count(*) AS links")),
            "game_id",
            "left",
        )
        .fillna(0, ["sales", "links"])
        .selectExpr(
            "'games' AS table_name",
            "game_id AS member_id",
            "IF(sales > 0, 'refused', 'deleted') AS outcome",
            "sales AS blocking_sales",
            "IF(sales > 0, 0, links) AS links_removed",
            "IF(sales > 0, links, 0) AS links_left",
        )
    )
    return union_all([genre_outcomes, game_outcomes])


def apply_deletes(star: Star, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Return ``genres``, ``games`` and ``game_genres`` with the deletes in ``outcomes`` applied."""
    remaining = {"game_genres": star.game_genres}
    for table, key in (("genres", "genre_id"), ("games", "game_id")):
        deleted = outcomes.where(f"table_name = '{table}' AND outcome = 'deleted'")
        ids = deleted.selectExpr(f"member_id AS {key}")
        remaining[table] = star[table].join(ids, key, "left_anti")
        remaining["game_genres"] = lookup_join(
            remaining["game_genres"], ids, key, "left_anti", keys_like=star.game_genres
        )
    return {name: df.select(star[name].columns) for name, df in remaining.items()}
