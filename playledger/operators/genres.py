"""Joins through the many-to-many game-genre bridge table. Duplicate links count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playledger.operators.joins import with_names
from playledger.operators.rollups import sales_totals
from playledger.star import Star


def genre_links(star: Star) -> DataFrame:
    """Return ``game_id``, ``genre_id`` and ``genre`` for links whose game and genre both exist."""
    links = star.game_genres.join(star.games, "game_id", "left_semi").distinct()
    return with_names(links, star, "genre")


def aggregate_genre_names(star: Star) -> DataFrame:
    """Concatenate each linked game's known ``genres`` into one string, in code-point order.

    The size of each collected set is bounded by the genre table.
    """
    links = with_names(star.game_genres, star, "genre")
    return links.groupBy("game_id").agg(
        expr("array_join(sort_array(collect_set(genre)), ', ') AS genres")
    )


def genre_totals(star: Star, *columns: str) -> DataFrame:
    """Aggregate sales by ``genre`` and the given fact table ``columns``.

    A sale counts in full toward each genre of its game.
    """
    by_game = sales_totals(star.game_sales, "game_id", *columns)
    return sales_totals(by_game.join(genre_links(star), "game_id"), "genre", *columns)
