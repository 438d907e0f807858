"""Cluster games into audience segments by their sales distribution over platforms and countries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from playledger.models.training import repartition_deterministically
from playledger.operators.markets import (
    MarketDimension,
    filter_known_markets,
    build_market_dimensions,
)
from playledger.sources.scratch import materialize
from playledger.star import Star

# Distances from a profile to its segment centroid below this are treated as rounding error.
_PROFILE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segment:
    label: int
    games: int
    mean_profile: list[float]


def amounts_by_member(
    sales: DataFrame, amount_col: str, dimensions: tuple[MarketDimension, ...]
) -> DataFrame:
    """Sum a column per game into a ``total`` and an ``amounts`` array (platforms, then countries).

    ``sales`` must come from ``filter_known_markets``.
    """
    num_platforms, num_countries = (dim.count for dim in dimensions)
    index_sql = f"explode(array(platform, {num_platforms} + country)) AS place"
    amounts_sql = f"transform(sequence(0, {num_platforms + num_countries - 1}), p -> coalesce(found[p], 0))"
    return (
        sales.selectExpr("game_id", amount_col, index_sql)
        .groupBy("game_id", "place")
        .agg(F.sum(amount_col).alias("amount"))
        .groupBy("game_id")
        .agg(
            expr(f"sum(amount) FILTER (WHERE place < {num_platforms}) AS total"),
            expr("map_from_entries(collect_list((place, amount))) AS found"),
        )
        .selectExpr("game_id", "total", f"{amounts_sql} AS amounts")
    )


def cluster_profiles(games: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``label`` to rows that have a ``game_id`` and an array ``profile``."""
    row_count = games.count()
    if row_count < 2 or num_clusters < 2:
        return games.withColumn("label", lit(0))
    points = games.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="label")
    return (
        kmeans.fit(repartition_deterministically(points, row_count))
        .transform(points)
        .drop("features")
    )


def describe_segments(labeled: DataFrame) -> list[Segment]:
    """Return the size and centroid of each non-empty segment, ordered by minimum game ID."""
    mean = Summarizer.mean(array_to_vector(col("profile")))
    rows = labeled.groupBy("label").agg(F.min("game_id"), F.count("*"), mean).collect()
    rows.sort(key=lambda row: row[1])
    return [
        Segment(label, count, mean.toArray().tolist()) for label, _, count, mean in rows
    ]


def _with_distances(labeled: DataFrame, segments: list[Segment]) -> DataFrame:
    labels = ", ".join(str(segment.label) for segment in segments)
    centroids = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in s.mean_profile)})" for s in segments
    )
    centroid = f"get(CAST(array({centroids}) AS array<array<double>>), segment - 1)"
    diffs = f"zip_with(profile, {centroid}, (own, usual) -> own - usual)"
    return labeled.selectExpr(
        "*",
        f"int(array_position(CAST(array({labels}) AS array<int>), label)) AS segment",
    ).selectExpr(
        "*", f"sqrt(aggregate({diffs}, 0D, (sum, gap) -> sum + gap * gap)) AS distance"
    )


def segment_games(star: Star, num_segments: int = 5, seed: int = 42) -> DataFrame:
    """Assign each game with sales to a segment and compute its distance to the centroid.

    A game's profile is the fraction of its units on each platform and in each country.
    """
    dimensions = build_market_dimensions(star)
    sales = filter_known_markets(star.game_sales, dimensions)
    games = materialize(
        amounts_by_member(sales, "units_sold", dimensions)
        .where("total > 0")
        .join(star.games, "game_id", "left_semi")
        .selectExpr(
            "game_id",
            "total AS total_units",
            "transform(amounts, u -> u / total) AS profile",
        )
    )
    labeled = cluster_profiles(games, num_segments, seed)
    segments = describe_segments(labeled)
    # k-means can leave clusters empty; reseed each with the profile farthest from its centroid.
    while len(segments) < num_segments:
        farthest = (
            _with_distances(labeled, segments)
            .orderBy(desc("distance"), "game_id")
            .first()
        )
        if farthest is None or farthest.distance < _PROFILE_TOLERANCE:
            break
        new_label = when(
            col("profile") == lit(farthest.profile), num_segments + len(segments)
        )
        labeled = labeled.withColumn("label", coalesce(new_label, "label"))
        segments = describe_segments(labeled)
    return _with_distances(labeled, segments).select(
        "game_id", "total_units", "segment", "distance"
    )
