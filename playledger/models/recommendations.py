"""Recommend the markets in which a game is most likely to sell next."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playledger.models.segments import (
    amounts_by_member,
    describe_segments,
    cluster_profiles,
)
from playledger.operators.markets import (
    MarketDimension,
    filter_known_markets,
    build_market_dimensions,
)
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

NUM_AUDIENCES = 8
# Number of sales rows at which a game's own history has the same weight as its audience prior.
_AUDIENCE_PRIOR_ROWS = 100
# Smoothing term that prevents a zero likelihood when an audience has no sales in a market.
_PROBABILITY_FLOOR = 1e-3
# Approximate number of (game, market) pairs that a task scores at once.
_MAX_SCORES_PER_BATCH = 2_000_000

_RECOMMENDATIONS_SCHEMA = (
    "game_id long, position int, platform long, country long, score double, hit boolean"
)


def _market_history(
    star: Star, dimensions: tuple[MarketDimension, ...], before: date
) -> DataFrame:
    """Return each game's pre-cutoff row counts by dimension member, and the markets it sold in.

    ``tried`` lists markets with sales before the cutoff, and ``later`` those on or after it.
    """
    markets = star.game_sales.groupBy("game_id", "platform_id", "country_id").agg(
        expr(f"count_if(sale_date < DATE '{before}') AS earlier_rows"),
        expr(f"max(sale_date) >= DATE '{before}' AS sold_later"),
    )
    markets = filter_known_markets(markets, dimensions).repartition("game_id")
    market_idx = f"platform * {dimensions[1].count}L + country"
    market_lists = markets.groupBy("game_id").agg(
        expr(f"collect_list({market_idx}) FILTER (WHERE earlier_rows > 0) AS tried"),
        expr(f"collect_list({market_idx}) FILTER (WHERE sold_later) AS later"),
    )
    row_counts = amounts_by_member(markets, "earlier_rows", dimensions).where(
        "total > 0"
    )
    return row_counts.join(market_lists, "game_id").join(
        star.games, "game_id", "left_semi"
    )


def _with_market_ids(
    recommendations: DataFrame, dimensions: tuple[MarketDimension, ...]
) -> DataFrame:
    for dim in dimensions:
        recommendations = recommendations.join(dim.places, dim.dimension)
    return recommendations.select(
        "game_id", "position", "platform_id", "country_id", "score", "hit"
    )


def recommend_markets(
    star: Star, before: date, n: int = 3, seed: int = 42
) -> DataFrame:
    """Recommend each game's top ``n`` new (platform, country) pairs from sales prior to ``before``.

    Games are clustered into audiences. A game's sparse sales history gives a posterior over
    audiences, whose mean profiles predict where it will sell. The score is the expected share of
    the game's future sales. ``hit`` indicates whether it sold there on or after ``before``, and
    does not affect the score.
    """
    dimensions = build_market_dimensions(star)
    num_platforms, num_countries = (dim.count for dim in dimensions)
    history = materialize(_market_history(star, dimensions, before))
    profiles = history.selectExpr(
        "game_id", "transform(amounts, r -> r / total) AS profile"
    )
    audiences = describe_segments(cluster_profiles(profiles, NUM_AUDIENCES, seed))
    if not audiences:
        return _with_market_ids(
            create_local_dataframe(star.spark, [], _RECOMMENDATIONS_SCHEMA), dimensions
        )
    # Round the means to remove floating-point noise caused by distributed summation order.
    centroids = (
        np.round([audience.mean_profile for audience in audiences], 6)
        + _PROBABILITY_FLOOR
    )
    log_prior = np.log([audience.games for audience in audiences])
    batch_size = max(1, _MAX_SCORES_PER_BATCH // (num_platforms * num_countries))

    def build_market_mask(markets: pa.ListArray) -> np.ndarray:
        mask = np.zeros((len(markets), num_platforms * num_countries), bool)
        game_idx = np.repeat(
            np.arange(len(markets)), markets.value_lengths().to_numpy()
        )
        mask[game_idx, markets.flatten().to_numpy()] = True
        return mask

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for games in (
            b.slice(start, batch_size)
            for b in batches
            for start in range(0, len(b), batch_size)
        ):
            counts = games["amounts"].flatten().to_numpy().reshape(len(games), -1)
            log_joint = counts @ np.log(centroids).T + log_prior
            posterior = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            smoothed = (
                counts
                + _AUDIENCE_PRIOR_ROWS
                * posterior
                @ centroids
                / posterior.sum(axis=1, keepdims=True)
            )
            by_platform, by_country = np.split(smoothed, [num_platforms], axis=1)
            scores = (by_platform[:, :, None] * by_country[:, None, :]).reshape(
                len(games), -1
            )
            scores = np.round(scores / scores.sum(axis=1, keepdims=True), 9)
            scores[build_market_mask(games["tried"])] = -1
            top_markets = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            game_idx, rank = np.nonzero(
                np.take_along_axis(scores, top_markets, axis=1) >= 0
            )
            market_idx = top_markets[game_idx, rank]
            yield pa.record_batch(
                {
                    "game_id": games["game_id"].to_numpy()[game_idx],
                    "position": (rank + 1).astype(np.int32),
                    "platform": market_idx // num_countries,
                    "country": market_idx % num_countries,
                    "score": scores[game_idx, market_idx],
                    "hit": build_market_mask(games["later"])[game_idx, market_idx],
                }
            )

    return _with_market_ids(
        history.mapInArrow(score_batches, _RECOMMENDATIONS_SCHEMA), dimensions
    )
