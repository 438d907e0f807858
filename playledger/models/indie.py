"""Predict the indie flag for games where it is missing."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.models.training import (
    fit_without_summary,
    repartition_deterministically,
)
from playledger.operators.catalog import INDIE_GENRE
from playledger.operators.joins import with_names
from playledger.sources.scratch import materialize
from playledger.star import Star

# All features are categorical, with null as its own category. Price is encoded both as an exact
# value and as a coarse bucket, so the model generalizes to prices not seen in training.
FEATURE_EXPRESSIONS = {
    "price": "base_price_usd",
    "price_step": "floor(2 * log2(1 + greatest(base_price_usd, 0)))",
    "review": "floor(positive_review_pct / 10)",
    "released": "year(release_date)",
    "publisher": "publisher_id",
    "developer": "developer_id",
}

_NUM_HASHED_FEATURES = 2**15
# L2 regularization strength, expressed as an equivalent number of games.
_PRIOR_GAMES = 2.0


def _build_game_features(star: Star) -> DataFrame:
    """Add the ``traits`` features to games, excluding the Indie genre to avoid label leakage."""
    game_genres = with_names(star.game_genres, star, "genre").where(
        col("genre") != INDIE_GENRE
    )
    genres = game_genres.groupBy("game_id").agg(
        F.expr("collect_set('genre=' || genre_id) AS genres")
    )
    feature_sql = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in FEATURE_EXPRESSIONS.items()
    )
    features = F.expr(f"concat(array({feature_sql}), coalesce(genres, array()))")
    return star.games.join(genres, "game_id", "left").withColumn("traits", features)


def classify_indie_games(star: Star, test_from: date) -> DataFrame:
    """Predict each game's indie probability with a logistic regression trained on labeled games.

    Labeled games loaded on or after ``test_from`` are held out as the test set.
    """
    split_sql = f"""CASE
        WHEN is_indie IS NULL THEN 'unlabeled'
        WHEN created_at >= TIMESTAMP_NTZ '{test_from}' THEN 'test'
        ELSE 'train'
    END AS split"""
    games = materialize(
        _build_game_features(star).selectExpr(
            "game_id", split_sql, "is_indie", "traits"
        )
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASHED_FEATURES, inputCol="traits", outputCol="features"
    )
    games = hashing_tf.transform(games)
    train_df = games.where("split = 'train'").withColumn(
        "label", F.expr("double(is_indie)")
    )
    train_count, indie_count = train_df.selectExpr(
        "count(*)", "count_if(is_indie)"
    ).first()

    if 0 < indie_count < train_count:
        estimator = LogisticRegression(
            regParam=_PRIOR_GAMES / train_count,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        games = fit_without_summary(
            estimator, repartition_deterministically(train_df, train_count)
        ).transform(games)
        probability = F.round(vector_to_array(col("probability"))[1], 6)
    else:
        probability = lit((indie_count + 1) / (train_count + 2))
    return games.select(
        "game_id", "split", "is_indie", probability.alias("indie_probability")
    ).withColumn("predicted_indie", F.expr("indie_probability >= 0.5"))
