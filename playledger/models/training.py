"""Shared training utilities for the MLlib models."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from playledger.sources.scratch import allocate_temp_folder

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4


def repartition_deterministically(games: DataFrame, row_count: int) -> DataFrame:
    """Repartition training rows by ``game_id`` and sort them within each partition.

    MLlib samples and aggregates per partition, so a seed only reproduces a model if partitioning
    is independent of file layout and cluster size.
    """
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    return games.repartition(num_partitions, "game_id").sortWithinPartitions("game_id")


def fit_without_summary(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, then save and reload it via shared storage to drop its training summary.

    A classifier's summary references the SparkSession, which is no longer serializable once any
    job in it has observed metrics.
    """
    model = estimator.fit(train_df)
    path = f"{allocate_temp_folder(train_df.sparkSession)}/model"
    model.save(path)
    return type(model).load(path)
