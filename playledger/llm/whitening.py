"""PCA whitening: rotate and scale embeddings to uncorrelated coordinates with unit variance.

Tasks sum the outer products of centred vectors. Only the resulting matrix, whose size depends only
on the dimensionality, is collected and decomposed on the driver. The projection is then broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, desc, size, when

from playledger.llm.columns import is_valid_vector, quoted_col
from playledger.llm.spectral import leading_eigenpairs
from playledger.llm.tasks import map_partitions, prepare_workers
from playledger.llm.words import sizes_to_offsets

# A covariance matrix with this many dimensions takes 134 MB.
MAX_DIMENSIONS = 4096

# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """Maximum absolute difference between the covariance and the identity; 0 if whitened."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted ``moments`` and principal ``components`` (as columns, by descending variance)."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _sum_outer_products(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of centred vectors with a 1 appended and yield the upper triangle."""
    sums = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        centred = np.ones((batch.num_rows, len(sums)))
        centred[:, :-1] = _to_matrix(batch["vector"], len(centre)) - centre
        sums += centred.T @ centred
    if sums[-1, -1]:
        cells = sums[np.triu_indices_from(sums)]
        yield pa.record_batch(
            [np.arange(len(cells), dtype=np.int32), cells], ["cell", "total"]
        )


def compute_moments(
    df: DataFrame, column: str = "embedding", max_dimensions: int = MAX_DIMENSIONS
) -> Moments:
    """Compute the moments of valid vectors of the most common length, preferring longer on ties.

    The first pass computes the mean so the second can centre the vectors before multiplying them.
    """
    vectors = df.select(quoted_col(column).cast("array<double>").alias("vector"))
    vectors = vectors.where(is_valid_vector(col("vector"))).withColumn(
        "size", size("vector")
    )
    mode_row = (
        vectors.groupBy("size").count().orderBy(desc("count"), desc("size")).first()
    )
    if mode_row is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if mode_row.size > max_dimensions:
        raise ValueError(f"{mode_row.size} dimensions need a max_dimensions of as many")
    vectors = vectors.where(col("size") == mode_row.size).select("vector")

    def collect_values(cells: DataFrame) -> np.ndarray:
        return cells.toArrow().sort_by("cell").column(1).to_numpy()

    entries = vectors.selectExpr("posexplode(vector) AS (cell, entry)")
    centre = collect_values(entries.groupBy("cell").avg("entry"))
    sum_partition = partial(_sum_outer_products, centre=centre)
    products = map_partitions(vectors, sum_partition, "cell int, total double")
    means = np.zeros((mode_row.size + 1,) * 2)
    upper = np.triu_indices_from(means)
    means[upper] = means.T[upper] = (
        collect_values(products.groupBy("cell").sum("total")) / mode_row["count"]
    )
    # Correct for rounding error in the first-pass mean.
    offset = means[-1, :-1]
    return Moments(
        mode_row["count"], centre + offset, means[:-1, :-1] - np.outer(offset, offset)
    )


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    max_dimensions: int = MAX_DIMENSIONS,
) -> WhiteningModel:
    """Fit the leading principal ``components`` (default: all) of a vector column, without sampling.

    Vectors are skipped if they are null, empty, not of the most common length, or contain a null or
    non-finite value. Rows are not deduplicated. Zero-variance directions cannot be whitened and are
    dropped, so empty input or all-identical vectors yield no components. Components with equal
    variance form an arbitrary orthonormal basis of their subspace. ``max_dimensions`` limits the
    size of the collected and broadcast matrices; longer vectors raise ``ValueError``. Other columns
    are ignored.
    """
    moments = compute_moments(df, column, max_dimensions)
    num_components = len(moments.mean) if components is None else components
    variances, eigenvectors = leading_eigenpairs(moments.covariance, num_components)
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    return WhiteningModel(
        moments, variances[has_variance], eigenvectors[:, has_variance]
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each centred vector projected onto the components, in standard deviations.

    The value is null for invalid vectors and those whose length does not match the model. An
    existing ``whitened`` column is replaced; all other columns and all rows are preserved, and
    empty input yields empty output. Does not shuffle.
    """
    spark = df.sparkSession
    dimensions = len(model.moments.mean)
    prepare_workers(spark)
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = spark.sparkContext.broadcast((model.moments.mean, projection))

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, axes = broadcast_params.value
        null_mask = vectors.is_null()
        offsets = sizes_to_offsets(
            ~null_mask.to_numpy(zero_copy_only=False) * axes.shape[1]
        ).astype(np.int32)
        values = (
            (_to_matrix(vectors, dimensions) - mean) @ axes
            if dimensions
            else np.zeros(0)
        )
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=null_mask)

    vector = quoted_col(column).cast("array<double>")
    is_valid = is_valid_vector(vector) & (array_size(vector) == dimensions)
    return df.withColumn("whitened", project(when(is_valid, vector)))
