"""Persist a vector index as Parquet tables, so it can be built once and searched by later jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from playledger.llm.centroids import CentroidGraph
from playledger.llm.neighbors import SphericalTransform, VectorIndex
from playledger.sources.tables import create_local_dataframe

_CENTROIDS_SCHEMA = "list int, centroid array<float>"
_SUMMARY_SCHEMA = "size long, dimensions int, radius double"


def save_index(index: VectorIndex, path: str) -> None:
    """Write an index, which may be empty, to a directory that does not already contain one.

    The summary is written last, so a partially written index cannot be loaded.
    """
    spark = index.entries.sparkSession
    centroids = index.graph.centroids.tolist() if index.graph else []
    summary = (index.size, index.space.dimensions, index.space.radius)
    index.entries.write.parquet(f"{path}/entries")
    index.members.write.parquet(f"{path}/members")
    create_local_dataframe(
        spark, list(enumerate(centroids)), _CENTROIDS_SCHEMA
    ).write.parquet(f"{path}/centroids")
    create_local_dataframe(spark, [summary], _SUMMARY_SCHEMA).write.parquet(
        f"{path}/summary"
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load a saved index, collecting only its summary and bounded centroid set to the driver."""
    summary, centroids, entries, members = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("summary", "centroids", "entries", "members")
    )
    size, dimensions, radius = summary.first()
    vectors = np.array(
        [centroid for _, centroid in sorted(centroids.collect())], np.float32
    )
    graph = CentroidGraph(vectors) if size else None
    return VectorIndex(
        entries, members, size, graph, SphericalTransform(dimensions, radius)
    )
