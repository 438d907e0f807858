"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al. (2021). Vectors are clustered into lists of about equal size, and
boundary vectors are replicated to several lists. A query searches an in-memory centroid graph and
probes only the lists within a distance ratio of its nearest one. The ratio is calibrated against
brute-force search on a sample of the queries, so recall holds for any data distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from playledger.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    iter_row_chunks,
    rank_within_groups,
    squared_distances,
)
from playledger.llm.columns import is_valid_vector
from playledger.llm.tasks import map_partitions, prepare_workers
from playledger.llm.words import RaggedArray, sizes_to_offsets
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe

LIST_SIZE = 64
REPLICAS = 8
EXTRA_COPIES = 0.1
TRAINING_ROWS = 100_000
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97

_TRAINING_ROWS_PER_LIST = 8
_BORDER_SAMPLE_ROWS = 5000
_MIN_LISTS = 8
# A task re-clusters any posting list with at least twice this many vectors.
_ROWS_PER_CHUNK = 256
_QUERY_BEAM_WIDTH = 32
# Approximate limit on both the indexed vectors and the queries that a task compares.
_CELL_ROWS = 16_384
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _list_array_to_runs(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return RaggedArray(
        lists.flatten().to_numpy(), sizes_to_offsets(lists.value_lengths().to_numpy())
    )


@dataclass(frozen=True)
class SphericalTransform:
    """Maps vectors onto a sphere on which the largest inner product is the shortest distance."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        ragged = _list_array_to_runs(vectors)
        matrix = np.zeros(
            (len(ragged), max(self.dimensions, ragged.sizes.max(initial=0)))
        )
        matrix[np.arange(matrix.shape[1]) < ragged.sizes[:, None]] = ragged.values
        return matrix[:, : self.dimensions]

    def stored(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = self.matrix(vectors) / self.radius
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_dim]).astype(np.float32)

    def asked(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = self.matrix(vectors)
        norms = np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return np.column_stack([matrix / norms, np.zeros(len(matrix))]).astype(
            np.float32
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index of deduplicated vectors.

    ``entries`` has each distinct ``vector`` with its lowest ``vec_id`` and its posting ``lists``.
    ``members`` maps every indexed row's ``vec_id`` to the ``digest`` of its entry, so duplicate
    vectors count only once towards the size of a list.
    """

    entries: DataFrame
    members: DataFrame
    size: int
    graph: CentroidGraph | None
    space: SphericalTransform


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_zero = expr("array_min(embedding) = 0 AND array_max(embedding) = 0")
    valid = vectors.where(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding")) & ~is_zero
    )
    return valid.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding AS vector")


def _sample_vectors(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ids and vectors of up to ``max_rows`` rows, sampled by hash."""
    row_hash = xxhash64("vec_id", "vector")
    candidates = rows.where(pmod(row_hash, lit(max(rows.count(), 1))) < 2 * max_rows)
    return (
        candidates.orderBy(row_hash)
        .limit(max_rows)
        .select("vec_id", "vector")
        .toArrow()
    )


def _assign_lists(
    rows: DataFrame, assign_fn: Callable[[pa.Array], RaggedArray]
) -> Column:
    """Return a column of the posting list ids that ``assign_fn`` selects for each ``vector``."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        assignments = assign_fn(vectors)
        return pa.ListArray.from_arrays(
            assignments.bounds.astype(np.int32), assignments.values.astype(np.int32)
        )

    prepare_workers(rows.sparkSession)
    return arrow_udf(assign_batch, "array<int>")("vector")


def build_index(
    vectors: DataFrame,
    list_size: int = LIST_SIZE,
    replicas: int = REPLICAS,
    extra_copies: float = EXTRA_COPIES,
    training_rows: int = TRAINING_ROWS,
) -> VectorIndex:
    """Build a vector index from the ``vec_id`` and ``embedding`` columns.

    Centroids are fitted on at most ``training_rows`` distinct vectors. There is one per
    ``list_size`` vectors, capped at an eighth of the training rows to bound the size of the graph
    sent to tasks. Boundary vectors are replicated to up to ``replicas`` lists. The boundary
    threshold is fitted on the same rows, allowing at most ``extra_copies`` per vector on average.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    digest = struct(
        *(xxhash64(lit(field), "vector").alias(field) for field in ("high", "low"))
    )
    rows = _filter_valid_vectors(vectors).withColumn("digest", digest)
    distinct = materialize(
        rows.groupBy("digest").agg(
            expr("min(vec_id) AS vec_id"), expr("min(vector) AS vector")
        )
    )
    size, dimensions, radius = distinct.selectExpr(
        "count(*)",
        "max(size(vector))",
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x)))",
    ).first()
    transform = SphericalTransform(dimensions, radius)
    members = rows.select("vec_id", "digest")
    if not size:
        return VectorIndex(
            distinct.withColumn("lists", array(lit(0))), members, 0, None, transform
        )

    sample = transform.stored(_sample_vectors(distinct, training_rows)["vector"])
    num_lists = max(
        1, min(ceil(size / list_size), len(sample) // _TRAINING_ROWS_PER_LIST)
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, num_lists))
    border_ratio = graph.border_ratio(
        sample[:_BORDER_SAMPLE_ROWS], replicas, extra_copies
    )
    lists = _assign_lists(
        rows,
        lambda batch: graph.assign(transform.stored(batch), border_ratio, replicas),
    )
    entries = materialize(distinct.withColumn("lists", lists))
    return VectorIndex(entries, members, size, graph, transform)


def _top_k_pairs(
    asked: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    floor: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` matches.

    ``asked`` is the query matrix. Matches that score below the query's ``floor`` are dropped.
    """
    # Use matrix products only to select candidates, since their rounding depends on matrix shape.
    query_norms = np.linalg.norm(asked, axis=1)
    tolerance = 1e-12 * query_norms * np.linalg.norm(vectors, axis=1).max()
    floor = floor - tolerance
    candidates = [(np.empty(0, int), np.empty(0))]
    for queries, rows in candidate_groups:
        # Prune by bounding ball: no score exceeds the centre's score plus radius * query norm.
        centre = vectors[rows].mean(axis=0)
        radius = np.linalg.norm(vectors[rows] - centre, axis=1).max()
        upper_bound = (
            asked[queries] @ centre + query_norms[queries] * radius + tolerance[queries]
        )
        queries = queries[upper_bound >= floor[queries]]
        for chunk in iter_row_chunks(len(queries), len(rows)):
            chunk_queries = queries[chunk]
            scores = asked[chunk_queries] @ vectors[rows].T
            if len(rows) >= k:
                kth_score = np.partition(scores, -k, axis=1)[:, -k]
                floor[chunk_queries] = np.maximum(
                    floor[chunk_queries], kth_score - tolerance[chunk_queries]
                )
            query_idx, row_idx = np.nonzero(scores >= floor[chunk_queries, None])
            candidates.append(
                (
                    chunk_queries[query_idx] * len(vectors) + rows[row_idx],
                    scores[query_idx, row_idx],
                )
            )
    pairs, scores = (np.concatenate(arrays) for arrays in zip(*candidates))
    query_idx, row_idx = np.divmod(
        np.unique(pairs[scores >= floor[pairs // len(vectors)]]), len(vectors)
    )
    scores = np.empty(len(query_idx))
    for chunk in iter_row_chunks(len(query_idx), asked.shape[1]):
        scores[chunk] = np.cumsum(
            asked[query_idx[chunk]] * vectors[row_idx[chunk]], axis=1
        )[:, -1]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    order = order[rank_within_groups(query_idx[order]) < k]
    return query_idx[order], row_idx[order], scores[order]


def _find_exact_neighbors(
    rows: DataFrame, transform: SphericalTransform, asked: np.ndarray, k: int
) -> pa.Table:
    """Find the top ``k`` rows by brute force for each ``query``, a row index into ``asked``."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = transform.matrix(batch["vector"])
            ids = batch["vec_id"].to_numpy()
            all_pairs = [(np.arange(len(asked)), np.arange(len(vectors)))]
            query_idx, row_idx, scores = _top_k_pairs(asked, vectors, ids, all_pairs, k)
            hits = (
                batch.drop_columns("vector")
                .take(row_idx)
                .append_column("query", pa.array(query_idx))
            )
            yield hits.append_column("score", pa.array(scores))

    schema = rows.drop("vector").selectExpr("*", "0L AS query", "0D AS score").schema
    return _top_k_per_query(
        map_partitions(rows, search_partition, schema), "query", k
    ).toArrow()


def _top_k_per_query(hits: DataFrame, query: str, k: int) -> DataFrame:
    rank = expr(f"row_number() OVER (PARTITION BY {query} ORDER BY score DESC, vec_id)")
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _calibrate_probe_ratio(
    index: VectorIndex,
    query_vectors: pa.ChunkedArray,
    k: int,
    at_least: int,
    target_recall: float,
) -> float:
    """Return the smallest probe ratio that achieves ``target_recall`` on the given queries."""
    entries = index.entries.drop("digest")
    exact = _find_exact_neighbors(
        entries, index.space, index.space.matrix(query_vectors), k
    )
    distances = squared_distances(
        index.space.asked(query_vectors).astype(float), index.graph.centroids
    )
    nearest_distances = np.sort(distances, axis=1)[:, :at_least]
    ratios = distances / np.maximum(nearest_distances[:, :1], 1e-12)
    ratios[distances <= nearest_distances[:, -1:]] = 1
    lists = _list_array_to_runs(exact["lists"])
    required_ratios = ratios[exact["query"].to_numpy()[lists.rows], lists.values]
    min_ratios = np.minimum.reduceat(required_ratios, lists.bounds[:-1])
    # Add a margin for rounding error, since the graph search uses single precision.
    return float(np.quantile(min_ratios, target_recall, method="higher")) * (1 + 1e-5)


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = _list_array_to_runs(table["lists"])
    order = np.argsort(lists.values, kind="stable")
    list_ids, starts = np.unique(lists.values[order], return_index=True)
    return dict(zip(list_ids.tolist(), np.split(lists.rows[order], starts[1:])))


def _parts(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split a long posting list into subclusters, so a query can prune most by score bound."""
    if len(rows) < 2 * _ROWS_PER_CHUNK:
        return [rows]
    centroids = fit_balanced_centroids(vectors[rows], len(rows) // _ROWS_PER_CHUNK)
    labels = squared_distances(vectors[rows], centroids).argmin(axis=1)
    return [rows[labels == label] for label in np.unique(labels)]


def _search_cell(
    queries: pa.Table, postings: pa.Table, transform: SphericalTransform, k: int
) -> pa.Table:
    query_idx = row_idx = np.empty(0, int)
    scores = np.empty(0)
    if queries.num_rows and postings.num_rows:
        queries_by_list = _group_rows_by_list(queries)
        postings_by_list = _group_rows_by_list(postings)
        query_vectors = transform.matrix(queries["vector"])
        vectors = transform.matrix(postings["vector"])
        common_lists = sorted(queries_by_list.keys() & postings_by_list.keys())
        candidate_groups = (
            (queries_by_list[i], cluster)
            for i in common_lists
            for cluster in _parts(vectors, postings_by_list[i])
        )
        ids = postings["vec_id"].to_numpy()
        min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
        query_idx, row_idx, scores = _top_k_pairs(
            query_vectors, vectors, ids, candidate_groups, k, min_scores
        )
    hits = (
        postings.select(["vec_id", "digest"])
        .take(row_idx)
        .append_column("score", pa.array(scores))
    )
    return hits.add_column(0, "query_id", queries["vec_id"].take(query_idx))


def _search_lists(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` entries per probed cell that score at least its ``floor``.

    Neighbouring lists are grouped into blocks, so a vector is shuffled once per block rather than
    per list. A block with too many entries or queries is hash-bucketed on that side, and each
    bucket is cogrouped with every bucket of the other side.
    """
    transform = index.space
    lists_per_block = max(
        1, len(index.graph.centroids) * _CELL_ROWS // (2 * index.size)
    )

    def explode_by_block(rows: DataFrame) -> DataFrame:
        blocks = expr(
            f"explode(array_distinct(transform(lists, l -> l div {lists_per_block})))"
        )
        block_lists = expr(f"filter(lists, l -> l div {lists_per_block} = block)")
        return rows.withColumn("block", blocks).withColumn("lists", block_lists)

    def count_buckets(rows: DataFrame, bucket_col: str) -> DataFrame:
        return rows.groupBy("block").agg(
            expr(f"ceil(count(*) / {_CELL_ROWS}) AS {bucket_col}s")
        )

    queries = explode_by_block(probes)
    postings = explode_by_block(index.entries)
    # Safe to broadcast: there are no more blocks than centroids.
    bucket_counts = broadcast(
        materialize(
            count_buckets(queries, "turn").join(
                count_buckets(postings, "shard"), "block"
            )
        )
    )

    def group_by_cell(rows: DataFrame, bucket_col: str, other_bucket_col: str):
        replicated = rows.join(bucket_counts, "block").selectExpr(
            *rows.columns,
            f"pmod(xxhash64(vec_id), {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0, {other_bucket_col}s - 1)) AS {other_bucket_col}",
        )
        return replicated.groupBy("block", "turn", "shard")

    return (
        group_by_cell(queries, "turn", "shard")
        .cogroup(group_by_cell(postings, "shard", "turn"))
        .applyInArrow(
            lambda left, right: _search_cell(left, right, transform, k),
            "query_id long, vec_id long, digest struct<high: long, low: long>, score double",
        )
    )


def _best_entries(
    index: VectorIndex, probes: DataFrame, num_initial_lists: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` entries across its ``lists``.

    A first pass over the nearest ``num_initial_lists`` lists sets the minimum score for the rest.
    This bounds the number of hits per query, however many cells it probes.
    """

    def materialize_top_k(hits: DataFrame) -> DataFrame:
        return materialize(
            _top_k_per_query(hits.repartition("query_id").distinct(), "query_id", k)
        )

    initial_columns = {
        "lists": F.slice("lists", 1, num_initial_lists),
        "floor": lit(None).cast("double"),
    }
    initial_hits = materialize_top_k(
        _search_lists(index, probes.withColumns(initial_columns), k)
    )
    min_scores = initial_hits.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    remaining_probes = probes.withColumn(
        "lists", F.slice("lists", num_initial_lists + 1, F.size("lists"))
    )
    remaining_hits = _search_lists(
        index,
        remaining_probes.join(broadcast_if_small(min_scores), "vec_id", "left"),
        k,
    )
    return materialize_top_k(remaining_hits.unionByName(initial_hits.drop("rank")))


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    probe_ratio: float | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` indexed rows by inner product for each query.

    ``queries`` has ``vec_id`` and ``embedding``, and a query never matches its own id. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, computed in double precision on the
    original vectors. Ties go to the lower id. Unless ``probe_ratio`` is given, it is calibrated on
    up to ``calibration_queries`` queries to achieve ``target_recall`` against brute-force search.

    Queries that ``build_index`` would skip produce no rows, and an empty index gives an empty
    result. Rows that share an id are deduplicated, keeping the highest score.
    """
    valid_queries = _filter_valid_vectors(queries)
    sample = (
        _sample_vectors(valid_queries, calibration_queries)["vector"]
        if index.size
        else ()
    )
    if not len(sample):
        return create_local_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    graph = index.graph
    transform = index.space
    num_candidates = k + 1
    min_lists = max(
        _MIN_LISTS, ceil(4 * num_candidates * len(graph.centroids) / index.size)
    )
    ratio = probe_ratio or _calibrate_probe_ratio(
        index, sample, num_candidates, min_lists, target_recall
    )

    def select_probe_lists(vectors: pa.Array) -> RaggedArray:
        return graph.search(
            transform.asked(vectors), ratio, min_lists, _QUERY_BEAM_WIDTH
        )

    probes = materialize(
        valid_queries.withColumn(
            "lists", _assign_lists(valid_queries, select_probe_lists)
        )
    )
    top_entries = _best_entries(index, probes, min_lists, num_candidates)

    # Duplicate vectors tie on score, so only those with the lowest ids can reach the top k.
    top_members = _top_k_per_query(
        index.members.distinct().withColumn("score", lit(0)), "digest", num_candidates
    )
    candidates = lookup_join(
        top_entries.select("query_id", "digest", "score"),
        top_members.select("digest", "vec_id"),
        "digest",
        spread_by="query_id",
    )
    neighbors = candidates.where("vec_id <> query_id").repartition("query_id")
    neighbors = neighbors.groupBy("query_id", "vec_id").agg(expr("max(score) AS score"))
    return _top_k_per_query(neighbors, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex,
    vectors: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against exact search, on up to ``max_queries`` queries.

    The queries in ``results`` must be rows of ``vectors``. Returns 1 if there are none.
    """
    rows = _filter_valid_vectors(vectors)
    queries = rows.join(results.selectExpr("query_id AS vec_id"), "vec_id", "left_semi")
    sample = _sample_vectors(queries, max_queries)
    if not sample.num_rows:
        return 1.0
    exact = _find_exact_neighbors(
        rows, index.space, index.space.matrix(sample["vector"]), k + 1
    )
    exact = exact.append_column("query_id", sample["vec_id"].take(exact["query"]))
    neighbors = vectors.sparkSession.createDataFrame(exact).where("vec_id <> query_id")
    ground_truth = _top_k_per_query(neighbors, "query_id", k)
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / ground_truth.count()
    )
