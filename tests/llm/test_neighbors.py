from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from playledger.llm import centroids, index_files, neighbors, queries
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus

VECTORS_DDL = "vec_id long, embedding array<float>"


def search(vectors, k, asked="vec_id % 20 = 0", **options):
    index = neighbors.build_index(vectors)
    return group_neighbors_by_query(
        neighbors.nearest_neighbors(index, vectors.where(asked), k, **options)
    )


def group_neighbors_by_query(result):
    neighbors_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbors_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbors_by_query[query_id])
    return neighbors_by_query


def compute_recall(neighbors_by_query, matrix, k):
    """Return mean recall@k, asserting that each query has ``k`` sorted rows with exact scores."""
    matrix = matrix.astype(np.float32).astype(float)
    recalls = []
    assert sorted(neighbors_by_query) == list(range(0, len(matrix), 20))
    for query_id, rows in neighbors_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        ids = [vec_id for vec_id, _ in rows]
        assert rows == sorted(zip(ids, scores[ids]), key=lambda row: (-row[1], row[0]))
        assert len(set(ids)) == k
        recalls.append(len(set(ids) & set(np.argsort(-scores, kind="stable")[:k])) / k)
    return np.mean(recalls)


def generate_vectors(shape):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(6000, 24))
    if shape == "clustered":
        matrix = 0.3 * matrix + rng.normal(size=(40, 24))[rng.integers(40, size=6000)]
    elif shape == "uneven lengths":
        matrix *= rng.lognormal(size=(6000, 1))
    elif shape == "a third are copies":
        matrix[::3] = matrix[0]
    elif shape == "a third are near copies":
        matrix[::3] = matrix[0] + 1e-3 * matrix[::3]
    return matrix


@pytest.mark.parametrize(
    "shape",
    [
        "even",
        "clustered",
        "uneven lengths",
        "a third are copies",
        "a third are near copies",
    ],
)
def test_recall_against_brute_force(spark, shape):
    matrix = generate_vectors(shape)
    vectors = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTORS_DDL
    )
    assert (
        compute_recall(search(vectors, 10, calibration_queries=60), matrix, 10) >= 0.9
    )


def test_measured_recall_is_correct_and_increases_with_probe_ratio(spark):
    matrix = np.random.default_rng(1).normal(size=(6000, 64))
    vectors = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTORS_DDL
    )
    index = neighbors.build_index(vectors)
    query_vectors = vectors.where("vec_id % 20 = 0")
    low_probe, high_probe = (
        neighbors.nearest_neighbors(index, query_vectors, 10, probe_ratio=r)
        for r in (1, 9)
    )
    measured_recall = neighbors.measure_recall(index, vectors, low_probe, 10)
    assert measured_recall == pytest.approx(
        compute_recall(group_neighbors_by_query(low_probe), matrix, 10)
    )
    assert (
        measured_recall < neighbors.measure_recall(index, vectors, high_probe, 10) == 1
    )


def test_results_do_not_depend_on_cell_size(spark, shuffling, monkeypatch):
    rows = list(enumerate(generate_vectors("a third are copies")[:1500].tolist()))
    expected = search(create_local_dataframe(spark, rows, VECTORS_DDL), 5)
    monkeypatch.setattr(neighbors, "_CELL_ROWS", 25)
    assert search(create_local_dataframe(shuffling, rows, VECTORS_DDL), 5) == expected


def test_indexes_all_rows_and_replicates_boundary_vectors(spark):
    matrix = generate_vectors("even")
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTORS_DDL
    )
    index = neighbors.build_index(vectors, replicas=3, training_rows=2000)
    assignments = [
        row.lists for row in index.members.join(index.entries, "digest").collect()
    ]
    assert len(assignments) == 6000 and {len(list_ids) for list_ids in assignments} == {
        1,
        2,
        3,
    }
    list_sizes = np.bincount(np.concatenate(assignments))
    assert list_sizes.max() <= 2 * list_sizes.mean()


@pytest.mark.parametrize("size", [0, 1500])
def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path, size):
    rows = list(enumerate(generate_vectors("a third are copies")[:size].tolist()))
    vectors = create_local_dataframe(spark, rows, VECTORS_DDL)
    built_index = neighbors.build_index(vectors)
    query_vectors = vectors.where("vec_id % 20 = 0")
    index_files.save_index(built_index, str(tmp_path))
    with pytest.raises(AnalysisException):
        index_files.save_index(built_index, str(tmp_path))
    before, after = (
        group_neighbors_by_query(neighbors.nearest_neighbors(index, query_vectors, 5))
        for index in (built_index, index_files.load_index(spark, str(tmp_path)))
    )
    assert before == after and len(after) == size // 20


def test_graph_search_finds_centroids_within_distance_ratio():
    points = generate_vectors("even").astype(np.float32)[:, :8]
    graph = centroids.CentroidGraph(points[:2000])
    actual = graph.search(points[2000:2200], ratio=1.5, at_least=1, beam=16)
    distances = centroids.squared_distances(points[2000:2200], graph.centroids)
    expected = [set(np.flatnonzero(row <= 1.5 * row.min())) for row in distances]
    assert np.mean([set(actual[row]) == expected[row] for row in range(200)]) >= 0.95


def test_query_meets_recall_target(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    rows = sorted(
        corpus.stored(dataset_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    neighbors_by_query = group_neighbors_by_query(
        queries.nearest_vectors(spark, str(dataset_dir))
    )
    assert (
        compute_recall(
            neighbors_by_query, np.array([row["embedding"] for row in rows]), 20
        )
        >= 0.93
    )


def measure_scanned_fraction(vectors, k, monkeypatch):
    """Return the mean fraction of the table in a query's probed lists, counting replicas."""
    index = neighbors.build_index(vectors)
    fractions = []

    def record_scanned_fractions(index, probes, *_):
        postings = np.concatenate([row.lists for row in index.entries.collect()])
        list_sizes = np.bincount(postings, minlength=len(index.graph.centroids))
        fractions.extend(
            list_sizes[row.lists].sum() / index.size for row in probes.collect()
        )
        return index.entries.selectExpr("vec_id AS query_id", "digest", "0D AS score")

    monkeypatch.setattr(neighbors, "_best_entries", record_scanned_fractions)
    neighbors.nearest_neighbors(index, vectors.where("vec_id % 20 = 0"), k)
    return np.mean(fractions)


def test_scanned_fraction_is_below_full_scan_and_shrinks_as_clustered_data_grows(
    spark, data_dir, monkeypatch
):
    embeddings = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    assert measure_scanned_fraction(embeddings, 20, monkeypatch) < 1
    rows = list(enumerate(generate_vectors("clustered").tolist()))
    tables = (
        create_local_dataframe(spark, rows[:size], VECTORS_DDL) for size in (1500, 6000)
    )
    small_table_fraction, large_table_fraction = (
        measure_scanned_fraction(df, 10, monkeypatch) for df in tables
    )
    assert large_table_fraction < small_table_fraction / 2 < 0.25


def test_splitting_long_posting_list_preserves_results():
    matrix = generate_vectors("clustered")
    ids = np.arange(6000)
    sublists = neighbors._parts(matrix, ids)
    assert len(sublists) > 10
    unsplit_result, split_result = (
        neighbors._top_k_pairs(
            matrix[:50], matrix, ids, [(ids[:50], rows) for rows in posting_lists], 5
        )
        for posting_lists in ([ids], sublists)
    )
    assert np.array_equal(unsplit_result, split_result)


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [2, 5]),
        (4, [-1]),
        (5, [3, 0, 9]),
    ]
    rows += [(None, [9, 9]), (20, None), (40, []), (60, [0, -0.0]), (80, [1, None])]
    rows += [(100, [nan, 1]), (120, [inf, 1]), (140, [1, -inf])]
    vectors = corpus.with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTORS_DDL)
    )
    assert search(vectors, 20) == {
        0: [(5, 3.0), (1, 2.0), (2, 2.0), (3, 2.0), (4, -1.0)]
    }
    assert search(vectors, 20, asked="false") == {}


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_neighbors_without_candidates(spark, rows):
    assert search(create_local_dataframe(spark, rows, VECTORS_DDL), 3) == {}
