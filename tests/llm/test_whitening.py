import numpy as np
import pytest

from playledger.llm import queries, spectral, whitening
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus


def table(spark, vectors):
    return create_local_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def make_orthogonal_matrix(size):
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size))).Q


def test_polar_factor_of_ill_conditioned_matrix_is_orthogonal():
    left = make_orthogonal_matrix(20)
    right = make_orthogonal_matrix(20)[::-1]
    matrix = left * np.logspace(0, -12, 20) @ right
    factor = spectral.polar_factor(matrix)
    stretch = factor.T @ matrix
    assert np.abs(factor.T @ factor - np.eye(20)).max() < 1e-14
    assert (
        np.abs(stretch - stretch.T).max() < 1e-14
        and np.linalg.eigvalsh(stretch).min() > 0
    )


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(120, 28, 64),
        np.logspace(8, -8, 33),
        [5.0] * 6 + [2.0] * 7 + [0.0] * 20,
        1 + np.arange(30, 0, -1) * 1e-13,
        [1e150, 3e149, 0],
        [3, 2, 1],
        [4, 4],
        [0, 0, 0],
        [7],
    ],
)
def test_eigenpairs_are_accurate_to_double_precision(spectrum, rotated):
    size, scale = len(spectrum), max(spectrum) or 1
    basis = make_orthogonal_matrix(size) if rotated else np.eye(size)[::-1]
    matrix = basis * spectrum @ basis.T
    for count in (size, size // 2):
        values, vectors = spectral.leading_eigenpairs(matrix, count)
        assert np.abs(values - spectrum[:count]).max(initial=0) < 2e-13 * scale
        assert (
            np.abs(matrix @ vectors - vectors * values).max(initial=0) < 2e-13 * scale
        )
        assert np.abs(vectors.T @ vectors - np.eye(count)).max(initial=0) < 1e-13


def test_whitening_with_large_mean_matches_numpy_eigendecomposition(shuffling):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((400, 9)) * np.arange(1, 10) @ make_orthogonal_matrix(9)
        + 1e9
    )
    df = table(shuffling, points.tolist())
    model = whitening.fit_whitening(df, components=5)
    centred = points - 1e9 - (points - 1e9).mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    assert np.allclose(model.explained, values[:-6:-1] / values.sum(), rtol=1e-10)

    whitened_df = whitening.whiten(df, model)
    actual = np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])
    expected = (centred @ vectors / np.sqrt(values))[:, :-6:-1]
    assert np.allclose(actual * np.sign(actual[0] * expected[0]), expected, atol=1e-6)
    assert whitening.compute_moments(whitened_df, "whitened").identity_error < 1e-12


def test_query_whitens_every_embedding(spark, generated):
    whitened_df = queries.whitened_embeddings(spark, str(generated))
    actual = np.array([row.whitened for row in whitened_df.collect()])
    assert len(actual) == len(corpus.stored(generated, "embeddings"))
    assert np.allclose(actual.T @ actual / len(actual), np.eye(64))


def test_handles_edge_case_rows(spark):
    valid = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]] * 2
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 9000,
        [1.0, None, 2.0],
        [np.nan, 0.0, 0.0],
        [np.inf] * 3,
    ]
    df = corpus.with_conflicting_columns(table(spark, valid + invalid)).replace(
        0, None, "vec_id"
    )
    model = whitening.fit_whitening(df)
    assert model.moments.count == 8 and np.allclose(model.explained, [0.5, 0.5])
    actual = corpus.collect_records(whitening.whiten(df, model))
    assert np.allclose(
        [np.linalg.norm(row["whitened"]) for row in actual[:8]], np.sqrt(2)
    )
    assert [(row["whitened"], row["size"]) for row in actual[8:]] == [
        (None, "mine")
    ] * 7
    with pytest.raises(ValueError, match="max_dimensions"):
        whitening.fit_whitening(df, max_dimensions=2)


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 2.0]], [[0.1, 2.0]] * 7])
def test_zero_variance_vectors_have_no_components(spark, vectors):
    df = table(spark, vectors)
    whitened_df = whitening.whiten(df, whitening.fit_whitening(df))
    assert [row.whitened for row in whitened_df.collect()] == [
        vector and [] for vector in vectors
    ]
