"""Tests for whitening against the eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from codelore.llm import whitening
from codelore.llm.whitening import fit_whitening, identity_error
from tests.building import collect_sorted_tuples
from tests.llm.corpus import table
from tests.measuring import work_done

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
ROTATION = np.linalg.qr(RNG.normal(size=(64, 64)))[0]
AXES = np.vstack([np.eye(64), -np.eye(64)])
DISTRIBUTIONS = {
    "flat": RNG.normal(size=(500, 64)),
    "graded": RNG.normal(size=(500, 64)) * np.logspace(0, -8, 64) @ ROTATION,
    "low rank": RNG.normal(size=(500, 10)) @ ROTATION[:10],
    "few rows": RNG.normal(size=(20, 64)),
    "all tied": AXES,
    "tied in groups": AXES * np.repeat([9, 3, 1, 0.1], 16) @ ROTATION,
    "one outlier": np.vstack([RNG.normal(size=(500, 64)), 1e4 * ROTATION[0]]),
    "one dimension": RNG.normal(size=(5, 1)),
}


class LocalMatrix:
    """In-memory mean-centred matrix that counts how many times it is scanned."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows - rows.mean(axis=0)
        self.width = rows.shape[1]
        self.scans = 0

    def left_products(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        self.scans += 1
        left_vector = self.rows @ weights
        return self.rows.T @ left_vector, left_vector @ left_vector


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_solver_finds_leading_eigenvectors_for_any_spectrum(shape):
    matrix = LocalMatrix(DISTRIBUTIONS[shape])
    scatter = matrix.rows.T @ matrix.rows
    eigvals, eigvecs = whitening._leading_directions(matrix, np.trace(scatter), 32)
    rank = min(np.linalg.matrix_rank(matrix.rows), 32)
    assert eigvals[:rank] == pytest.approx(
        np.linalg.svdvals(matrix.rows)[:rank] ** 2, rel=1e-6
    )
    assert np.abs(eigvecs @ eigvecs.T - np.eye(len(eigvals))).max() < 1e-13
    assert (
        np.abs(eigvecs @ scatter - eigvals[:, None] * eigvecs).max()
        < 1e-13 * eigvals[0]
    )


def test_fast_decaying_spectrum_converges_in_few_scans():
    matrix = LocalMatrix(RNG.normal(size=(1000, 300)) * 0.8 ** np.arange(300))
    whitening._leading_directions(matrix, np.vdot(matrix.rows, matrix.rows), 8)
    assert matrix.scans < 30


def test_whitening_matches_brute_force_with_large_offset_and_invalid_rows(spark):
    valid = np.rint(
        RNG.normal(size=(200, 6)) * [9, 7, 5, 3, 2, 1] @ ROTATION[:6, :6] * 9
    )
    valid = np.vstack([valid, valid[:50]])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        *([bad] + [1.0] * 5 for bad in (None, np.nan, -np.inf)),
    ]
    df = table(spark, VECTOR_SCHEMA, enumerate([*(valid + 1e12).tolist(), *invalid]))
    with work_done(spark) as metrics:
        model = fit_whitening(df, n_components=4)
    variances, eigvecs = np.linalg.eigh(np.cov(valid.T, bias=True))
    assert model.n == 250 and metrics["shuffleWriteRecords"] < 250
    assert model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-7
    )

    whitened = df.withColumn("whitened", model.whiten())
    actual = [
        vector for _, vector in collect_sorted_tuples(whitened, "vec_id", "whitened")
    ]
    expected = (
        (valid - valid.mean(axis=0)) @ eigvecs[:, :1:-1] / np.sqrt(variances[:1:-1])
    )
    expected *= np.sign(expected[0] * actual[0])
    assert np.abs(actual[:250] - expected).max() < 1e-4 and actual[250:] == [None] * 6
    assert identity_error(whitened) < 1e-7


def test_identity_error_is_max_deviation_of_covariance_from_identity(spark):
    vectors = RNG.normal(size=(30, 3)) + 5
    expected = np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert identity_error(df, "embedding") == pytest.approx(expected)


def test_two_vectors_including_zero_vector_yield_one_component(spark):
    df = table(
        spark, VECTOR_SCHEMA, [(None, [0.0, 0.0, 0.0]), (None, [0.0, -6.0, -8.0])]
    )
    model = fit_whitening(df)
    assert model.components == pytest.approx(np.array([[0, 0.6, 0.8]]))
    assert np.ravel(
        collect_sorted_tuples(df.select(model.whiten().alias("own")))
    ) == pytest.approx([-1, 1])


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    whitened = df.select(fit_whitening(df).whiten().alias("whitened"))
    assert collect_sorted_tuples(whitened) == [(vector and [],) for vector in vectors]
    assert identity_error(whitened) == 0
