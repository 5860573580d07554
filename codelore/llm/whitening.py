"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The components come from Golub-Kahan-Lanczos bidiagonalisation of X, the matrix of centred rows
(Golub and Kahan, SIAM J. Numer. Anal. 1965). Each iteration is one scan, in which every task
computes its rows of the next left vector u = Xv - beta u' and its partial sum of X^T u.
Tasks emit only those sums, so no input rows are shuffled and no covariance matrix is built.

A left vector has one entry per row of the table. It is stored implicitly as the short vector w with
u = Xw, from which any task can recompute its rows. Iterations therefore persist nothing, and losing
an executor only reruns its tasks. Both left and right vectors are fully reorthogonalised.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    struct,
    when,
)

from codelore.llm.hashing import text_bytes
from codelore.operators.materialize import stage
from codelore.operators.matrices import to_lists, to_matrix

# Residuals below this fraction of the matrix's Frobenius norm are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-15
# Variances below this fraction of the total variance are treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A model fitted by `fit_whitening` on `n` vectors, using population variance (divisor n).

    `components` has one unit-norm row per standard deviation in `deviations`, in descending order.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / (self.total_variance or 1)

    def whiten(self, vector: Column | str = "embedding") -> Column:
        """Return the whitened vector, or null if the input is non-finite or has the wrong width."""
        mean = self.mean
        projection = self.components.T / self.deviations

        @arrow_udf("array<double>")
        def whiten_batch(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            if not is_valid.any():
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            coordinates = to_lists((to_matrix(vectors.drop_null()) - mean) @ projection)
            return coordinates.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        vector = col(vector) if isinstance(vector, str) else vector
        return whiten_batch(
            when(is_finite(vector) & (size(vector) == len(mean)), vector)
        )


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and contains only finite values. Never null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def select_training_rows(
    df: DataFrame, vector_col: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows with a finite vector of the most common width, along with that width.

    Ties go to the largest width. The width is 0 if there are no finite vectors.
    """
    finite_df = df.where(is_finite(vector_col))
    width_counts = finite_df.groupBy(size(vector_col).alias("width")).count()
    width = width_counts.agg(F.max(struct("count", "width"))["width"]).first()[0] or 0
    return finite_df.where(size(vector_col) == width), width


def fit_whitening(
    df: DataFrame, n_components: int = 32, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top components on all `select_training_rows`, in at most one scan per dimension.

    Zero vectors and duplicate rows are included. Zero-variance directions are dropped, so too few
    or identical vectors yield fewer than `n_components` components, and an empty table yields none.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. The
    largest-magnitude entry of each component is positive.
    """
    if n_components < 1:
        raise ValueError(f"at least 1 component is needed, not {n_components}")
    matrix = _RowMatrix(
        *select_training_rows(df.select(col(vector_col).alias("embedding")))
    )
    sum_squares = (
        matrix.add_up(lambda batch: np.vdot(batch, batch))[0] if matrix.n else 0.0
    )
    if not sum_squares:
        return WhiteningModel(
            matrix.n, matrix.mean, np.empty((0, matrix.width)), np.empty(0), 0.0
        )
    eigvals, components = _leading_directions(matrix, sum_squares, n_components)
    nonzero = eigvals > _ZERO_VARIANCE_TOLERANCE * sum_squares
    max_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    components = (components * np.sign(max_loadings))[nonzero]
    deviations = np.sqrt(eigvals[nonzero] / matrix.n)
    return WhiteningModel(
        matrix.n, matrix.mean, components, deviations, float(sum_squares / matrix.n)
    )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance matrix and the identity.

    Uses the rows from `select_training_rows`, and returns 0 if there are none.
    """
    matrix = _RowMatrix(
        *select_training_rows(df.select(col(vector_col).alias("embedding")))
    )
    if not matrix.n:
        return 0.0
    covariance = matrix.add_up(lambda batch: batch.T @ batch) / matrix.n
    return float(np.abs(covariance - np.eye(matrix.width).ravel()).max())


class _RowMatrix:
    """A matrix of centred `embedding` rows, staged once as raw doubles for cheap repeated scans."""

    def __init__(self, df: DataFrame, width: int):
        @arrow_udf("binary")
        def pack_doubles(vectors: pa.Array) -> pa.Array:
            buffer = pa.py_buffer(to_matrix(vectors).astype("<f8"))
            packed = pa.Array.from_buffers(
                pa.binary(8 * width), len(vectors), [None, buffer]
            )
            return packed.cast(pa.binary())

        self.width = width
        self.n = 0
        self.mean = np.zeros(width)
        if width:
            self._rows = stage(df.select(pack_doubles("embedding").alias("numbers")))
            # Subtract a reference row before summing, so a large common offset loses no precision.
            self.mean = np.frombuffer(
                self._rows.agg(F.min("numbers")).first()[0], "<f8"
            )
            sums = self.add_up(lambda batch: np.append(batch.sum(axis=0), len(batch)))
            self.n, self.mean = int(sums[-1]), self.mean + sums[:-1] / sums[-1]

    def add_up(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `batch_fn` to each batch of centred rows and return the flattened sum."""
        mean = self.mean

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unpacked = (
                text_bytes(batch["numbers"])[0].view("<f8") for batch in batches
            )
            centred = (values.reshape(-1, len(mean)) - mean for values in unpacked)
            sums = np.ravel(sum(map(batch_fn, centred), 0.0))
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

        partial_sums = self._rows.mapInArrow(sum_partition, "place long, part double")
        totals = sorted(partial_sums.groupBy("place").sum("part").collect())
        return np.array([total for _, total in totals])

    def left_products(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Return X^T u and the squared norm of u, where u = X @ `weights`."""

        def compute_partial_products(batch: np.ndarray) -> np.ndarray:
            u = batch @ weights
            return np.append(batch.T @ u, u @ u)

        sums = self.add_up(compute_partial_products)
        return sums[:-1], sums[-1]


def _leading_directions(
    matrix: _RowMatrix, sum_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` squared singular values and their right singular vectors.

    `sum_squares` is the sum of all squared singular values. Iteration stops early only if the top
    values have converged and the remainder of that sum is too small to contain a larger one, so a
    repeated value is never missed.
    """
    damping = sum_squares / matrix.width
    for bidiagonal, basis, residual in _bidiagonalise(matrix, damping):
        u, singular_values, vt = np.linalg.svd(bidiagonal)
        eigvals = singular_values**2 - damping
        converged = residual * np.abs(u[-1, :k]).max() <= _ROUNDING_TOLERANCE * np.sqrt(
            sum_squares
        )
        kth_eigval = eigvals[k - 1] if len(eigvals) >= k else 0
        if converged and sum_squares - eigvals.sum() <= max(
            kth_eigval, _ZERO_VARIANCE_TOLERANCE * sum_squares
        ):
            break
    return eigvals[:k], vt[:k] @ basis


def _bidiagonalise(
    matrix: _RowMatrix, damping: float
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """After each step, yield the bidiagonal matrix, the right vectors as rows, and the next beta.

    X is augmented with the rows of sqrt(`damping`) * I. This adds `damping` to every squared
    singular value without changing the right singular vectors. Without it, the weights of the left
    vectors would grow without bound when X is rank-deficient.
    """
    width = matrix.width
    rng = np.random.default_rng(0)
    # Row j of these arrays holds v, the weights of u, and X^T u for step j, respectively.
    basis, weights, products = np.zeros((3, width, width))
    alphas, betas = np.zeros(width), np.zeros(width)
    next_v = rng.normal(size=width)
    for step in range(width):
        basis[step] = next_v / np.linalg.norm(next_v)
        w = basis[step] - betas[step - 1] * weights[step - 1]
        product, squared_norm = matrix.left_products(w)
        product = product + damping * w
        squared_norm = squared_norm + damping * (w @ w)

        projections = weights @ product
        alphas[step] = np.sqrt(squared_norm - projections @ projections)
        weights[step] = (w - projections @ weights) / alphas[step]
        products[step] = (product - projections @ products) / alphas[step]

        next_v = _orthogonalise(basis, products[step] - alphas[step] * basis[step])
        betas[step] = np.linalg.norm(next_v)
        if betas[step] <= _ROUNDING_TOLERANCE * np.sqrt(damping * width):
            betas[step], next_v = 0, _orthogonalise(basis, rng.normal(size=width))
        bidiagonal = np.diag(alphas[: step + 1]) + np.diag(betas[:step], 1)
        yield bidiagonal, basis[: step + 1], betas[step]


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt against the rows of `basis` twice, so only rounding error remains."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
