"""Conversions between Arrow vector columns and NumPy matrices, for use inside tasks.

A vector is dense, packed or sparse. A dense vector is a list of numbers. A packed vector is
scalar-quantized: its minimum and scale as two 32-bit floats, then a one-byte code per element
(value = minimum + scale * code). A fixed rotation is applied first, so that a few outliers cannot
reduce the precision of all other elements. A sparse vector is a struct of its width and the
positions and values of its nonzero elements.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HEADER_BYTES = 8
_ROTATION_STEPS = 2
_VECTOR_BATCH_SIZE = 1024

ArrowRows = pa.Table | pa.RecordBatch


def vector_widths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each vector."""
    if pa.types.is_struct(vectors.type):
        return pc.struct_field(vectors, "width").to_numpy()
    if _is_packed(vectors):
        return pc.binary_length(vectors).to_numpy() - _HEADER_BYTES
    return pc.list_value_length(vectors).to_numpy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal width to a dense matrix with one row per vector."""
    if pa.types.is_struct(vectors.type):
        width, positions, values = vectors.flatten()
        matrix = np.zeros((len(vectors), width[0].as_py()), np.float32)
        row_indices = pc.list_parent_indices(positions).to_numpy()
        matrix[row_indices, pc.list_flatten(positions).to_numpy()] = pc.list_flatten(
            values
        ).to_numpy()
        return matrix
    if not _is_packed(vectors):
        return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    packed = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(
        len(vectors), -1
    )
    header = packed[:, :_HEADER_BYTES].copy().view("<f4").astype(np.float64)
    matrix = header[:, :1] + header[:, 1:] * packed[:, _HEADER_BYTES:]
    for signs in reversed(_deterministic_signs(matrix.shape[1])):
        matrix = _hartley_transform(matrix) * signs
    return matrix


def downcast_embeddings(rows: ArrowRows) -> ArrowRows:
    """Downcast `embedding` to int8 if all elements are small integers, such as word counts."""
    vectors, int8_batches = rows["embedding"], []
    if _is_packed(vectors) or vectors.type == pa.list_(pa.int8()) or not len(rows):
        return rows
    widths = vector_widths(vectors)
    is_sparse = pa.types.is_struct(vectors.type)
    if is_sparse and widths.min() < widths.max():
        return rows
    for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
        batch = vectors[start : start + _VECTOR_BATCH_SIZE]
        values = (
            to_matrix(batch).ravel() if is_sparse else pc.list_flatten(batch).to_numpy()
        )
        int8_batches.append(values.clip(-127, 127).astype(np.int8))
        if not np.array_equal(int8_batches[-1], values):
            return rows
    int8_vectors = to_ragged_lists(np.concatenate(int8_batches), widths)
    return rows.set_column(
        rows.schema.get_field_index("embedding"), "embedding", int8_vectors
    )


def split_and_downcast(rows: ArrowRows) -> list[ArrowRows]:
    """Apply `downcast_embeddings`, splitting off a minority of vectors that would prevent it."""
    rows = downcast_embeddings(rows)
    vectors = rows["embedding"]
    fits_int8 = np.zeros(len(rows), bool)
    if _is_packed(vectors) or vectors.type == pa.list_(pa.int8()):
        return [rows]
    value_lists = (
        pc.struct_field(vectors, "values")
        if pa.types.is_struct(vectors.type)
        else vectors
    )
    for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
        batch = value_lists[start : start + _VECTOR_BATCH_SIZE]
        values = pc.list_flatten(batch).to_numpy()
        end_offsets = vector_widths(batch).cumsum()
        lossy_cumsum = np.append(
            0, np.cumsum(values != values.clip(-127, 127).astype(np.int8))
        )
        fits_int8[start : start + len(batch)] = (
            np.diff(lossy_cumsum[end_offsets], prepend=0) == 0
        )
    if not len(rows) / 2 < np.count_nonzero(fits_int8) < len(rows):
        return [rows]
    return [downcast_embeddings(rows.filter(fits_int8)), rows.filter(~fits_int8)]


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def to_ragged_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat `values` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_sparse(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows losslessly to sparse vectors."""
    (row_indices, positions), nonzero_counts = matrix.nonzero(), np.count_nonzero(
        matrix, axis=1
    )
    fields = {
        "width": np.full(len(matrix), matrix.shape[1], np.int32),
        "positions": to_ragged_lists(positions.astype(np.int32), nonzero_counts),
        "values": to_ragged_lists(matrix[row_indices, positions], nonzero_counts),
    }
    return pa.record_batch(fields).to_struct_array()


def to_packed(matrix: np.ndarray) -> list[bytes]:
    """Normalize, rotate and quantize matrix rows to packed vectors for cosine similarity search."""
    unit_vectors = unit_rows(matrix)
    for signs in _deterministic_signs(matrix.shape[1]):
        unit_vectors = _hartley_transform(unit_vectors * signs)
    minimum = unit_vectors.min(axis=1, keepdims=True)
    scale = (unit_vectors.max(axis=1, keepdims=True) - minimum) / 255
    codes = np.rint((unit_vectors - minimum) / np.where(scale > 0, scale, 1)).astype(
        np.uint8
    )
    header = np.hstack([minimum, scale]).astype("<f4").view(np.uint8)
    return [row.tobytes() for row in np.hstack([header, codes])]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row, in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    positions = np.arange(len(sorted_values))
    return positions - np.maximum.accumulate(
        positions * (np.diff(sorted_values, prepend=0) != 0)
    )


def _deterministic_signs(width: int) -> np.ndarray:
    """Return pseudorandom rows of +1 and -1 that are identical on every machine."""
    random_bytes = np.frombuffer(
        hashlib.shake_128().digest(_ROTATION_STEPS * width), np.uint8
    )
    return np.where(random_bytes % 2, -1.0, 1.0).reshape(_ROTATION_STEPS, width)


def _hartley_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the Hartley transform to each row. It preserves norms and is its own inverse."""
    spectrum = np.fft.fft(matrix, norm="ortho")
    return spectrum.real - spectrum.imag


def _is_packed(vectors: pa.Array | pa.ChunkedArray) -> bool:
    return pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type)
