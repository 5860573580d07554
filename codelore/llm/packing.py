"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is placed
to minimize the sum of all N(g) squared (Csirik et al., JACM 2006). This keeps gaps of every size
available, so most later pieces fit one exactly. Pieces are hash-partitioned into shards, and each
shard is packed independently, longest piece first. A new sequence is opened only if no open one
has room, since a shard, unlike an unbounded stream, could not fill speculatively created gaps.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from codelore.llm.batches import (
    group_batches_by_key,
    offsets,
    concat_ranges,
    row_slices,
    text_slices,
)
from codelore.llm.sharing import share
from codelore.llm.vocabularies import TextEncoder

SEQUENCE_TOKENS = 2048
# Large enough that the few partially filled sequences per shard are negligible.
SHARD_DOCUMENTS = 50_000

_ID_TYPE = np.dtype("<u4")
_SEQUENCE_BITS = 36
_PIECES_PER_BATCH = 1024


class SumOfSquaresPacker:
    """Bin packer that tracks one shard's open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        self._n_sequences = 0
        # Change in the sum of squares when a sequence joins or leaves the bucket for each gap size.
        # Full sequences cost nothing, empty buckets cannot be used, and a new sequence ranks last.
        self._joining = np.r_[0, np.ones(capacity)]
        self._leaving = np.r_[np.full(capacity, np.inf), np.finfo(float).max]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties go to the smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a piece has {length} tokens, not 1 to {self._capacity}")
        cost_deltas = (
            self._leaving[length:] + self._joining[: self._capacity - length + 1]
        )
        remaining = int(cost_deltas.argmin())
        gap = remaining + length
        if gap == self._capacity:
            sequence, self._n_sequences = self._n_sequences, self._n_sequences + 1
        else:
            sequence = self._open[gap].pop()
            self._recount(gap)
        if remaining:
            self._open[remaining].append(sequence)
            self._recount(remaining)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._joining[gap] = 2 * count + 1
        self._leaving[gap] = 1 - 2 * count if count else np.inf


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack `docs`. Return `split_documents` rows with sequence and offset."""
    pieces = split_documents(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(pieces, estimate_shard_count(docs), capacity)


def estimate_shard_count(docs: DataFrame) -> int:
    """Return the number of shards to use, based on the document count."""
    return max(math.ceil(docs.count() / SHARD_DOCUMENTS), 1)


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` and split into (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` are split, into full pieces and a remainder. `ids` holds
    unsigned 32-bit little-endian integers. Null text is treated as empty and still gets `end_id`.
    Duplicate rows produce duplicate pieces, and null document IDs stay null.
    """
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_file))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            encoded = encoder.value.encode(batch["text"])
            ids = np.insert(encoded.values, offsets(encoded.counts)[1:], end_id)
            n_pieces = encoded.counts // capacity + 1
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            length = np.minimum(encoded.counts[row] + 1 - piece * capacity, capacity)
            byte_offsets = (offsets(length) * _ID_TYPE.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.asarray(ids, _ID_TYPE)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(piece), buffers),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, n_shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length` columns.

    Existing `sequence_id` and `offset` columns are replaced and all others pass through. Empty
    input gives empty output. Tasks stream rows and hold only the indices of their open sequences.
    Rows are sharded by ID and source partition ID, which is stable across task retries, so even
    duplicate rows are distributed across shards.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard = pmod(xxhash64("doc_id", "piece", spark_partition_id()), lit(n_shards))
    sharded = pieces.select(shard.cast("int").alias("shard"), struct("*").alias("row"))
    sharded = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", desc("row.length"), "row.doc_id", "row.piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_batches_by_key(batches, "shard"):
            packer = SumOfSquaresPacker(capacity)
            for batch in row_slices(shard_batches, _PIECES_PER_BATCH):
                lengths = batch["row"].field("length").fill_null(0).to_pylist()
                sequence, offset = np.array(
                    [packer.place(length) for length in lengths]
                ).T
                sequence_id = shard_id << _SEQUENCE_BITS | sequence
                yield pa.record_batch(
                    {"row": batch["row"], "sequence_id": sequence_id, "offset": offset}
                )

    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces and return (sequence_id, ids, doc_ids, lengths)."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
