"""Update token counts incrementally after edits, without re-encoding whole documents.

Byte-level BPE merges only within a pre-token, and a pre-token always ends where whitespace follows
a non-whitespace character. Documents are split at these boundaries into segments of whole
pre-tokens. The segments are the leaves of a segment tree of character and token counts, stored in
two array columns alongside the text. Edits are located using the character sums. Only overlapping
or adjacent segments are re-encoded, and the sums of their ancestors are updated.
"""

import math
import re
from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_list, lit, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from codelore.llm.batches import text_slices
from codelore.llm.sharing import share
from codelore.llm.vocabularies import TokenCounter
from codelore.operators.materialize import measure
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join

SEGMENT_CHARS = 128
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "added_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)

# The (character count, token count) of one segment.
Leaf = tuple[int, int]
_Counted = namedtuple("_Counted", _TREE_SCHEMA.names[1:])


@dataclass
class SegmentTree:
    """Character and token sums in heap order: the children of node n are 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        padding = [(0, 0)] * width
        tree = cls(*map(list, zip(*padding, *leaves, *padding[len(leaves) :])))
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    @property
    def first_leaf(self) -> int:
        return len(self.chars) // 2

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing, or nearest to, `position`."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, offset = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def set(self, node: int, leaf: Leaf) -> None:
        """Replace a leaf and recompute the sums of its ancestors."""
        self.chars[node], self.tokens[node] = leaf
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves with its text span and its (start, end, replacement) edits."""

    first: int
    begin: int
    last: int = 0
    end: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def build_count_trees(
    docs: DataFrame, ranks_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Return each row's doc_id, text, `n_tokens` and segment tree (`char_sums`, `token_sums`).

    `added_tokens` is the net change in token count and `encoded_chars` the number of characters
    encoded by this call. `ranks_file` is a vocabulary in tiktoken format. A null text becomes empty
    and has no tokens. Null ids and duplicate rows are preserved; empty input gives empty output.
    """
    counter = share(docs.sparkSession, TokenCounter(ranks_file))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].fill_null("").to_pylist()
            counted_docs = (
                _count_document(text, segment_chars, counter.value) for text in texts
            )
            yield _to_tree_batch(batch["doc_id"], counted_docs)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(build_trees, from_arrow_schema(_TREE_SCHEMA))


def attach_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join `edits` (doc_id, edit_no, start, length, replacement) as an array per document.

    Edits are deduplicated on (doc_id, edit_no), keeping the last row when ordered by start, length
    and replacement. Any existing `edits` column is replaced.
    """
    edits = edits.select("doc_id", "edit_no", "start", "length", "replacement")
    edits = keep_latest_per_key(
        edits, ["doc_id", "edit_no"], ["start", "length", "replacement"]
    )
    edits_array = collect_list(struct("start", "length", "replacement")).cast(
        EDITS_TYPE
    )
    edits_by_doc = measure(edits.groupBy("doc_id").agg(edits_array.alias("edits")))
    return skew_lookup_join(trees.drop("edits"), edits_by_doc, ["doc_id"], "left")


def apply_edits(
    trees: DataFrame, ranks_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Apply each row's `edits` to its text and tree. Output columns match `build_count_trees`.

    An edit replaces `length` characters at `start`, a zero-based offset into the original text.
    Edits are applied in order of start and clipped to the text not consumed by earlier edits. A
    null length or replacement is treated as empty, and edits with a null start are ignored. Rows
    without edits bypass Python, so `trees` is scanned twice and should be materialized first.
    """
    counter = share(trees.sparkSession, TokenCounter(ranks_file))

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = batch.to_pylist()
            edited_docs = (
                _edit_document(row, segment_chars, counter.value) for row in rows
            )
            yield _to_tree_batch(batch["doc_id"], edited_docs)

    edits = col("edits").cast(EDITS_TYPE)
    schema = from_arrow_schema(_TREE_SCHEMA)
    has_edits = zeroifnull(array_size(edits)) > 0
    trees_to_edit = trees.where(has_edits).select(
        "doc_id", "text", "char_sums", "token_sums", edits
    )
    zero_metrics = dict.fromkeys(["added_tokens", "encoded_chars"], lit(0))
    unchanged_trees = (
        trees.where(~has_edits).withColumns(zero_metrics).select(*schema.names)
    )
    return trees_to_edit.mapInArrow(edit_partition, schema).union(unchanged_trees)


def _build_leaves(text: str, min_chars: int, counter: TokenCounter) -> list[Leaf]:
    """Split at pre-token boundaries at least `min_chars` apart and count each segment's tokens."""
    segments = re.findall(rf"(?s).{{{min_chars - 1}}}.*?\S(?=[ \t\r\n])|.+", text)
    return [(len(segment), counter(segment)) for segment in segments]


def _group_edits_by_region(
    tree: SegmentTree, edits: list[dict | None]
) -> list[_EditRegion]:
    """Group edits by the leaves they overlap, including one character on either side.

    A segment boundary depends on the two characters around it. The margin leaves those characters
    unchanged at both ends of a region, so the ends remain pre-token boundaries after editing.
    """
    sorted_edits = sorted(
        (edit["start"], edit["length"] or 0, edit["replacement"] or "")
        for edit in edits
        if edit and edit["start"] is not None
    )
    regions, end, n_chars = [], 0, tree.chars[1]
    for requested_start, length, replacement in sorted_edits:
        start = min(max(requested_start, end), n_chars)
        end = min(max(requested_start + length, start), n_chars)
        first_node, first_offset = tree.find(start - 1)
        if not regions or first_node > regions[-1].last:
            regions.append(_EditRegion(first_node, first_offset))
        region = regions[-1]
        region.last, last_offset = tree.find(end)
        region.end = last_offset + tree.chars[region.last]
        region.edits.append((start, end, replacement))
    return regions


def _patch_span(
    text: str, begin: int, end: int, edits: Iterable[tuple[int, int, str]]
) -> str:
    """Return `text[begin:end]` with `edits` applied."""
    parts = []
    for start, stop, replacement in edits:
        parts += text[begin:start], replacement
        begin = stop
    return "".join([*parts, text[begin:end]])


def _count_document(text: str, segment_chars: int, counter: TokenCounter) -> _Counted:
    tree = SegmentTree.over(_build_leaves(text, segment_chars, counter))
    return _Counted(
        text, tree.tokens[1], tree.tokens[1], len(text), tree.chars, tree.tokens
    )


def _edit_document(row: dict, segment_chars: int, counter: TokenCounter) -> _Counted:
    text = row["text"]
    tree = SegmentTree(row["char_sums"], row["token_sums"])
    tokens_before = tree.tokens[1]
    patches = []
    overflow_leaves = {}
    for region in _group_edits_by_region(tree, row["edits"] or []):
        new_text = _patch_span(text, region.begin, region.end, region.edits)
        patches.append((region.begin, region.end, new_text))
        nodes = range(region.first, region.last + 1)
        # Let segments grow to twice the target size before allocating more leaves.
        chars_per_leaf = max(math.ceil(len(new_text) / len(nodes)), segment_chars)
        min_chars = (
            chars_per_leaf if chars_per_leaf <= 2 * segment_chars else segment_chars
        )
        leaves = iter(_build_leaves(new_text, min_chars, counter))
        for node in nodes:
            tree.set(node, next(leaves, (0, 0)))
        overflow_leaves[region.last] = list(leaves)
    if any(overflow_leaves.values()):
        leaves = []
        for node in range(tree.first_leaf, len(tree.chars)):
            leaves += [
                (tree.chars[node], tree.tokens[node]),
                *overflow_leaves.get(node, ()),
            ]
        tree = SegmentTree.over([leaf for leaf in leaves if leaf[0]])
    text = _patch_span(text, 0, len(text), patches)
    n_tokens = tree.tokens[1]
    encoded_chars = sum(len(new_text) for *_, new_text in patches)
    return _Counted(
        text, n_tokens, n_tokens - tokens_before, encoded_chars, tree.chars, tree.tokens
    )


def _to_tree_batch(ids: pa.Array, documents: Iterable[_Counted]) -> pa.RecordBatch:
    return pa.record_batch([ids, *map(list, zip(*documents))], _TREE_SCHEMA)
