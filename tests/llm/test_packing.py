"""Tests for sequence packing on synthetic texts: placement against brute force, and token round trips."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from codelore.llm import packing, vocabularies
from codelore.llm.vocabularies import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, table

TEXT_FRAGMENTS = [
    "It",
    "'s",
    "'",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "4",
    ".",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "É", "ß", ",", ", ", "Words", "😀"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = resolve_vocabulary_path(request.param)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_WORDS", 50)
        yield TextEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels: Counter) -> int:
        return sum(
            n**2 for size, n in Counter(fill_levels.values()).items() if size < 12
        )

    packer = packing.SumOfSquaresPacker(12)
    fill_levels = Counter()
    for length in lengths:
        candidates = [n for n in fill_levels if fill_levels[n] + length <= 12] or [
            len(fill_levels)
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({n: length})) for n in candidates
        )
        sequence_id, offset = packer.place(length)
        assert sequence_id in candidates and offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels) == min_cost


@pytest.mark.parametrize("shards", [1, 3])
def test_sequences_contain_every_token_once_with_high_utilization(spark, shards):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["a " * 63, "a " * 64, prose(rng, 2000)]
    rows = [*enumerate(texts + [prose(rng, rng.randint(0, 30)) for _ in range(400)])]
    rows += [rows[20]] * 3 + [(None, "no id")]
    pieces_df = packing.split_documents(
        table(spark, DOCUMENT_SCHEMA, rows), path, capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, shards, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.update(
            (doc_id, n // 64, n, *ids[n : n + 64]) for n in range(0, len(ids), 64)
        )
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) > 0.96 * 64 * len(sizes)


def test_empty_input_returns_no_pieces(spark):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    assert not packing.pack_documents(documents(spark, []), path).collect()


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="13 tokens"):
        packing.SumOfSquaresPacker(12).place(13)
