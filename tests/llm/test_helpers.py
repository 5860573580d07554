"""Tests for word hashing, bitmap filters and connected components."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from codelore.llm.batches import group_batches_by_key, text_slices
from codelore.llm.bitmaps import Sieve
from codelore.llm.hashing import shingle_sets, word_hashes
from codelore.llm.links import connected_components
from codelore.llm.sharing import share
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\x00",
    "\x1c",
    " ",
    "\n",
    "\x0b",
    "abcdefgh",
    "x" * 31,
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(texts)
def test_word_hashes_match_iff_words_match(input_texts):
    hashed = word_hashes(pa.array(["skipped", *input_texts], pa.string())[1:])
    words = [word for text in input_texts for word in words_of(text)]
    assert hashed.counts.tolist() == [len(words_of(text)) for text in input_texts]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


@fast_settings
@given(texts, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(input_texts, width):
    hashed_sets = (
        shingle_sets(pa.array(input_texts, pa.string()), width).to_arrow().to_pylist()
    )
    raw_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, input_texts)
    ]
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_sets)
    overlaps = [
        len(set(left) & set(right)) for left in hashed_sets for right in hashed_sets
    ]
    assert overlaps == [len(left & right) for left in raw_sets for right in raw_sets]


def test_text_slices_never_split_a_text():
    batch = pa.record_batch({"text": ["a" * 500, None, "b", "c" * 70, "d" * 70]})
    assert [len(part) for part in text_slices([batch, batch[:0]], 130)] == [1, 3, 1]


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    sizes = [
        (key, sum(map(len, slices)))
        for key, slices in group_batches_by_key(batches, "key")
    ]
    assert sizes == [(1, 2), (2, 3), (3, 1)]


def test_bitmap_filter_has_no_false_negatives_even_over_capacity(spark):
    hashes_df = spark.range(60_000).select(xxhash64("id").alias("hash"))
    hashes = hashes_df.toArrow()["hash"].to_numpy()
    sized_filter, undersized_filter = (
        Sieve.of(hashes_df, "hash", capacity) for capacity in (60_000, 1)
    )
    assert sized_filter.passes(hashes).all() and undersized_filter.passes(hashes).all()
    assert sized_filter.passes(~hashes).mean() < 0.1


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_connected_components_of_long_chain_and_star_graph(spark, edges_per_task):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -n) for n in range(2, 40)),
        (70, 70),
        (None, 3),
    ]
    actual = collect_sorted_tuples(
        connected_components(
            make_df(spark, "a long, b long", edges * 2), edges_per_task
        )
    )
    assert actual == [(n, -39) for n in range(-38, 0)] + [(n, 0) for n in range(1, 60)]


def test_broadcast_object_unpickles_without_library_installed(spark, tmp_path):
    broadcast = share(spark, Sieve(np.zeros(2, np.uint64), 63))
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).shift)"
    command = [sys.executable, "-E", "-c", script, broadcast._path]
    assert subprocess.check_output(command, cwd=tmp_path, text=True).strip() == "63"
