"""Tests for spelling variant grouping against an all-pairs reference, using synthetic words and typos."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from codelore.llm import spelling
from codelore.llm.edit_filters import (
    Filters,
    Layout,
    generate_candidate_edits,
    shard_for_length,
    hash_words,
)
from codelore.llm.spelling import count_words, group_variants, extract_letter_runs
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_tuples,
    documents,
    table,
)

WORD_COUNT_SCHEMA = "word string, n long"


def are_spelling_neighbours(left: str, right: str) -> bool:
    longer, shorter = sorted([left, right], key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_length = next(
        (n for n, pair in enumerate(zip(left, right)) if len(set(pair)) > 1),
        len(shorter),
    )
    return longer[:prefix_length] + longer[prefix_length + 1 :] == shorter


def brute_force_corrections(counts: dict[str, int], dominance: int = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_spelling_neighbours(word, other)]
        for word in counts
    }
    best = {
        word: min(matches, key=lambda w: (-counts[w], w))
        for word, matches in neighbours.items()
        if matches
    }
    corrections = {
        word: target
        for word, target in best.items()
        if counts[target] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def make_dense_vocabulary() -> dict[str, int]:
    """Generate word counts over a small alphabet, with frequent ties.

    Includes short words and groups of variants around the last filter's length boundary.
    """
    rng, letters = random.Random(0), "abé～😀"
    words = {"".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(900)}
    for length in (63, 64, 65, 66, 20_000):
        stem = "".join(rng.choices(letters, k=length))
        words |= {
            stem,
            stem[1:],
            stem[:-1],
            f"{stem[:40]}b{stem[41:]}",
            f"{stem[:9]}aa{stem[9:]}",
        }
    return {word: rng.choice([1, 1, 9, 10, 100, 1000]) for word in sorted(words)}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 400])
def test_single_and_multi_pass_grouping_match_brute_force(spark, filter_bytes):
    counts = make_dense_vocabulary()
    groups_df = group_variants(
        table(spark, WORD_COUNT_SCHEMA, counts.items()), filter_bytes=filter_bytes
    )
    assert_same_tuples(groups_df, brute_force_corrections(counts))


def test_hash_collisions_and_saturated_filters_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "codelore.llm.edit_filters._finished", lambda sums: sums.view(np.int64) % 7
    )
    counts = {word: n for word, n in make_dense_vocabulary().items() if len(word) < 4}
    assert_same_tuples(
        group_variants(make_df(spark, WORD_COUNT_SCHEMA, counts.items())),
        brute_force_corrections(counts),
    )


def test_long_correction_chain_resolves_to_root(spark, any_size):
    counts = {"a" * length: 2**length for length in range(1, 12)}
    groups_df = group_variants(
        make_df(spark, WORD_COUNT_SCHEMA, counts.items()), dominance=2
    )
    assert_same_tuples(groups_df, brute_force_corrections(counts, dominance=2))


def test_edit_filters_have_low_false_positive_rate(spark):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = pa.array(sorted({"".join(rng.choices(letters, k=9)) for _ in range(5000)}))
    hashed_df = make_df(
        spark, "word string, hash long", zip(words.to_pylist(), hash_words(words))
    )
    layout = Layout.for_words({9: len(words)})
    (filter_range,) = layout.stretches(1000)
    filters = Filters.of(
        hashed_df.withColumn("shard", shard_for_length(F.length("word"))),
        layout,
        filter_range,
    )
    num_candidates = sum(
        map(
            len,
            generate_candidate_edits(words, np.array([*map(ord, letters)]), filters),
        )
    )
    assert len(filters.passing(hash_words(words), 9)) == len(words)
    assert num_candidates < 0.002 * len(
        words
    ) * 9 * 12.5 and filters.lanes.nbytes < 2.1 * len(words)


def test_handles_invalid_duplicate_and_large_counts(spark):
    rows = [
        ("colour", 6),
        ("colour", 4),
        ("color", 1),
        (None, 5),
        ("", 5),
        ("colours", None),
    ]
    rows += [("colors", 0), ("huge", 2**62), ("hugs", 2**62 + 1)]
    expected = brute_force_corrections(
        {"colour": 10, "color": 1, "huge": 2**62, "hugs": 2**62 + 1}
    )
    assert_same_tuples(group_variants(table(spark, WORD_COUNT_SCHEMA, rows)), expected)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIRS, Éclairs; éclairs short1ish",
        "a×b÷cdeĀ " * 50_000,
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(texts), (None, "twofold"), (None, "twofold")],
    )
    expected = Counter({"Éclairs": 2, "a×b÷cde": 50_000, "twofold": 2})
    assert (
        dict(collect_sorted_tuples(count_words(extract_letter_runs(docs_df))))
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert not group_variants(
        count_words(extract_letter_runs(documents(spark, [])))
    ).collect()


def test_rejects_dominance_of_one(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_df(spark, WORD_COUNT_SCHEMA, []), dominance=1)
