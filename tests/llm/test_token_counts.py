"""Tests for incremental token counts against full retokenization, using synthetic texts and edits."""

import random

import pytest
from tokenizers import Tokenizer

from codelore.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    attach_edits,
    build_count_trees,
)
from codelore.llm.vocabularies import resolve_vocabulary_path
from codelore.operators.materialize import stage
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, table

EDIT_SCHEMA = "doc_id long, edit_no long, start long, length long, replacement string"
TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "42",
    ".",
    "a b",
    *"é漢😀",
]


@pytest.fixture(scope="module")
def ranks():
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that uses a different library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("segment_chars", [1, 8])
def test_counts_match_reference_after_multiple_revisions(
    spark, ranks, count, segment_chars
):
    rng = random.Random(segment_chars)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = (
        EDGE_CASE_TEXTS + ["a <|endoftext|>"] + [random_text(80) for _ in range(300)]
    )
    trees_df = build_count_trees(documents(spark, texts), ranks, segment_chars)
    texts = [text or "" for text in texts]
    assert collect_sorted_tuples(trees_df, "doc_id", "n_tokens") == list(
        enumerate(map(count, texts))
    )
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            max_end = len(text)
            for start in sorted(
                {rng.randint(0, max_end) for _ in range(4)}, reverse=True
            ):
                length = min(rng.choice([0, 1, 3, 50]), max_end - start)
                edits.append(
                    (
                        doc_id,
                        len(edits),
                        start,
                        length,
                        random_text(rng.choice([0, 2, 30])),
                    )
                )
                text, max_end = (
                    text[:start] + edits[-1][-1] + text[start + length :],
                    start,
                )
            texts[doc_id] = text
        trees_df = attach_edits(stage(trees_df), make_df(spark, EDIT_SCHEMA, edits))
        trees_df = apply_edits(trees_df, ranks, segment_chars)

    rows = trees_df.orderBy("doc_id").collect()
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, count(text)) for text in texts
    ]
    for sums in (sums for row in rows for sums in (row.char_sums, row.token_sums)):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_small_edit_to_stored_long_text_reencodes_few_characters(
    spark, ranks, count, location
):
    text = prose(random.Random(0), 50_000)
    build_count_trees(documents(spark, [text, text]), ranks).write.parquet(location)
    edits_df = make_df(
        spark,
        EDIT_SCHEMA,
        [(0, 1, 99_999, 0, "old "), *[(0, 2, 99_999, 2, "new words")] * 50],
    )
    edited_df = apply_edits(attach_edits(spark.read.parquet(location), edits_df), ranks)
    changed, unchanged = collect_sorted_tuples(
        edited_df, "doc_id", "added_tokens", "encoded_chars"
    )
    assert changed[1] == count(f"{text[:99_999]}old new words{text[100_001:]}") - count(
        text
    )
    assert changed[2] < 300 and unchanged == (1, 0, 0)


def test_invalid_edits_are_clamped_or_ignored(spark, ranks):
    invalid_edits = [
        None,
        (None, 1, "x"),
        (-2, 3, "A"),
        (2, 3, None),
        (3, None, "B"),
        (99, -1, "C"),
    ]
    edits_df = make_df(spark, f"doc_id long, edits {EDITS_TYPE}", [(1, invalid_edits)])
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(1, "abcdefg"), (1, "abcdefg"), (None, None)]
    )
    edited_df = apply_edits(
        build_count_trees(docs_df, ranks).join(edits_df, "doc_id", "left"), ranks
    )
    assert collect_sorted_tuples(edited_df, "doc_id", "text") == [
        (None, ""),
        (1, "AbBfgC"),
        (1, "AbBfgC"),
    ]


def test_handles_words_and_whitespace_runs_over_a_million_characters(
    spark, ranks, count
):
    texts = ["ab" * 600_000, "a" + " " * 1_200_000 + "b", "a" + "\n" * 1_200_001]
    trees_df = build_count_trees(documents(spark, texts), ranks)
    assert collect_sorted_tuples(trees_df, "doc_id", "n_tokens") == list(
        enumerate(map(count, texts))
    )


def test_empty_input_returns_no_counts(spark, ranks):
    trees_df = build_count_trees(documents(spark, []), ranks)
    assert not apply_edits(
        attach_edits(trees_df, make_df(spark, EDIT_SCHEMA, [])), ranks
    ).collect()
