"""Tests for word tokenization, chunking and chunk numbering."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codelore.operators import chunking
from codelore.plans.ingest import build_numbered_chunks
from tests.building import make_chunk, make_df, collect_sorted_tuples

SEPARATORS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
DOCUMENT_SCHEMA = "file_name string, file_path string, file_text string, error string"


def cut(text: str | None, size: int) -> list[str]:
    words = (text or "").split()
    return [
        " ".join(words[start : start + size]) for start in range(0, len(words), size)
    ]


def numbers(count: int) -> str:
    return " ".join(map(str, range(count)))


def test_tokenizer_separators_match_python_whitespace(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    texts = make_df(
        spark, "between string, file_text string", [(c, f"a{c}b") for c in characters]
    )
    two_word_texts = chunking.tokenize_words(texts).where("word_count = 2")
    assert [
        separator for separator, in collect_sorted_tuples(two_word_texts, "between")
    ] == SEPARATORS
    assert len(SEPARATORS) == 29


@settings(max_examples=8, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text([*SEPARATORS[::4], *"ab{\u200b\U0001f600"]), min_size=20
    ),
    size=st.integers(1, 4),
)
def test_chunking_preserves_word_order(spark, texts, size):
    chunked = chunking.chunk_words(
        make_df(spark, "n int, text string", enumerate(texts)), "text", size
    )
    assert collect_sorted_tuples(chunked, "n", "chunks") == [
        (n, cut(text, size)) for n, text in enumerate(texts)
    ]


def test_exact_multiple_of_chunk_size_adds_no_empty_chunk(spark):
    texts = make_df(
        spark, "file_text string", [(numbers(n),) for n in (0, 1, 99, 100, 101, 200)]
    )
    counts = collect_sorted_tuples(
        chunking.chunk_words(texts), "word_count", "chunk_count"
    )
    assert counts == [(0, 0), (1, 1), (99, 1), (100, 1), (101, 2), (200, 2)]


@pytest.mark.parametrize("size", [0, -1])
def test_rejects_non_positive_chunk_size(spark, size):
    with pytest.raises(ValueError, match="at least 1 word"):
        chunking.chunk_words(make_df(spark, "file_text string", []), max_words=size)


def test_numbering_counts_blank_documents_and_skips_unreadable_ones(spark, any_size):
    documents = [
        ("d", "/d", "last", None),
        ("b", "/b", " ", None),
        ("c", "/c", None, "bad_utf8"),
        ("a", "/a", numbers(150), None),
    ]
    chunks = build_numbered_chunks(make_df(spark, DOCUMENT_SCHEMA, documents))
    assert collect_sorted_tuples(chunks, "row_no", "file_no", "chunk_no") == [
        (0, 0, 1),
        (1, 0, 2),
        (2, 2, 1),
    ]


def test_stepwise_numbering_matches_ingest(spark, as_if_large):
    rows = [(f"n{n}", f"/{n % 7}", numbers(n * 13 % 9), None) for n in range(40)]
    documents = make_df(spark, DOCUMENT_SCHEMA, rows)
    stepwise = chunking.chunk_documents(
        chunking.number_documents(documents), max_words=2
    )
    expected = build_numbered_chunks(documents, max_words=2)
    assert collect_sorted_tuples(
        chunking.number_chunks(stepwise), *expected.columns
    ) == collect_sorted_tuples(expected)


def test_rechunking_matches_chunking_full_text(spark, any_size):
    chunk_texts = ["a b c", "", "d", numbers(11), " e\nf "]
    stored_chunks = [
        make_chunk(n, text, chunk_no=3 * n) for n, text in enumerate(chunk_texts)
    ]
    rechunked = chunking.rechunk_documents(
        make_df(spark, "code_chunks", stored_chunks), [1, 4, 50]
    )
    assert collect_sorted_tuples(rechunked, "max_words", "chunk_no", "chunk_text") == [
        (size, chunk_no, text)
        for size in (1, 4, 50)
        for chunk_no, text in enumerate(cut(" ".join(chunk_texts), size), 1)
    ]


def test_get_document_chunks_returns_requested_or_first_document(spark):
    chunks = make_df(spark, "row_no long, file_no long", [(0, 4), (1, 4), (2, 9)])
    assert collect_sorted_tuples(chunking.get_document_chunks(chunks), "row_no") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(chunking.get_document_chunks(chunks, 9), "row_no") == [
        (2,)
    ]
    assert chunking.get_document_chunks(chunks.limit(0)).isEmpty()
