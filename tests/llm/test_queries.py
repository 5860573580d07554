"""Tests for the predefined corpus queries on the standard test tables."""

import math
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from tokenizers import Tokenizer

from codelore.llm import queries, queries_sql
from codelore.llm.vocabularies import resolve_vocabulary_path
from codelore.sources.tables import table_path
from tests.building import collect_sorted_tuples
from tests.comparing import assert_same_rows, data_dir
from tests.llm.corpus import words_of

QUERY_CASES = [
    (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    (queries.duplicate_documents, queries_sql.DUPLICATE_DOCUMENTS_SQL),
    (queries.duplicate_embeddings, queries_sql.DUPLICATE_EMBEDDINGS_SQL),
    (queries.spelling_variants, queries_sql.SPELLING_VARIANTS_SQL),
    (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES_SQL),
]


@pytest.fixture
def folder():
    return data_dir("sf0.01")


@pytest.fixture
def docs(spark, folder):
    return collect_sorted_tuples(
        queries.read_corpus_table(spark, folder, "documents"),
        "doc_id",
        "text",
        "source",
    )


@pytest.mark.parametrize(
    "query, sql", QUERY_CASES, ids=[query.__name__ for query, _ in QUERY_CASES]
)
def test_exact_queries_match_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(folder, name)).create_view(name)
        assert_same_rows(query(spark, folder), pa.table(connection.sql(sql).arrow()))


def test_nearest_embeddings_meet_recall_target(spark, folder):
    rows = queries.read_corpus_table(spark, folder, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in sorted(
            vectors, key=lambda n: np.linalg.norm(vectors[n] - vectors[query_id])
        )[1:11]
    }
    hits = queries.nearest_embeddings(spark, folder).collect()
    actual = {(hit.query_id, hit.vec_id) for hit in hits}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_held_out_toxicity_error_rates(spark):
    # The smaller tables hold out only about a dozen toxic texts, too few to measure a rate.
    corpus_dir = data_dir("sf0.1")
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_held_out_language_accuracy(spark, folder):
    docs_df = queries.read_corpus_table(spark, folder, "documents")
    predictions_df = (
        queries.document_languages(spark, folder)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            avg((predictions_df.lang == predictions_df.lang_pred).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_unigram_scores_are_exact_and_context_improves_held_out_scores(
    spark, folder, docs
):
    tokens = {doc_id: [*words_of(text), None] for doc_id, text, _ in docs}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    scores_df = queries.language_model_scores(spark, folder)
    for row, (doc_id, words) in zip(
        collect_sorted_tuples(scores_df), tokens.items(), strict=True
    ):
        base_score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words
        )
        in_vocab_count = sum(word in counts for word in words)
        assert row[:6] == (
            doc_id,
            held_out[doc_id],
            len(words),
            in_vocab_count,
            total,
            pytest.approx(base_score),
        )
    base_score, model_score = (
        scores_df.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < model_score < 0


def test_packed_sequences_contain_every_piece_with_high_utilization(
    spark, folder, docs
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text, _ in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece)) for n, piece in pieces
        ]
    packed = queries.packed_pieces(spark, folder).orderBy("offset").collect()
    fill_levels = Counter()
    assert sorted(row[:5] for row in packed) == expected
    for row in packed:
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
    assert max(
        fill_levels.values()
    ) == 2048 and fill_levels.total() > 0.99 * 2048 * len(fill_levels)


def test_weighted_targets_are_capped_at_three_times_source_size(spark, folder, docs):
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(words_of(text))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    targets = {}
    for name in sorted(sizes, key=lambda name: sizes[name] / weights[name]):
        remaining_words = sum(sizes.values()) - sum(targets.values())
        targets[name] = min(
            remaining_words / sum(weights.values()) * weights.pop(name), 3 * sizes[name]
        )
    for row, (doc_id, text, name) in zip(
        collect_sorted_tuples(queries.source_mix(spark, folder)), docs, strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(words_of(text)),
            sizes[name],
            pytest.approx(targets[name]),
        )
        assert 0 <= row[4] <= 3 * row[1]


def test_sampled_source_size_is_within_half_a_document_of_target(spark, folder):
    by_source = queries.source_mix(spark, folder).groupBy("source_size", "target")
    source_stats = by_source.agg(F.sum("taken"), F.max("size")).collect()
    assert all(
        abs(sampled - target) <= max_doc_size / 2
        for _, target, sampled, max_doc_size in source_stats
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row[0] for row in source_stats)
    )


def test_whitened_embeddings_have_identity_covariance(spark, folder):
    rows = queries.whitened_embeddings(spark, folder).collect()
    whitened = np.array([row.whitened for row in rows])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(32)).max() < 1e-10
