"""Tests for source mixing against a sort-based reference, using synthetic texts."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from codelore.llm.mixing import MixConfig, cyclic_weights, sample_mix, mix_sources
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table, words_of

WEIGHTS = {
    "hot": 1.0,
    "mid": 3.0,
    "tiny": 4.0,
    None: 1.0,
    "blank": 2.0,
    "zero": 0.0,
    "gone": 9.0,
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 900
        + ["mid"] * 300
        + [None] * 150
        + ["tiny", "zero", "unweighted"] * 5
    )
    sizes = [round(rng.lognormvariate(2.5, 1)) for _ in sources]
    rows = [
        (n, "w " * size, None, source)
        for n, (size, source) in enumerate(zip(sizes, sources))
    ]
    rows += [(2000 + n, text, None, "mid") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "no id", None, "hot"), (3000, " ", None, "blank")]
    weights_df = make_df(spark, "source string, weight double", WEIGHTS.items())
    return rows, table(spark, DOCUMENT_SCHEMA, rows), weights_df


@pytest.fixture(scope="module")
def drawn(corpus):
    return sample_mix(*corpus[1:]).collect()


def test_targets_redistribute_shortfall_from_capped_sources(corpus, drawn):
    assert Counter((row.doc_id, row.size) for row in drawn) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in corpus[0]
    )
    capped_target = 3 * sum(row.size for row in drawn if row.source == "tiny")
    unit_target = (sum(row.size for row in drawn) - capped_target) / 5
    expected = {
        "hot": unit_target,
        "mid": 3 * unit_target,
        None: unit_target,
        "tiny": capped_target,
    }
    expected |= dict.fromkeys(["blank", "zero", "unweighted"], 0)
    assert {row.source: row.target for row in drawn} == pytest.approx(expected)
    assert all(row.copies <= 3 * (row.size > 0) for row in drawn)
    assert {row.copies for row in drawn if row.source == "tiny"} == {3}


@pytest.mark.parametrize("source", ["hot", "mid", None])
def test_sample_uses_pareto_rank_cutoff_closest_to_target(corpus, drawn, source):
    hash_bits = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12)
    uniform = dict(corpus[1].select("doc_id", (hash_bits + 0.5) / 2**52).collect())

    def pareto_rank(row) -> float:
        return (
            uniform[row.doc_id]
            / (1 - uniform[row.doc_id])
            * (1 - row.inclusion)
            / row.inclusion
        )

    rows = sorted(
        (row for row in drawn if row.source == source and row.size), key=pareto_rank
    )
    full_copies, remainder = divmod(rows[0].target, rows[0].source_size)
    assert sum(row.inclusion * row.size for row in rows) == pytest.approx(remainder)
    assert len({row.inclusion for row in rows}) > 10
    errors = [
        abs(words - remainder)
        for words in accumulate((r.size for r in rows), initial=0)
    ]
    cutoff = errors.index(min(errors))
    assert [row.copies - full_copies for row in rows] == [1] * cutoff + [0] * (
        len(rows) - cutoff
    )


def test_mix_is_independent_of_partitioning(corpus, drawn, as_if_large):
    _, docs_df, weights_df = corpus
    mixed_df = mix_sources(docs_df.repartition(5), weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(row.doc_id for row in drawn for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark, "source string", zip([None, "😀", "\uffff", "b", "B", "b"])
    )
    expected = {"B": 5, "b": 2, "\uffff": 1, "😀": 5, None: 2}
    assert dict(collect_sorted_tuples(cyclic_weights(docs_df, (5, 2, 1)))) == expected


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="max_copies"):
        MixConfig(max_copies=0)


@pytest.mark.parametrize(
    "rows", [[], [(1, "w " * 2_000_000, None, "hot")]], ids=["empty", "long"]
)
def test_sampling_preserves_empty_input_or_single_long_document(spark, corpus, rows):
    sampled_df = sample_mix(table(spark, DOCUMENT_SCHEMA, rows), corpus[2])
    assert collect_sorted_tuples(sampled_df, "size", "copies") == [
        (2_000_000, 1)
    ] * len(rows)
