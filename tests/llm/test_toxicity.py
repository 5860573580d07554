"""Tests for toxicity scoring on synthetic texts with injected insults and made-up toxic words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from codelore.llm import toxicity
from codelore.llm.toxicity import THRESHOLD, fit_toxicity
from codelore.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    extract_terms,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, table

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["idiot", "stupid", "grobzak", "grobzel", "grobzit", "fnurx"]


def make_text_with_words(rng: random.Random, extra_words: list[str]) -> str:
    words = prose(rng, rng.randint(10, 150)).split() + extra_words
    rng.shuffle(words)
    return " ".join(words)


def get_nonzero_features(text: str | None) -> dict[str, float]:
    lexicon = Lexicon(
        pa.array(["idiot", "grob*"]), np.array([True, False]), np.c_[[0.9, 0.3]]
    )
    features = extract_dense_features(
        pa.array(["you", text, "idiot"]), lexicon, np.zeros(3, int)
    )
    return {name: value for name, value in zip(FEATURES, features[1]) if value}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows = [
        (n, make_text_with_words(rng, rng.choices(TOXIC_WORDS, k=3 * toxic)))
        for n, toxic in labels
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), rows[0], (None, "idiot")]
    labels += [(400, 0), (401, 0), (402, None), (403, 7), (0, 0), (None, 1), (999, 1)]
    return fit_toxicity(
        table(spark, DOCUMENT_SCHEMA, rows),
        table(spark, LABEL_SCHEMA, labels),
        n_trees=6,
    )


def test_features_match_hand_computed_values():
    assert get_nonzero_features("YOU are an 1d1ot!! and grobly idiot. Ok") == {
        "listed_density": 2 / 8,
        "weak_density": 3 / 8,
        "strong_density": 2 / 8,
        "strong_words": 2,
        "top_strength": 0.9,
        "second_strength": 0.9,
        "third_strength": 0.3,
        "second_person_rate": 1 / 8,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 1 / 8,
        "exclamation_rate": 1 / 8,
        "punctuation_rate": 1 / 8,
        "obfuscation_rate": 1 / 8,
        "obfuscated_hits": 1,
    }
    assert (
        get_nonzero_features(None)
        == get_nonzero_features("")
        == get_nonzero_features(" \n")
        == {}
    )


@pytest.mark.parametrize("disguise", ["1d10t", "i.d.i.o.t", "idiooooot", "ID!OT"])
def test_detects_obfuscated_words(disguise):
    assert get_nonzero_features(disguise)["obfuscated_hits"] == 1


def test_extracts_words_and_stems_per_distinct_token():
    text_indices, terms = extract_terms(pa.array(["Hello, help/ok Hello,", None, "ok"]))
    expected = [(0, term) for term in ("hel*", "hel*", "hell*", "hello", "help", "ok")]
    expected += [(2, "ok")]
    assert sorted(zip(text_indices, terms.to_pylist())) == expected


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    clean = [make_text_with_words(rng, []) for _ in range(60)] + EDGE_CASE_TEXTS
    toxic = [make_text_with_words(rng, rng.sample(TOXIC_WORDS, 3)) for _ in range(30)]
    toxic += [
        make_text_with_words(rng, ["grobzun", "grobzom"]),
        make_text_with_words(rng, ["m0r0n", "s.c.u.m"]),
    ]
    toxic += [f"{prose(rng, 100_000)} fnurx idiot grobzak"]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(documents(spark, clean + toxic))
        )
    ]
    assert all(0 <= score < THRESHOLD for score in scores[: len(clean)])
    assert all(THRESHOLD <= score <= 1 for score in scores[len(clean) :])


def test_single_long_toxic_text_does_not_bias_model_against_its_language(spark):
    rng = random.Random(2)
    foreign_vocab = "bre schu lam pfo zig wur"
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    texts = [
        make_text_with_words(rng, rng.choices(TOXIC_WORDS, k=3 * toxic))
        for _, toxic in labels
    ]
    texts += [f"{prose(rng, 20_000, foreign_vocab)} idiot"]
    texts += [prose(rng, 30, foreign_vocab) for _ in range(25)]
    labels += [(150, 1), *((n, 0) for n in range(151, 156))]
    docs = documents(spark, texts)
    scores = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels), n_trees=6).score(
        docs
    )
    assert collect_sorted_tuples(
        scores.where(f"doc_id >= 150 and score >= {THRESHOLD}"), "doc_id"
    ) == [(150,)]


def test_keep_clean_preserves_clean_rows_and_schema(spark, model):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "ta ko"), (1, "ta ko"), (None, None), (2, "stupid fnurx")],
    )
    clean_docs = model.keep_clean(docs)
    assert clean_docs.dtypes == docs.dtypes
    assert (
        collect_sorted_tuples(clean_docs, "doc_id", "score")
        == [(None, "score")] + [(1, "score")] * 2
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 1)], 1.0)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["ta ko"])
    assert collect_sorted_tuples(
        fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs)
    ) == [(0, score)]


def test_fits_with_only_two_examples(spark):
    docs = documents(spark, ["ta ko", "idiot"])
    labels = make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)])
    model = fit_toxicity(docs, labels, n_trees=2)
    (_, clean_score), (_, toxic_score) = collect_sorted_tuples(model.score(docs))
    assert clean_score < THRESHOLD <= toxic_score


def test_skips_calibration_when_holdout_rows_are_needed_for_training(
    spark, monkeypatch
):
    docs = documents(spark, ["ta ko", "idiot"])
    labels = make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)])
    fold = toxicity._stage_training_examples(docs, labels, 9).df.first().fold
    monkeypatch.setattr(toxicity, "_CALIBRATION_FOLD", fold)
    calibration = fit_toxicity(docs, labels, n_trees=2).calibration
    assert list(calibration.boundaries) == list(calibration.predictions) == [0, 1]


def test_training_examples_are_deduplicated_by_exact_text(spark):
    rng = random.Random(3)
    footer = prose(rng, 40)
    texts = [f"{prose(rng, 40)} {footer}" for _ in range(2000)]
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(2100)])
    assert (
        toxicity._stage_training_examples(
            documents(spark, texts + texts[:100]), labels, 5000
        ).rows
        == 2000
    )


def test_lexicon_matches_brute_force(spark):
    rng = random.Random(4)
    toxic_words = [*TOXIC_WORDS, "ab" * 40]
    rows = [
        (
            make_text_with_words(rng, toxic_words * (n % 3 == 0)),
            n % 5,
            float(n % 3 == 0),
        )
        for n in range(60)
    ]
    expected = {}
    for holdout_fold in range(6):
        total_counts, toxic_counts = Counter(), Counter()
        for text, _, label in (row for row in rows if row[1] != holdout_fold):
            terms = extract_terms(pa.array([text]))[1].to_pylist()
            for term in terms:
                total_counts[term] += min(500 / len(terms), 1)
                toxic_counts[term] += min(500 / len(terms), 1) * label
        for term, n in toxic_counts.items():
            wilson_lower_bound = (
                n + 2 - 2 * (n * (1 - n / total_counts[term]) + 1) ** 0.5
            ) / (total_counts[term] + 4)
            if n > 1 and wilson_lower_bound > 0.3:
                expected[term, holdout_fold] = pytest.approx(
                    (wilson_lower_bound - 0.3) / 0.7, abs=1e-5
                )

    examples = make_df(spark, "text string, fold int, label double", rows)
    lexicon = toxicity._fit_lexicon(examples, 0.3, None, insults=())
    nonzero_indices = zip(*lexicon.strengths.nonzero())
    assert {
        (lexicon.terms[i].as_py(), fold): lexicon.strengths[i, fold]
        for i, fold in nonzero_indices
    } == expected
    assert len(toxicity._fit_lexicon(examples, 0.3, 3, insults=()).terms) == 3


@pytest.mark.parametrize(
    "clean, toxic, feature",
    [
        (
            "you ta ko mi ru ne idiot",
            "ta ko mi ru ne you idiot",
            "second_person_proximity",
        ),
        ("tako miru", "TAKO MIRU", "capitals_rate"),
        ("tako miru", "tako?? miru??", "punctuation_rate"),
        ("tako miru", "t4ko m1ru", "obfuscation_rate"),
    ],
)
def test_single_style_feature_separates_classes(spark, clean, toxic, feature):
    rng = random.Random(5)
    suffixes = [clean, toxic, *["you ta ko mi ru ne tako miru"] * 6] * 60
    texts = [
        f"{' '.join(rng.choices('abcdefgh', k=30))} {suffix}" for suffix in suffixes
    ]
    docs = documents(spark, texts)
    labels = [int(suffix == toxic) for suffix in suffixes]
    model = fit_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, enumerate(labels[:400])), n_trees=2
    )
    assert (
        FEATURES[model.trees.trees[0].featureImportances.toArray().argmax()] == feature
    )
    assert [
        score >= THRESHOLD for _, score in collect_sorted_tuples(model.score(docs))
    ] == labels
