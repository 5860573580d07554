"""Tests for language identification, using synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from codelore.llm.hashing import mix64
from codelore.llm.language import DIMENSIONS, filter_by_language, fit_language_profiles
from tests.building import collect_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, table

SYLLABLES = {"aa": "ta ko mi ru ne", "bb": "at ok im ur en", "cc": "да ко ми ру не"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(9)
    ]
    rows += [
        (1, None, "aa"),
        (2, "zzz", None),
        (3, "123", "dd"),
        (None, "spam " * 50_000, "bb"),
    ]
    return fit_language_profiles(table(spark, DOCUMENT_SCHEMA, rows))


def identify(spark, profiles, texts) -> list[tuple]:
    predictions_df = documents(spark, texts).select(
        "doc_id", profiles.identify("text").alias("found")
    )
    return [
        tuple(prediction) for _, prediction in collect_sorted_tuples(predictions_df)
    ]


def test_identifies_language_of_unseen_texts_by_letter_order(spark, profiles):
    rng = random.Random(1)
    cases = [(lang, size) for lang in SYLLABLES for size in (8, 30, 60_000)]
    texts = [prose(rng, size, SYLLABLES[lang]).upper() for lang, size in cases]
    predictions = identify(spark, profiles, texts)
    assert profiles.languages == tuple(SYLLABLES)
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, score in predictions)


def sum_trigram_vectors(text: str) -> np.ndarray:
    """Return the weighted sum of a text's trigram vectors, using L2-normalized weights."""
    n_hashes = DIMENSIONS // 64

    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            mix64(ord(letter) * n_hashes + np.arange(n_hashes)).view(np.uint8)
        )
        return np.roll(1 - 2.0 * bits, 8 * shift)

    counts = Counter(zip(text, text[1:], text[2:]))
    weights = np.array([round(4 * n**0.5) for n in counts.values()])
    trigrams = [
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in counts
    ]
    return weights / np.linalg.norm(weights) @ trigrams


def test_score_is_cosine_similarity_of_trigram_profile_and_prototype(spark, profiles):
    profile = sum_trigram_vectors(" tako tako mi ")
    cosine = profiles.prototypes[0] @ profile / np.linalg.norm(profile)
    assert identify(spark, profiles, ["Tako, TAKO -- 7 mi!"]) == [
        ("aa", pytest.approx(cosine))
    ]


def test_prototypes_match_brute_force_and_ties_resolve_to_first_language(spark):
    rng = random.Random(2)
    texts = [prose(rng, size) for size in (1, 5, 5, 80)] * 2
    rows = [
        *((None, text, "zz") for text in texts),
        (1, "ur en", "yy"),
        (2, "ur en", "xx"),
    ]
    fitted_profiles = fit_language_profiles(table(spark, DOCUMENT_SCHEMA, rows))
    total = sum(sum_trigram_vectors(f" {text} ") for text in texts)
    assert fitted_profiles.prototypes[2] == pytest.approx(
        total / np.linalg.norm(total), abs=1e-6
    )
    assert identify(spark, fitted_profiles, ["ur en"]) == [("xx", pytest.approx(1))]


def test_filter_drops_undetermined_texts_and_unknown_scripts(spark, profiles):
    texts = [None, "", " 12 !? 😀", "漢字の文章です", "tako mine ruta", "дако мине"]
    predictions = identify(spark, profiles, texts)
    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[3][0] in SYLLABLES
    docs = documents(spark, texts)
    assert filter_by_language(docs, profiles).columns == docs.columns
    assert collect_sorted_tuples(filter_by_language(docs, profiles), "doc_id") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs, profiles, ["cc"]), "doc_id"
    ) == [(5,)]


def test_language_is_undetermined_without_training_data(spark):
    assert identify(spark, fit_language_profiles(documents(spark, [])), ["tako"]) == [
        ("und", 0.0)
    ]
