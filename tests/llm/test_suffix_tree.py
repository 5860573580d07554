"""Tests for the distributed suffix tree against an in-memory reference, using synthetic texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from codelore.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    words_of,
)

END = b" "
DEPTH, MIN_COUNT = 3, 4


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.tokens = self.followers[()]
        diverging_contexts = [
            context for context in self.followers if context and self.diverges(context)
        ]
        self.states = {
            context[n:] for context in diverging_contexts for n in range(len(context))
        }

    @staticmethod
    def steps(text):
        tokens = (END, *words_of(text), END)
        return [
            (tokens[max(n - DEPTH, 0) : n], tokens[n]) for n in range(1, len(tokens))
        ]

    def frequent(self, context):
        return [
            token
            for token, count in self.followers[context].items()
            if count >= MIN_COUNT
        ]

    def probability(self, context, token):
        counts = self.followers[context]
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        if counts[token] >= MIN_COUNT:
            return (counts[token] - 0.75) / counts.total()
        backoff_mass, parent_mass = (
            1
            - sum(
                self.probability(state, frequent_token)
                for frequent_token in self.frequent(context)
            )
            for state in (context, context[1:])
        )
        return backoff_mass / parent_mass * self.probability(context[1:], token)

    def diverges(self, context):
        if not self.frequent(context):
            return False
        probability_pairs = (
            (self.probability(context, token), self.probability(context[1:], token))
            for token in [*self.tokens, b"any unseen word"]
        )
        weighted_kl = self.followers[context].total() * sum(
            p * math.log(p / q) for p, q in probability_pairs
        )
        return (
            weighted_kl
            > len(self.frequent(context)) * math.log(self.tokens.total()) / 2
        )

    def figures(self, text):
        steps, score = self.steps(text), 0.0
        for history, token in steps:
            while history and history not in self.states:
                history = history[1:]
            score += math.log10(self.probability(history, token))
        base_score = sum(math.log10(self.probability((), token)) for _, token in steps)
        return (
            len(steps),
            sum(token in self.tokens for _, token in steps),
            base_score,
            score,
        )


def make_random_text(rng: random.Random) -> str:
    phrases = [
        "a",
        "b",
        "c",
        "d",
        "A b c d",
        "d b c a",
        "new york",
        f"rare{rng.randrange(60)}",
    ]
    return " ".join(["Dear", *rng.choices(phrases, k=rng.randint(0, 25))])


@pytest.fixture(scope="module")
def trees(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [make_random_text(rng) for _ in range(150)]
    return fit_suffix_tree(
        documents(spark, texts), DEPTH, MIN_COUNT
    ), ReferenceSuffixTree(texts)


def test_only_diverging_contexts_and_their_suffixes_are_states(trees):
    tree, reference = trees
    depths = Counter(row.depth for row in tree.states.collect())
    assert depths == Counter(map(len, reference.states)) and set(depths) == {1, 2, 3}
    assert (
        len(reference.states)
        < sum(bool(reference.frequent(context)) for context in reference.followers) / 2
    )
    assert (tree.train_tokens, tree.vocabulary) == (
        reference.tokens.total(),
        len(reference.tokens),
    )


@pytest.mark.parametrize("common_grams", [0, 30, 10_000])
def test_scores_use_longest_matching_suffix_state(spark, trees, common_grams):
    (tree, reference), rng = trees, random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + ["never seen", "a b c d " * 500]
        + [make_random_text(rng) for _ in range(30)]
    )
    rows = [(None, "a"), (0, None), *enumerate(texts), (len(texts) - 1, texts[-1])]
    actual = collect_sorted_tuples(
        score_texts(table(spark, DOCUMENT_SCHEMA, rows), tree, common_grams)
    )
    assert actual == [
        pytest.approx((doc_id, *reference.figures(text))) for doc_id, text in rows
    ]


def test_empty_corpus_yields_no_known_tokens_and_zero_scores(spark):
    tree = fit_suffix_tree(documents(spark, []), max_depth=2)
    assert collect_sorted_tuples(score_texts(documents(spark, ["a b"]), tree)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert not score_texts(documents(spark, []), tree).collect()
