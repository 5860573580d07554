"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
start token. The root of the tree is a unigram model with add-one smoothing. Every other state is a
context of the last few tokens. It assigns a discounted probability to each frequent next token and
distributes the remaining mass by backing off to its parent, the context without its oldest token.
A context is retained if its distribution diverges enough from its parent's, or if a descendant is
retained. Each token is predicted by the longest suffix of its history that is in the tree.

The counts and the tree are DataFrames that grow with the corpus, keyed by 64-bit n-gram hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    floor,
    lit,
    ln,
    log2,
    sequence,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from codelore.llm.batches import offsets, concat_ranges, text_slices
from codelore.llm.bitmaps import Sieve
from codelore.llm.hashing import word_hashes
from codelore.llm.sharing import share
from codelore.operators.materialize import Measured, measure_staged, stage
from codelore.operators.skew import skew_lookup_join

# Sentinel hash for the end token; any random-looking value would work.
_END_TOKEN_HASH = np.uint64(0xD1B54A32D192ED03)
_NO_CONTEXT = 0
# Pre-aggregate over larger slices than usual so that Python returns fewer rows to the JVM.
_COUNTING_BYTES = 4 << 20
_SUM_COLUMNS = ("known", "base", "gain")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `states` has one row per non-root context. `weights` is the representation used for scoring:
    moving from a state to its child multiplies a token's probability by the child's backoff factor,
    and by a second factor if the token is frequent in that context. A text's probability under
    its longest suffix states is therefore its unigram probability times one factor per n-gram.
    `gain` is the log10 of that factor. For a unigram, `base` is log10(count + 1).
    """

    states: DataFrame
    weights: DataFrame
    max_depth: int
    min_count: int
    train_tokens: int
    vocabulary: int


class _NGrams(NamedTuple):
    """Hashed n-grams of a single order, one ending at each token.

    `contexts` holds their prefixes (last token dropped) and `shorter` their suffixes (first token
    dropped). `fits` is true for n-grams that do not cross a text boundary.
    """

    hashes: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray
    fits: np.ndarray


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 20,
    discount: float = 0.75,
    strictness: float = 1.0,
) -> SuffixTree:
    """Fit a tree on the `text` column. Nulls are treated as empty, and duplicates are all counted.

    Contexts have up to `max_depth` tokens. A next token is frequent if it follows its context at
    least `min_count` times, and `discount` is subtracted from its count. A context is significant
    if its count times its Kullback-Leibler divergence from its parent exceeds `strictness` times
    the Bayesian information criterion (BIC) penalty for its frequent tokens.
    """
    if max_depth < 1 or min_count < 1 or not 0 < discount < 1:
        raise ValueError(
            "max_depth and min_count must be positive, and discount lie in (0, 1)"
        )
    texts = docs.select("text")
    count = F.col("count")
    is_unigram = F.col("context") == _NO_CONTEXT
    # Unigram counts would prune few bigrams, so count both in the first pass.
    first_pass = _count_ngrams(texts, range(2)).where(is_unigram | (count >= min_count))
    first_pass = measure_staged(
        first_pass, total=F.sum(when(is_unigram, count)), kinds=count_if(is_unigram)
    )
    train_tokens = first_pass.figures["total"] or 0
    vocab_size = first_pass.figures["kinds"]
    unigrams = first_pass.df.where(is_unigram).selectExpr(
        "shorter as gram", "context as shorter", "count"
    )
    probability = (count + 1) / (train_tokens + vocab_size + 1)
    root_probs = unigrams.where(count >= min_count).withColumn("p", probability)

    levels = [
        _smooth_probabilities(first_pass.df.where(~is_unigram), root_probs, 1, discount)
    ]
    for depth in range(2, max_depth + 1):
        ngram_filter = Sieve.of(levels[-1].df, "gram", levels[-1].rows)
        ngram_filter = share(docs.sparkSession, ngram_filter)
        ngram_counts = _count_ngrams(texts, range(depth, depth + 1), ngram_filter)
        frequent_ngrams = stage(ngram_counts.where(count >= min_count))
        ngram_filter.destroy()
        levels.append(
            _smooth_probabilities(frequent_ngrams, levels[-1].df, depth, discount)
        )
    transitions = reduce(DataFrame.unionByName, (level.df for level in levels))
    bic_penalty = strictness * math.log(max(train_tokens, 1)) / 2
    states = _prune_states(transitions, bic_penalty, max_depth)
    weights = _compute_weights(unigrams, transitions, states)
    return SuffixTree(states, weights, max_depth, min_count, train_tokens, vocab_size)


def score_texts(
    docs: DataFrame, tree: SuffixTree, max_broadcast_ngrams: int = 1 << 19
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each row of `docs`.

    `score` is the log10 probability of the whole text under the tree, `base_score` uses only the
    root, and `n_known` counts the tokens seen in training. A null text is treated as empty and has
    only the end token. Null ids and duplicate rows are scored like any other row.

    Weights for up to `max_broadcast_ngrams` frequent n-grams are broadcast and summed map-side to
    avoid hot join keys. All other n-grams are joined to the weights table.
    """
    broadcast_weights = share(
        docs.sparkSession, _collect_weights(tree, max_broadcast_ngrams)
    )
    max_order = tree.max_depth + 1

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield from _sum_common_ngrams(batch, max_order, *broadcast_weights.value)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Salt the key with the partition id to bound the number of duplicate rows per key.
    key = xxhash64(spark_partition_id(), "doc_id", "text")
    partial_scores = texts.withColumn("key", key).mapInArrow(
        look_up_weights,
        "gram long, key long,"
        " text struct<doc_id long, n_tokens long, known double, base double, gain double>",
    )
    # Per-text rows use their key as a dummy gram to avoid skew, so ignore any join match on them.
    is_rare_ngram = F.col("text").isNull()
    sums = (
        F.sum(when(is_rare_ngram, F.col(name)).otherwise(F.col("text")[name])).alias(
            name
        )
        for name in _SUM_COLUMNS
    )
    totals = (
        partial_scores.join(tree.weights.drop("count"), "gram", "left")
        .groupBy("key")
        .agg(
            F.max("text.doc_id").alias("doc_id"),
            F.max("text.n_tokens").alias("n_tokens"),
            F.count("text").alias("copies"),
            *sums,
        )
    )
    known_tokens, base, gain = (F.col(name) / F.col("copies") for name in _SUM_COLUMNS)
    base_score = base - F.col("n_tokens") * math.log10(
        tree.train_tokens + tree.vocabulary + 1
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "n_tokens",
        known_tokens.cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + gain).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    words = word_hashes(texts)
    return (
        np.insert(words.values, offsets(words.counts)[1:], _END_TOKEN_HASH),
        words.counts + 1,
    )


def _ngrams_by_order(tokens: np.ndarray, counts: np.ndarray) -> Iterator[_NGrams]:
    """Yield n-grams of order 1, 2 and so on. Each end token is also the next text's start token."""
    ngrams = _NGrams(
        tokens, np.full_like(tokens, _NO_CONTEXT), tokens, np.ones(len(tokens), bool)
    )
    history_lengths = concat_ranges(1, counts)
    depth = 0
    while True:
        yield ngrams
        contexts = np.roll(ngrams.hashes, 1)
        suffixes = ngrams.hashes
        depth = depth + 1
        hashes = (contexts << depth | contexts >> 64 - depth) ^ suffixes
        ngrams = _NGrams(hashes, contexts, suffixes, history_lengths >= depth)


def _count_ngrams(
    texts: DataFrame, depths: range, ngram_filter: Broadcast | None = None
) -> DataFrame:
    """Return (context, shorter, count) for n-grams whose context length is in `depths`.

    An n-gram can be frequent only if both its prefix and its suffix are. If given, `ngram_filter`
    is a membership filter of the frequent (n-1)-grams, used to prune candidates before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _COUNTING_BYTES):
            orders = _ngrams_by_order(*_tokenize(batch["text"]))
            for ngrams in islice(orders, depths.start, depths.stop):
                is_candidate = ngrams.fits
                if ngram_filter:
                    in_filter = ngram_filter.value.passes(ngrams.shorter)
                    is_candidate = is_candidate & in_filter & np.roll(in_filter, 1)
                codes, unique_hashes = pd.factorize(ngrams.hashes[is_candidate])
                unique_positions = np.empty(len(unique_hashes), np.int64)
                unique_positions[codes] = np.flatnonzero(is_candidate)
                key_columns = (
                    col[unique_positions].view(np.int64)
                    for col in (ngrams.contexts, ngrams.shorter)
                )
                yield pa.record_batch(
                    [*key_columns, np.bincount(codes)], ["context", "shorter", "count"]
                )

    partial_counts = texts.mapInArrow(
        count_partition, "context long, shorter long, count long"
    )
    return partial_counts.groupBy("context", "shorter").agg(
        F.sum("count").alias("count")
    )


def _smooth_probabilities(
    frequent_ngrams: DataFrame, lower_order: DataFrame, depth: int, discount: float
) -> Measured:
    """Stage frequent n-grams with their discounted conditional probability `p` and `parent_p`."""
    rotated = shiftleft("context", depth).bitwiseOR(
        shiftrightunsigned("context", 64 - depth)
    )
    contexts = lower_order.selectExpr(
        "gram as context", "shorter as parent", "count as context_count"
    )
    parent_probs = lower_order.selectExpr("gram as shorter", "p as parent_p")
    ngrams = skew_lookup_join(frequent_ngrams, contexts, ["context"])
    ngrams = skew_lookup_join(
        ngrams, parent_probs, ["shorter"], keys_like=frequent_ngrams
    ).withColumns(
        {
            "gram": rotated.bitwiseXOR(F.col("shorter")),
            "p": (F.col("count") - discount) / F.col("context_count"),
            "depth": lit(depth),
        }
    )
    return measure_staged(ngrams)


def _prune_states(
    transitions: DataFrame, bic_penalty: float, max_depth: int
) -> DataFrame:
    """Keep the contexts that diverge significantly from their parent, plus all their suffixes."""
    p, parent_p = F.col("p"), F.col("parent_p")
    remaining_mass = 1 - F.sum(p)
    backoff = remaining_mass / (1 - F.sum(parent_p))
    contexts = stage(
        transitions.groupBy("context", "parent", "depth", "context_count").agg(
            F.count("*").alias("n_followers"),
            backoff.alias("backoff"),
            (F.sum(p * ln(p / parent_p)) + remaining_mass * ln(backoff)).alias(
                "divergence"
            ),
        )
    )
    is_significant = F.col("context_count") * F.col("divergence") > bic_penalty * F.col(
        "n_followers"
    )
    retained = []
    for depth in range(max_depth, 0, -1):
        level = contexts.where(F.col("depth") == depth)
        states = level.where(is_significant)
        if retained:
            parents = retained[-1].select(F.col("parent").alias("context")).distinct()
            states = stage(
                states.union(
                    level.where(~is_significant).join(parents, "context", "left_semi")
                )
            )
        retained.append(states)
    return reduce(DataFrame.union, retained)


def _compute_weights(
    unigrams: DataFrame, transitions: DataFrame, states: DataFrame
) -> DataFrame:
    retained_transitions = skew_lookup_join(
        transitions, states.select("context", "backoff"), ["context"]
    )
    components = (
        unigrams.selectExpr(
            "gram", "count", "1d as known", "log10(count + 1) as base", "0d as gain"
        ),
        states.selectExpr("context", "context_count", "0d", "0d", "log10(backoff)"),
        retained_transitions.selectExpr(
            "gram", "count", "0d", "0d", "log10(p / parent_p / backoff)"
        ),
    )
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    grouped = reduce(DataFrame.union, components).groupBy("gram")
    return stage(grouped.agg(F.max("count").alias("count"), *sums))


def _collect_weights(tree: SuffixTree, most: int) -> tuple[Sieve, pd.DataFrame]:
    """Return a filter of all weighted n-grams and the weights of up to `most` frequent ones."""
    weights = tree.weights
    count_bucket = when(F.col("count") >= tree.min_count, floor(8 * log2("count")))
    bucket_sizes = dict(weights.groupBy(count_bucket).count().collect())
    buckets_desc = sorted(bucket_sizes.keys() - {None}, reverse=True)
    running_totals = accumulate(bucket_sizes[bucket] for bucket in buckets_desc)
    top_buckets = [
        bucket for bucket, total in zip(buckets_desc, running_totals) if total <= most
    ]
    common_weights = (
        weights.where(count_bucket.isin(top_buckets))
        .drop("count")
        .toArrow()
        .to_pandas()
    )
    return Sieve.of(
        weights, "gram", sum(bucket_sizes.values())
    ), common_weights.set_index("gram")


def _sum_common_ngrams(
    batch: pa.RecordBatch,
    max_order: int,
    ngram_filter: Sieve,
    common_weights: pd.DataFrame,
) -> Iterator[pa.RecordBatch]:
    """Yield per-text sums of common n-gram weights, then a row for each n-gram left to join."""
    tokens, lengths = _tokenize(batch["text"])
    keys = batch["key"].to_numpy()
    text_indices = np.repeat(np.arange(len(batch)), lengths)
    candidates = []
    candidate_text_indices = []
    positions = np.arange(len(tokens))
    for ngrams in islice(_ngrams_by_order(tokens, lengths), max_order):
        # An n-gram can have a weight only if its suffix has one.
        positions = positions[
            ngrams.fits[positions] & ngram_filter.passes(ngrams.hashes[positions])
        ]
        candidates.append(ngrams.hashes[positions].view(np.int64))
        candidate_text_indices.append(text_indices[positions])
    candidates = np.concatenate(candidates)
    candidate_text_indices = np.concatenate(candidate_text_indices)
    rows = common_weights.index.get_indexer(candidates)
    is_rare = rows < 0
    rows, common_text_indices = rows[~is_rare], candidate_text_indices[~is_rare]
    sums = (
        np.bincount(
            common_text_indices, common_weights[name].to_numpy()[rows], len(batch)
        )
        for name in _SUM_COLUMNS
    )
    fields = [batch["doc_id"], lengths, *(total.astype(np.float64) for total in sums)]
    text_stats = pa.StructArray.from_arrays(
        fields, ["doc_id", "n_tokens", *_SUM_COLUMNS]
    )
    yield pa.record_batch({"gram": keys, "key": keys, "text": text_stats})
    null_stats = pa.nulls(int(is_rare.sum()), text_stats.type)
    yield pa.record_batch(
        {
            "gram": candidates[is_rare],
            "key": keys[candidate_text_indices[is_rare]],
            "text": null_stats,
        }
    )
