"""Group rare spelling variants under their canonical spelling.

Two words are neighbours if their Levenshtein distance, in code points, is 1. Tasks generate each
word's edits and probe them against Bloom filters of the vocabulary (`edit_filters`). Only the few
that pass are shuffled, at 20 bytes each, to a join with the vocabulary that compares the actual
strings. Neither Bloom filter false positives nor hash collisions can therefore affect the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    overlay,
    regexp_extract_all,
    split,
    struct,
    substring,
    try_multiply,
    when,
    zeroifnull,
)

from codelore.llm.columns import ascii_lower
from codelore.llm.edit_filters import (
    BLOCK_BYTES,
    Filters,
    Layout,
    generate_candidate_edits,
    shard_for_length,
    hash_words,
)
from codelore.llm.sharing import share
from codelore.operators.materialize import Measured, measure_staged, stage, stage_all
from codelore.operators.skew import skew_lookup_join, spread

# The ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
# Fits the Bloom filters for 16 million words. Larger vocabularies are probed in multiple passes.
FILTER_BYTES = 32 << 20


def extract_letter_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_class: str = LETTER
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` letters, lowercasing A-Z.

    `letter_class` is a regex character class. Null text has no runs. Rows are not deduplicated.
    """
    runs = regexp_extract_all(
        "text", lit(f"{letter_class}{{{max(min_length, 1)},}}+"), 0
    )
    words = docs.select("doc_id", explode(runs).alias("word"))
    return words.withColumn("word", ascii_lower("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its row count `n`."""
    long_words = occurrences.where(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, dominance: int = DOMINANCE, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each word in a (word, n) table.

    `n_near` counts a word's neighbours. `form` is the most frequent one, with ties broken by code
    point order, provided its count `form_n` is at least `dominance` times the word's `n`; otherwise
    both are null. `root` is the end of the `form` chain, or the word itself if it has no form.

    Counts of duplicate words are summed. Null and empty words are dropped, as are counts that are
    null or below 1. Empty input gives empty output. Words can be any length, as long as a few dozen
    copies fit in task memory. At most `filter_bytes` are broadcast at a time.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, not {dominance} times"
        )
    vocabulary = _build_hashed_vocabulary(counts)
    directions = (("word", "other", "other_n"), ("other", "word", "n"))
    edge_schema = "struct<word: string, near: string, n: long>"
    symmetric_edges = array(*(struct(*cols).cast(edge_schema) for cols in directions))
    neighbours = _find_similar_word_pairs(vocabulary.df, filter_bytes).select(
        inline(symmetric_edges)
    )
    # Neighbours per word are bounded by word length times alphabet size, so there are no hot keys.
    neighbour_stats = (
        neighbours.repartition("word")
        .distinct()
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.max("n").alias("form_n"),
            F.min(struct(-col("n"), "near"))["near"].alias("form"),
        )
    )
    is_dominant = col("form_n") >= try_multiply("n", lit(dominance))
    words = vocabulary.df.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_dominant, col("form")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_dominant, col("form_n")).alias("form_n"),
    )
    max_chain_length = math.log(vocabulary.figures["spread"] or 1, dominance)
    with_roots = _with_roots(stage(words), round(max_chain_length))
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _build_hashed_vocabulary(counts: DataFrame) -> Measured:
    @arrow_udf("long")
    def spelling_hash(words: pa.Array) -> pa.Array:
        return pa.array(hash_words(words))

    valid_counts = counts.where((col("word") != "") & (col("n") >= 1))
    words = valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    hashed = words.withColumns(
        {"hash": spelling_hash("word"), "shard": shard_for_length(length("word"))}
    )
    return measure_staged(hashed, spread=F.max("n") / F.min("n"))


def _find_similar_word_pairs(vocabulary: DataFrame, filter_bytes: int) -> DataFrame:
    """Return word, n, other and other_n at least once for each pair at edit distance 1."""
    edits = stage_all(_probe_in_passes(vocabulary, filter_bytes))
    targets = vocabulary.select("hash", "word", "n").toDF("edit", "other", "other_n")
    pairs = edits.join(targets.hint("merge"), "edit").join(
        vocabulary.hint("merge"), "hash"
    )
    length_diff = length("word") - length("other")
    replacement = substring("other", col("place"), 1 - length_diff)
    edit_matches = length_diff.isin(0, 1) & (
        overlay("word", replacement, "place", 1) == col("other")
    )
    return pairs.where(edit_matches & (col("word") != col("other")))


def _probe_in_passes(vocabulary: DataFrame, filter_bytes: int) -> Iterator[DataFrame]:
    """Yield candidate edits per filter block range, destroying each broadcast before the next."""
    layout = Layout.for_words(dict(vocabulary.groupBy("shard").count().collect()))
    # Safe to collect: the alphabet size is bounded by the number of Unicode code points.
    letters = vocabulary.select(explode(split("word", ""))).distinct().collect()
    alphabet = np.array(sorted(ord(letter) for letter, in letters), np.int32)
    for block_range in layout.stretches(max(filter_bytes // BLOCK_BYTES, 1)):
        broadcast = share(
            vocabulary.sparkSession,
            (alphabet, Filters.of(vocabulary, layout, block_range)),
        )
        shards = layout.shards_in(block_range)
        can_match = col("shard").isin(shards) | shard_for_length(
            length("word") - 1
        ).isin(shards)
        yield _probe(spread(vocabulary.where(can_match).select("word")), broadcast)
        broadcast.destroy()


def _probe(words: DataFrame, broadcast: Broadcast) -> DataFrame:
    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from generate_candidate_edits(batch["word"], *broadcast.value)

    return words.mapInArrow(probe_partition, "hash long, edit long, place int")


def _with_roots(words: DataFrame, max_chain_length: int) -> DataFrame:
    """Resolve `form` chains to their roots by pointer jumping: each join doubles the hop count."""
    variants = words.where(isnotnull("form")).withColumn("root", col("form"))
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        root_lookup = variants.select("word", "root").toDF("root", "further")
        joined = skew_lookup_join(variants, root_lookup, ["root"], "left")
        joined = measure_staged(joined, moved=count("further"))
        variants = joined.df.withColumn("root", coalesce("further", "root")).drop(
            "further"
        )
        if not joined.figures["moved"]:
            break
    return (
        words.where(isnull("form"))
        .withColumn("root", col("word"))
        .unionByName(variants)
    )
