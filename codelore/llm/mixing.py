"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

Sizes and targets are word counts. If a source's target is r times its size, each of its documents
gets floor(r) full copies. A fixed-size sample fills the remainder: each document has an inclusion
probability that grows with its size and is ranked by its random odds divided by its inclusion
odds. The ranking is cut off where the cumulative word count is closest to the remainder.

The sampling plan has one row per source, and a document's copy count depends only on that row and
its own content. No text is shuffled, no source is fully sorted, and results are deterministic
regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from codelore.llm.columns import word_count
from codelore.operators.materialize import Measured, measure, stage
from codelore.operators.running import compute_global_offsets
from codelore.operators.skew import skew_lookup_join

_RANDOM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    The mix has `share` times the corpus word count, with at most `max_copies` of any document.
    Inclusion probabilities are proportional to size ** `size_bias`, capped at 1: a bias of 0
    weights all documents equally, and a bias of 1 weights all words equally.
    """

    share: float = 1.0
    max_copies: int = 3
    size_bias: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1 or self.size_bias < 0:
            raise ValueError(
                "share and size_bias must not be negative, nor max_copies below 1"
            )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    indexed = compute_global_offsets(
        sources, {"place": lit(1)}, [asc_nulls_last("source")]
    ).df
    weights = array(*(lit(float(weight)) for weight in cycle))
    return indexed.select("source", weights[col("place") % len(cycle)].alias("weight"))


def sample_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, inclusion, copies) for each row.

    `weights` has the columns (source, weight). Null is treated as a regular source, and sources
    without a positive weight are not sampled. Any shortfall caused by `max_copies` is redistributed
    to the other sources by weight. Each source's word count is within half a document of its
    target. Null and blank texts have size 0 and no copies. Rows with the same id and text are
    sampled together.
    """
    doc_sizes = stage(docs.select("doc_id", *_sampling_columns(config)))
    sampled = _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    )
    source = col("group.source").alias("source")
    return sampled.select(
        "doc_id", source, "size", "source_size", "target", "inclusion", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by its copy count from `sample_mix`."""
    doc_sizes = docs.select(struct("*").alias("row"), *_sampling_columns(config))
    sampled = _with_copy_counts(
        doc_sizes,
        _build_sampling_plan(stage(doc_sizes.drop("row")), weights, config),
        config,
    )
    copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return sampled.select("row", copies).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the source (in a struct for null-safe joins), size and a uniform hash in (0, 1)."""
    row_hash = xxhash64(lit(config.seed), col("doc_id").cast("long"), "text")
    uniform = (shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
    size = word_count("text")
    return [
        struct("source").alias("group"),
        size.alias("size"),
        uniform.alias("uniform"),
    ]


def _inclusion_probability(config: MixConfig) -> Column:
    """Return the probability that a document gets one extra copy beyond its full copies."""
    return least(lit(1.0), col("scale") * F.pow("size", lit(config.size_bias)))


def _rank(config: MixConfig) -> Column:
    """Return the Pareto rank Q (random odds / inclusion odds), mapped to [0, 1] as Q/(1+Q)."""
    uniform = col("uniform")
    inclusion = _inclusion_probability(config)
    numerator = uniform * (1 - inclusion)
    return numerator / (numerator + (1 - uniform) * inclusion)


def _with_copy_counts(
    doc_sizes: DataFrame, plan: Measured, config: MixConfig
) -> DataFrame:
    is_sampled = coalesce(_rank(config) <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    joined = skew_lookup_join(doc_sizes, plan, ["group"])
    return joined.withColumns(
        {"inclusion": _inclusion_probability(config), "copies": copies}
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> Measured:
    """Compute each source's target, full copy count, inclusion `scale` and rank `cutoff`."""
    aggregates = F.sum("size").alias("words"), count("*").alias("documents")
    size_histogram = stage(doc_sizes.groupBy("group", "size").agg(*aggregates))
    targets = _allocate_word_targets(size_histogram, weights, config)
    plan = measure(
        targets.join(
            _compute_inclusion_scales(size_histogram, targets, config), "group", "left"
        ).fillna(0)
    )
    return measure(
        plan.df.join(_compute_rank_cutoffs(doc_sizes, plan, config), "group", "left")
    )


def _allocate_word_targets(
    size_histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing until no source exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy(struct("source").alias("group")).agg(
        F.max(weight).alias("weight")
    )
    sources = size_histogram.groupBy("group").agg(
        F.sum("words").alias("source_size"),
        ceil(sqrt(F.sum("documents"))).alias("n_buckets"),
    )
    sources = sources.join(valid_weights, "group", "left").withColumn(
        "weight", weight.cast("double")
    )
    sources = measure(sources.fillna(0), words=F.sum(size))
    budget = config.share * (sources.figures["words"] or 0)
    cap = size * config.max_copies

    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            (budget - (capped_words or 0)) / uncapped_weight, words_per_weight
        )
        prev_n_capped = n_capped

    target = least(weight * words_per_weight, cap.cast("double"))
    full_copies = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.df.withColumns(
        {
            "target": target,
            "whole": full_copies,
            "remainder": target - full_copies * size,
        }
    )


def _compute_inclusion_scales(
    size_histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Find the scale at which a source's expected word count equals its remainder.

    Documents above a size threshold have probability 1. Each candidate threshold gives a scale, and
    the maximum is the correct one. Each source has one row per distinct size, not per document.
    """
    cumulative_window = Window.partitionBy("group").orderBy("size")
    guaranteed_words = col("source_size") - F.sum("words").over(cumulative_window)
    weighted_words = F.sum(col("words") * F.pow("size", lit(config.size_bias))).over(
        cumulative_window
    )
    return (
        size_histogram.where(col("size") > 0)
        .join(targets, "group")
        .withColumn("scale", (col("remainder") - guaranteed_words) / weighted_words)
        .groupBy("group")
        .agg(F.max("scale").alias("scale"))
    )


def _compute_rank_cutoffs(
    doc_sizes: DataFrame, plan: Measured, config: MixConfig
) -> DataFrame:
    """Find the rank at which a source's cumulative word count is closest to its remainder.

    Word counts are first aggregated by rank bucket, and only the bucket that reaches the remainder
    is sorted. Both steps sort about sqrt(n) rows for a source with n documents.
    """
    remainder = col("remainder")
    words = col("words")
    cumulative_words = col("upto")
    ranked = skew_lookup_join(
        doc_sizes.where(col("size") > 0), plan.where(remainder > 0), ["group"]
    )
    ranked = ranked.withColumn("rank", _rank(config))
    ranked = ranked.withColumn("bucket", floor(col("rank") * col("n_buckets")))

    def find_boundary(df: DataFrame, order_col: str) -> DataFrame:
        """Find the `order_col` value at which each source's running total reaches its remainder."""
        totals = df.groupBy("group", "remainder", "before", order_col).agg(
            F.sum("size").alias("words")
        )
        running_total = col("before") + F.sum(words).over(
            Window.partitionBy("group").orderBy(order_col)
        )
        is_boundary = (cumulative_words >= remainder) & (
            cumulative_words - words < remainder
        )
        return totals.withColumn("upto", running_total).where(is_boundary)

    buckets = find_boundary(ranked.withColumn("before", lit(0)), "bucket")
    buckets = measure(
        buckets.select("group", "bucket", (cumulative_words - words).alias("before"))
    )
    boundary_ranks = find_boundary(
        skew_lookup_join(ranked, buckets, ["group", "bucket"]), "rank"
    )
    exclusive_cutoff = col("rank") * (1 - 2.0**-_RANDOM_BITS)
    cutoff = when(cumulative_words - remainder <= words / 2, col("rank")).otherwise(
        exclusive_cutoff
    )
    return boundary_ranks.select("group", cutoff.alias("cutoff"))
