"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training runs in three steps on a bounded sample of labelled documents: learn a language-agnostic
lexicon of words and stems that indicate toxicity, train the trees on the features from
`toxicity_features`, and calibrate them on a held-out fold. Training features use out-of-fold
lexicons to prevent target leakage, which would make the trees rely too heavily on the lexicon.
Scoring reads each text once and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from codelore.functions.values import evaluate_once
from codelore.llm.batches import concat_ranges, text_slices, slice_texts_by_bytes
from codelore.llm.hashing import shingle_sets
from codelore.llm.sharing import share
from codelore.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    Lexicon,
    extract_dense_features,
    extract_terms,
)
from codelore.operators.materialize import Measured, measure, measure_staged, stage
from codelore.operators.matrices import to_lists

THRESHOLD = 0.3

# Lexicon variant n holds out fold n; one extra variant is fitted on all folds.
_FOLDS = 5
_CALIBRATION_FOLD = 0
# Prior number of occurrences in toxic texts credited to each seed insult.
_INSULT_PSEUDOCOUNT = 20
# Approximate cap on the total occurrence weight per text, so that long texts do not dominate.
_TEXT_WEIGHT = 500
# Weights are quantized to multiples of this, so their sums are exact in any order.
_WEIGHT_STEP = 2.0**-20
# The z-score for the Wilson lower bound on a term's toxic occurrence rate.
_WILSON_Z = 2.0
_MAX_LEXICON_BYTES = 64 << 20
_FOLD_SHINGLES = 4
_FOLD_SHINGLE_WORDS = 3
_ROWS_PER_BOOSTING_TASK = 25_000
# Minimum examples per leaf, capped at half the size of the minority class.
_LEAF_EXAMPLES = 5
# Weight of the uncalibrated score, blended in to break ties within an isotonic step.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Unless trained on both classes, it has no trees and predicts `base_rate`."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) per row, where score is the probability the whole text is toxic.

        A null text is treated as empty. The score depends only on the text.
        """
        return self._scored(docs.select("doc_id", "text")).select("doc_id", "score")

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        scored = self._scored(docs.select(struct("*").alias("row"), "text"))
        return scored.where(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        featurized = docs.withColumn(
            "numbers", _extract_features(self.lexicon, lit(_FOLDS))
        )
        calibrated = self.calibration.transform(_with_raw_score(featurized, self.trees))
        score = (1 - _RAW_SCORE_WEIGHT) * col("calibrated") + _RAW_SCORE_WEIGHT * col(
            "raw"
        )
        return calibrated.withColumn("score", score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int | None = None,
    n_trees: int = 16,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that are labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_examples` labelled ids are sampled by hash. Other label values and null ids are
    ignored, and an id with conflicting labels is toxic. Examples are deduplicated on (text, label).

    The lexicon contains every term that indicates toxicity. If it is too large to broadcast, a
    `ValueError` is raised; set `max_terms` to keep only the strongest terms. Scores are left
    uncalibrated if holding out the calibration fold would remove a class from the training set.
    """
    examples = _stage_training_examples(docs, labels, max_examples)
    base_rate = examples.figures["base_rate"] or 0.0
    if not 0 < base_rate < 1:
        return ToxicityModel(base_rate)
    spark = docs.sparkSession
    lexicon = _fit_lexicon(examples.df, base_rate, max_terms, insults)
    lexicon = share(spark, lexicon)
    featurized = examples.df.withColumn(
        "numbers", _extract_features(lexicon, col("fold"))
    )
    featurized = stage(featurized.drop("text"))

    can_hold_out = 0 < (examples.figures["boosted_rate"] or 0) < 1
    is_holdout = (col("fold") == _CALIBRATION_FOLD) & can_hold_out
    n_partitions = examples.rows // _ROWS_PER_BOOSTING_TASK + 1
    train = (
        featurized.where(~is_holdout)
        .repartition(n_partitions, "lot")
        .sortWithinPartitions("lot")
    )
    n_minority = round(examples.rows * min(base_rate, 1 - base_rate))
    gbt = GBTClassifier(maxIter=n_trees, maxDepth=2, stepSize=0.3, maxBins=64, seed=0)
    gbt.setMinInstancesPerNode(min(_LEAF_EXAMPLES, max(n_minority // 2, 1)))
    trees = gbt.fit(
        train.coalesce(n_partitions).withColumn("features", array_to_vector("numbers"))
    )

    # Anchor the curve with synthetic points at 0 and 1, since a small fold may not span the range.
    endpoints = spark.range(2).selectExpr("double(id) as raw", "double(id) as label")
    holdout = _with_raw_score(featurized.where(is_holdout), trees).select(
        "raw", "label"
    )
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    calibration = isotonic.fit(holdout.union(endpoints).coalesce(n_partitions))
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _stage_training_examples(docs: DataFrame, labels: DataFrame, most: int) -> Measured:
    """Stage the distinct (text, label) pairs with their fold assignments.

    Folds are assigned from a bottom-k sketch of shingle hashes. Near-duplicates usually share a
    sketch, which limits leakage across folds; texts with only a passage in common rarely do.
    """

    @arrow_udf("long")
    def sketch(texts: pa.Array) -> pa.Array:
        sketches = np.zeros(len(texts), np.int64)
        for span in slice_texts_by_bytes(texts):
            shingles = shingle_sets(texts[span], _FOLD_SHINGLE_WORDS)
            bottom_k = shingles.where(
                concat_ranges(0, shingles.counts) < _FOLD_SHINGLES
            )
            np.bitwise_xor.at(sketches[span], bottom_k.owners(), bottom_k.values)
        return pa.array(sketches)

    label = col("label")
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("double").alias("label"))
        .where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(most)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    fold = (sketch("text") % _FOLDS).cast("int")
    examples = texts.select("text", "label").distinct()
    return measure_staged(
        examples.withColumns({"fold": fold, "lot": xxhash64("text", "label")}),
        base_rate=avg(label),
        boosted_rate=avg(when(col("fold") != _CALIBRATION_FOLD, label)),
    )


def _fit_lexicon(
    examples: DataFrame, base_rate: float, most: int | None, insults: Sequence[str]
) -> Lexicon:
    """Compute weighted total and toxic counts per term and fold, and keep the predictive terms."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text_indices, terms = extract_terms(batch["text"])
            n_bins = len(terms.dictionary) * _FOLDS
            bins = (
                terms.indices.to_numpy() * _FOLDS
                + batch["fold"].to_numpy()[text_indices]
            )
            weights = np.minimum(
                _TEXT_WEIGHT / np.bincount(text_indices)[text_indices], 1
            )
            weights = np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP
            seen, toxic = (
                to_lists(
                    np.bincount(bins, values, n_bins).astype(float).reshape(-1, _FOLDS)
                )
                for values in (
                    weights,
                    weights * batch["label"].to_numpy()[text_indices],
                )
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "seen": seen, "toxic": toxic}
            )

    folds = range(_FOLDS)
    is_seed = col("term").isin(list(insults))
    seed_terms = examples.sparkSession.range(1).select(
        explode(lit(list(insults)).cast("array<string>")).alias("term")
    )
    counts = (
        examples.mapInArrow(
            count_terms, "term string, seen array<double>, toxic array<double>"
        )
        .unionByName(seed_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(*(_sums_by_fold(name).alias(name) for name in ("seen", "toxic")))
    )

    def compute_strength(held_out: int) -> Column:
        pseudocount = when(is_seed, _INSULT_PSEUDOCOUNT).otherwise(0)
        seen, toxic = (
            sum((col(name)[fold] for fold in folds if fold != held_out), pseudocount)
            for name in ("seen", "toxic")
        )
        lower_bound = _wilson_lower_bound(toxic, seen)
        return greatest(
            when(toxic > 1, (lower_bound - base_rate) / (1 - base_rate)), lit(0.0)
        )

    variants = [
        compute_strength(held_out).alias(str(held_out))
        for held_out in range(_FOLDS + 1)
    ]
    max_strength = greatest(*map(str, range(_FOLDS + 1)))
    toxic_terms = (
        counts.where(is_seed | (sum(col("toxic")[fold] for fold in folds) > 1))
        .select("term", is_seed.alias("listed"), *variants)
        .withColumn("strongest", evaluate_once(max_strength))
        .where(col("strongest") > 0)
    )
    if most is not None:
        toxic_terms = toxic_terms.orderBy(desc("strongest"), "term").limit(most)
    toxic_terms = measure(toxic_terms.drop("strongest"))
    if toxic_terms.size > _MAX_LEXICON_BYTES:
        raise ValueError(
            f"{toxic_terms.rows} terms are too many to send to every task; give max_terms"
        )
    table = toxic_terms.df.toArrow().sort_by("term")
    strengths = np.column_stack([column.to_numpy() for column in table.columns[2:]])
    return Lexicon(
        table["term"].combine_chunks(), table["listed"].to_numpy(), strengths
    )


def _sums_by_fold(column_name: str) -> Column:
    return array(*(coalesce(F.sum(col(column_name)[n]), lit(0)) for n in range(_FOLDS)))


def _wilson_lower_bound(toxic: Column, seen: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion `toxic / seen`."""
    margin = _WILSON_Z * sqrt(toxic * (seen - toxic) / seen + _WILSON_Z**2 / 4)
    return (toxic + _WILSON_Z**2 / 2 - margin) / (seen + _WILSON_Z**2)


def _extract_features(lexicon: Broadcast, variant: Column) -> Column:
    """Return an array column of the features extracted from `text`."""

    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, variants: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for span in slice_texts_by_bytes(texts):
            features[span] = extract_dense_features(
                texts[span], lexicon.value, variants[span].to_numpy()
            )
        return to_lists(features)

    return toxicity_features("text", variant)


def _with_raw_score(featurized: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(
        featurized.withColumn("features", array_to_vector("numbers"))
    )
    return predictions.withColumn("raw", vector_to_array("probability")[1])
