"""Train models on the team's own data: a term embedder and classifiers labeled by user ratings."""

from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    count_if,
    crc32,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    regexp_extract_all,
    xxhash64,
)

from codelore.functions.vectors import dot
from codelore.models.embedders import TERM_PATTERN, TermEmbedder
from codelore.operators.features import build_answer_features, build_passage_features
from codelore.operators.feedback import (
    PASSAGE_KEY,
    aggregate_passage_verdicts,
    summarize_feedback,
)
from codelore.operators.materialize import materialize, measure
from codelore.session import limit
from codelore.sources.records import RecordLog
from codelore.sources.stored_table import StoredTable

_SLOTS_PER_TERM = 32
_MIN_SLOTS = 1 << 20
_WEIGHT_TYPE = np.float16
_REGULARIZATION = 0.01
# Clip log odds to this bound so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 7.0


def fit_embedder(
    chunks: DataFrame, location: str, width: int = 1024, slots: int | None = None
) -> TermEmbedder:
    """Fit term weights on the chunks, save the embedder and return it reloaded.

    A term's weight is its inverse document frequency (IDF); unseen terms have zero weight. Terms
    are hashed into `slots` buckets, sized by default so that at most one term in thirty collides.
    Every task needs the weights, so they must fit within the `centreBytes` limit. When that limit
    caps the slot count, more terms collide and share a weight.
    """
    terms = array_distinct(regexp_extract_all("chunk_text", lit(TERM_PATTERN), 0))
    terms = chunks.select(explode(terms).alias("term"))
    vocabulary = measure(terms.groupBy(crc32("term").alias("hash")).count())
    max_slots = (
        limit(chunks.sparkSession, "centreBytes") // np.dtype(_WEIGHT_TYPE).itemsize
    )
    slots = slots or min(max(_SLOTS_PER_TERM * vocabulary.rows, _MIN_SLOTS), max_slots)
    if slots > max_slots:
        raise ValueError(
            f"{slots} weights do not fit; give fewer slots or raise centreBytes"
        )
    counts = vocabulary.df.groupBy((col("hash") % slots).alias("slot"))
    counts = counts.agg(F.sum("count").alias("count"))
    idf = log1p(chunks.count() / col("count")).cast("float").alias("weight")
    weights = counts.select("slot", idf)
    weights = measure(weights, digest=F.hex(bit_xor(xxhash64("slot", "weight"))))
    embedder_id = f"terms-{width}-{weights.figures['digest'] or 'empty'}".lower()
    table = StoredTable(chunks.sparkSession, location, ["slot"])
    table.replace(weights.df, embedder_id=embedder_id, width=width, slots=slots)
    return load_embedder(chunks.sparkSession, location)


def load_embedder(spark: SparkSession, location: str) -> TermEmbedder:
    """Load a fitted embedder, whose ID includes a digest of its weights."""
    table = StoredTable(spark, location)
    arrow_table = table.read().toArrow()
    properties = table.properties
    weights = np.zeros(properties["slots"], _WEIGHT_TYPE)
    weights[arrow_table["slot"].to_numpy()] = arrow_table["weight"].to_numpy()
    return TermEmbedder(properties["embedder_id"], properties["width"], weights)


def fit_classifier(examples: DataFrame, location: str) -> None:
    """Fit a logistic regression of the boolean `label` on `features`, and save it.

    If either class has no examples, fall back to an intercept-only model that predicts the
    smoothed positive rate.
    """
    measured = measure(
        examples.select("features", "label"), positives=count_if("label")
    )
    positives = measured.figures["positives"]
    model = {
        "weights": [],
        "intercept": np.log((positives + 1) / (measured.rows - positives + 1)),
    }
    if 0 < positives < measured.rows:
        training = measured.df.withColumns(
            {
                "features": array_to_vector("features"),
                "label": col("label").cast("double"),
            }
        )
        fitted = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(training)
        model = {
            "weights": fitted.coefficients.toArray().tolist(),
            "intercept": fitted.intercept,
        }
    model_log = RecordLog(examples.sparkSession, location)
    model_log.write(model_log.newest()[0] + 1, model)


def load_classifier(spark: SparkSession, location: str) -> Column:
    """Load the latest model as a column expression that predicts a probability from `features`."""
    _, model = RecordLog(spark, location).newest()
    if model is None:
        raise FileNotFoundError(f"no model at {location}")
    log_odds = lit(model["intercept"])
    if model["weights"]:
        log_odds += dot("features", lit(model["weights"]))
    clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))


def predict_rejections(
    log: DataFrame,
    served: DataFrame,
    feedback: DataFrame,
    cutoff: datetime,
    location: str,
) -> DataFrame:
    """Train on answers before `cutoff` and predict the rejection `risk` of all later ones."""
    answers = build_answer_features(log, served)
    before_cutoff = col("requested_at") < cutoff
    untied = summarize_feedback(feedback).where(col("rejections") != col("approvals"))
    labels = untied.select(
        "request_id", (col("rejections") > col("approvals")).alias("label")
    )
    fit_classifier(answers.where(before_cutoff).join(labels, "request_id"), location)
    risk = load_classifier(log.sparkSession, location).alias("risk")
    return answers.where(~before_cutoff).select("request_id", risk)


def predict_relevance(
    served: DataFrame,
    feedback: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    cutoff: datetime,
    location: str,
) -> DataFrame:
    """Train on labeled passages served before `cutoff`; predict `relevance` for all later ones."""
    questions = materialize(questions)
    before_cutoff = col("served_at") < cutoff
    labels = aggregate_passage_verdicts(feedback).withColumnRenamed("relevant", "label")
    examples = build_passage_features(
        served.where(before_cutoff), questions, chunks
    ).join(labels, PASSAGE_KEY)
    fit_classifier(examples, location)
    relevance = load_classifier(served.sparkSession, location).alias("relevance")
    to_score = build_passage_features(served.where(~before_cutoff), questions, chunks)
    return to_score.select(*PASSAGE_KEY, relevance)
