"""Feature engineering on logged answers and passages, for the models trained on ratings.

Each function returns `features`, a fixed-length array of finite numbers. No feature is derived
from the ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    log1p,
    when,
)

from codelore.functions.text import extract_identifiers, word_count
from codelore.functions.values import finite, ratio
from codelore.operators.monitoring import parse_logged_answers
from codelore.operators.skew import skew_lookup_join, spread

# Hinge feature knots: a linear model can change its slope at these search scores.
_SCORE_KNOTS = (0.45, 0.55, 0.65, 0.75)


def build_answer_features(request_log: DataFrame, served: DataFrame) -> DataFrame:
    """Build features for each successful request from its answer, latency and passage scores."""
    hits = served.select(
        "request_id", "hit_rank", _clipped_score().alias("score")
    ).distinct()
    retrieval_stats = hits.groupBy("request_id").agg(
        F.max("score").alias("best"),
        avg("score").alias("mean"),
        count("*").alias("passages"),
    )
    answers = parse_logged_answers(request_log.where(col("status_code") == 200))
    is_truncated = col("finish_reason") == "length"
    answer_length = word_count("answer")
    features = _assemble_features(
        *_hinge_features("best"),
        col("mean"),
        isnull("best"),
        isnull("passages"),
        isnull("answer"),
        answer_length == 0,
        is_truncated,
        when(is_truncated, None).otherwise(log1p(answer_length)),
        log1p(finite("latency_ms")),
        finite("latency_ms").isNull(),
    )
    joined = answers.join(retrieval_stats, "request_id", "left")
    return joined.select("request_id", "requested_at", features)


def build_passage_features(
    served: DataFrame, questions: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Build features for each served passage from its score, rank and overlap with the question."""
    passages = served.select("request_id", "hit_rank", "row_no", "score")
    passages = spread(passages, "request_id", "hit_rank").distinct()
    question_terms = questions.select(
        "request_id", array_distinct(extract_identifiers("question")).alias("terms")
    )
    chunk_texts = chunks.select("row_no", "file_name", "chunk_text")
    passages = skew_lookup_join(
        passages, question_terms, ["request_id"], "left", keys_like=served
    )
    passages = skew_lookup_join(
        passages, chunk_texts, ["row_no"], "left", keys_like=served
    )
    matched_terms = array_intersect(extract_identifiers("chunk_text"), "terms")
    features = _assemble_features(
        *_hinge_features("score"),
        isnull("score"),
        col("hit_rank") == 1,
        col("hit_rank") == 2,
        isnull("terms") | isnull("chunk_text"),
        array_contains("terms", col("file_name")),
        ratio(array_size(matched_terms), array_size("terms")),
        log1p(array_size("terms")),
    )
    return passages.withColumn("score", _clipped_score()).select(
        "request_id", "hit_rank", features
    )


def _clipped_score() -> Column:
    """Clip the logged score to the similarity range [-1, 1]; non-finite scores become null."""
    score = finite("score")
    return when(score > 1, 1.0).when(score < -1, -1.0).otherwise(score)


def _hinge_features(score_col: str) -> list[Column]:
    return [
        col(score_col),
        *(greatest(col(score_col) - knot, lit(0.0)) for knot in _SCORE_KNOTS),
    ]


def _assemble_features(*features: Column) -> Column:
    return array(*(coalesce(x.cast("double"), lit(0.0)) for x in features)).alias(
        "features"
    )
