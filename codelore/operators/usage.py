"""Usage analytics for the assistant: user activity, questions and document coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    row_number,
    struct,
    unix_date,
    when,
)

from codelore.functions.text import has_words, normalize_text
from codelore.functions.times import micros, micros_between, period_start, utc_day
from codelore.functions.values import finite
from codelore.operators.skew import skew_lookup_join

SESSION_GAP = timedelta(minutes=30)

# 2**14 registers per sketch give a standard error below 1%.
_SKETCH_BITS = 14


def rank_frequent_questions(questions: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank normalized questions by request count. The input must have user_id and received_at."""
    per_user = (
        _normalize_questions(questions)
        .groupBy("question", "user_id")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    per_question = per_user.groupBy("question").agg(
        F.sum("requests").alias("requests"),
        count("user_id").alias("users"),
        F.min("first_at").alias("first_asked_at"),
        F.max("last_at").alias("last_asked_at"),
    )
    sort_cols = [desc("requests"), "question"]
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("place")
    return per_question.orderBy(*sort_cols).limit(top_n).select(rank, "*")


def find_knowledge_gaps(
    questions: DataFrame, served: DataFrame, score_threshold: float = 0.5
) -> DataFrame:
    """Return normalized questions whose best served passage scored below `score_threshold`."""
    scored = served.where(finite("score").isNotNull())
    sort_key = struct((-col("score")).alias("shortfall"), "row_no", "score")
    per_request = scored.groupBy("request_id").agg(F.min(sort_key).alias("closest"))
    return (
        _normalize_questions(questions)
        .join(per_request, "request_id")
        .groupBy("question")
        .agg(
            count("*").alias("requests"),
            F.min("closest")["score"].alias("best_score"),
            F.min("closest")["row_no"].alias("closest_row_no"),
        )
        .where(col("best_score") < score_threshold)
    )


def compute_document_coverage(chunks: DataFrame, served: DataFrame) -> DataFrame:
    """Report chunk coverage and retrieval counts per document, including documents never served."""
    chunk_paths = chunks.select("row_no", "file_path")
    passages = served.select("request_id", "hit_rank", "row_no", "served_at").distinct()
    per_chunk = passages.groupBy("row_no").agg(
        count("*").alias("times"),
        count_if(col("hit_rank") == 1).alias("firsts"),
        F.max("served_at").alias("served_at"),
    )
    per_document = (
        chunk_paths.join(per_chunk, "row_no", "left")
        .groupBy("file_path")
        .agg(
            count("*").alias("chunks"),
            count("times").alias("chunks_served"),
            F.sum("times").alias("times_served"),
            F.sum("firsts").alias("times_first"),
            F.max("served_at").alias("last_served_at"),
        )
    )
    document_requests = skew_lookup_join(
        served.select("request_id", "row_no"), chunk_paths, ["row_no"]
    )
    document_requests = document_requests.groupBy("file_path").agg(
        count_distinct("request_id").alias("requests")
    )
    report = per_document.join(document_requests, "file_path", "left").fillna(0)
    return report.select(*per_document.columns[:-1], "requests", "last_served_at")


def estimate_active_users(requests: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users, plus daily conversations.

    Requests are scanned once to build HyperLogLog sketches per UTC day, which the windows merge.
    """
    daily_sketches = requests.groupBy(utc_day("received_at").alias("day")).agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("user_sketch"),
        hll_sketch_agg("conversation_id", _SKETCH_BITS).alias("conversation_sketch"),
    )
    day_window = Window.orderBy(unix_date("day"))
    merged_user_sketch = hll_union_agg("user_sketch")
    sketches = {
        "users": col("user_sketch"),
        "conversations": col("conversation_sketch"),
        "users_7_days": merged_user_sketch.over(day_window.rangeBetween(-6, 0)),
        "users_to_date": merged_user_sketch.over(day_window),
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return daily_sketches.select("day", *estimates)


def aggregate_slot_activity(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate deduplicated requests by non-null user, `gap`-length time slot and conversation."""
    slot = period_start("received_at", gap).alias("slot")
    return (
        requests.dropna(subset=["user_id"])
        .groupBy("user_id", slot, "conversation_id")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("requests"),
        )
    )


def sessionize_activity(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize one or more `aggregate_slot_activity` outputs with inactivity timeout `gap`.

    A slot can never span two sessions, so the window needs only one row per slot, even for the
    most active user.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = micros_between(
        lag("last_at").over(user_window), "first_at"
    ) < micros(gap)
    session_starts = (
        activity.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opened_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "user_id",
            "slot",
            F.max("opened_at").over(user_window).alias("session_start"),
        )
    )
    return (
        skew_lookup_join(activity, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("requests").alias("requests"),
            count_distinct("conversation_id").alias("conversations"),
        )
    )


def _normalize_questions(questions: DataFrame) -> DataFrame:
    return questions.where(has_words("question")).withColumn(
        "question", normalize_text("question")
    )
