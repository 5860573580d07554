"""Aggregate reviewer ratings of logged answers into verdicts, reports and new test questions.

Ratings are deduplicated to the latest per request_id and reviewer_id, ordered by `RATING_ORDER`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    md5,
    reverse,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from codelore.functions.text import has_words
from codelore.functions.times import utc_day
from codelore.functions.values import ratio
from codelore.operators.materialize import materialize
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join

RATING_KEY = ("request_id", "reviewer_id")
RATING_ORDER = ("rated_at", "feedback_id")
PASSAGE_KEY = ["request_id", "hit_rank"]


def get_latest_ratings(feedback: DataFrame) -> DataFrame:
    """Return each reviewer's latest rating of each request."""
    return keep_latest_per_key(feedback, RATING_KEY, RATING_ORDER)


def rating_histories(feedback: DataFrame) -> DataFrame:
    """Return the latest ratings with submissions and first_rated_at. Input rows must be distinct."""
    latest_rating = F.max(struct(*RATING_ORDER, "approved", "correction")).alias(
        "standing"
    )
    histories = feedback.groupBy(*RATING_KEY).agg(
        latest_rating,
        count("*").alias("submissions"),
        F.min("rated_at").alias("first_rated_at"),
    )
    fields = (
        f"standing.{name}"
        for name in ("feedback_id", "rated_at", "approved", "correction")
    )
    return histories.select(*RATING_KEY, *fields, "submissions", "first_rated_at")


def approval_rate(approvals: Column, rejections: Column) -> Column:
    """Return approvals / (approvals + rejections), or null if both are zero."""
    return ratio(approvals, approvals + rejections).alias("approval_rate")


def summarize_feedback(feedback: DataFrame) -> DataFrame:
    """Aggregate the latest ratings into one summary row per rated request."""
    approvals = count_if("approved")
    rejections = count_if(~col("approved"))
    return (
        get_latest_ratings(feedback)
        .groupBy("request_id")
        .agg(
            count("*").alias("reviewers"),
            approvals.alias("approvals"),
            rejections.alias("rejections"),
            approval_rate(approvals, rejections),
            count_if(has_words("correction")).alias("corrections"),
            F.max(_timestamped_correction())["correction"].alias("latest_correction"),
        )
    )


def feedback_by_document(feedback: DataFrame, served: DataFrame) -> DataFrame:
    """Aggregate ratings by document, attributing each request once to every document it cited."""
    citations = served.select("request_id", "doc_uri").dropna().distinct()
    approvals = F.sum("approvals")
    rejections = F.sum("rejections")
    rated_citations = skew_lookup_join(
        citations, summarize_feedback(feedback), ["request_id"], keys_like=served
    )
    return rated_citations.groupBy("doc_uri").agg(
        count("*").alias("rated_requests"),
        approvals.alias("approvals"),
        rejections.alias("rejections"),
        approval_rate(approvals, rejections),
        F.sum("corrections").alias("corrections"),
    )


def aggregate_passage_verdicts(feedback: DataFrame) -> DataFrame:
    """Return request_id, hit_rank and `relevant` for each passage by majority vote, dropping ties.

    Marks with a null hit_rank or `relevant` are ignored. If a rating has several valid marks for
    the same rank, the last one is used.
    """
    valid_marks = F.filter(
        "passage_marks", lambda m: m.hit_rank.isNotNull() & m.relevant.isNotNull()
    )
    last_mark_pos = array_position("marks.hit_rank", col("hit_rank")).cast("int")
    vote = when(try_element_at("marks.relevant", last_mark_pos), 1).otherwise(-1)
    return (
        get_latest_ratings(feedback)
        .select("request_id", reverse(valid_marks).alias("marks"))
        .withColumn("hit_rank", explode(array_distinct("marks.hit_rank")))
        .groupBy(*PASSAGE_KEY)
        .agg(F.sum(vote).alias("lead"))
        .where(col("lead") != 0)
        .select(*PASSAGE_KEY, (col("lead") > 0).alias("relevant"))
    )


def compute_judged_precision(
    feedback: DataFrame, served: DataFrame, request_log: DataFrame
) -> DataFrame:
    """Report the fraction of judged passages that are relevant, per chain_version and hit_rank."""
    versions = request_log.select("request_id", "chain_version").distinct()
    passages = served.select(*PASSAGE_KEY).distinct()
    passages = skew_lookup_join(
        passages, versions, ["request_id"], "left", keys_like=served
    )
    judged_count = count("relevant")
    relevant_count = count_if("relevant")
    return (
        passages.join(aggregate_passage_verdicts(feedback), PASSAGE_KEY, "left")
        .groupBy(zeroifnull("chain_version").alias("chain_version"), "hit_rank")
        .agg(
            count("*").alias("served"),
            judged_count.alias("judged"),
            relevant_count.alias("relevant"),
            ratio(relevant_count, judged_count).alias("precision_rate"),
        )
    )


def compute_reviewer_agreement(feedback: DataFrame) -> DataFrame:
    """Report how often each reviewer agrees with other reviewers of the same requests.

    Pairwise counts are derived from per-request totals, without enumerating the pairs.
    """
    ratings = get_latest_ratings(feedback).select(*RATING_KEY, "approved")
    approved = col("approved")
    totals = ratings.groupBy("request_id").agg(
        count_if(approved).alias("yes"), count_if(~approved).alias("no")
    )
    comparisons = when(approved.isNotNull(), col("yes") + col("no") - 1).otherwise(0)
    agreements = (
        when(approved, col("yes") - 1).when(~approved, col("no") - 1).otherwise(0)
    )
    return (
        skew_lookup_join(ratings, totals, ["request_id"], keys_like=feedback)
        .groupBy("reviewer_id")
        .agg(
            count(approved).alias("verdicts"),
            approval_rate(count_if(approved), count_if(~approved)),
            F.sum(comparisons).alias("comparisons"),
            F.sum(agreements).alias("agreements"),
            ratio(F.sum(agreements), F.sum(comparisons)).alias("agreement_rate"),
        )
    )


def build_gold_questions(
    questions: DataFrame, served: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Build a test set from the distinct questions that have relevant passages or a correction.

    `questions` has request_id and question; the lowest request_id becomes the question_id.
    """
    questions = materialize(questions)
    citations = served.select(*PASSAGE_KEY, "doc_uri").dropna().distinct()
    relevant = citations.join(
        aggregate_passage_verdicts(feedback).where("relevant"), PASSAGE_KEY, "left_semi"
    )
    corrections = _get_latest_corrections(feedback)
    request_labels = relevant.drop("hit_rank").unionByName(
        corrections, allowMissingColumns=True
    )
    labels = (
        skew_lookup_join(request_labels, questions, ["request_id"], keys_like=served)
        .groupBy("question")
        .agg(
            sort_array(collect_set("doc_uri")).alias("relevant_paths"),
            F.max("correction")["correction"].alias("expert_reply"),
        )
    )
    question_ids = questions.groupBy("question").agg(
        F.min("request_id").alias("question_id")
    )
    gold = question_ids.join(labels, "question")
    return gold.select("question_id", "question", "relevant_paths", "expert_reply")


def get_corrected_questions(questions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return question_id, question and expert_reply for corrected questions, as in `build_gold_questions`."""
    with_corrections = questions.join(
        _get_latest_corrections(feedback), "request_id", "left"
    )
    expert_reply = F.max("correction")["correction"].alias("expert_reply")
    return (
        with_corrections.groupBy("question")
        .agg(F.min("request_id").alias("question_id"), expert_reply)
        .dropna()
    )


def sample_for_review(
    request_log: DataFrame, feedback: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Sample successful, unrated requests by ID hash, stratified by UTC day and chain_version.

    `weight` is the number of eligible requests that each sampled request represents.
    """
    strata_cols = ["day", "chain_version"]
    eligible = (
        request_log.where(col("status_code") == 200)
        .select(
            "request_id",
            utc_day("requested_at").alias("day"),
            zeroifnull("chain_version").alias("chain_version"),
        )
        .distinct()
        .join(feedback.select("request_id").distinct(), "request_id", "left_anti")
    )
    id_hash = md5(col("request_id").cast("string"))
    sample_rank = row_number().over(
        Window.partitionBy(*strata_cols).orderBy(id_hash, "request_id")
    )
    sampled = eligible.withColumn("draw_no", sample_rank).where(
        col("draw_no") <= per_stratum
    )
    stratum_sizes = eligible.groupBy(*strata_cols).agg(count("*").alias("eligible"))
    weight = col("eligible") / least("eligible", lit(per_stratum))
    return sampled.join(stratum_sizes, strata_cols).select(
        "request_id",
        *strata_cols,
        col("draw_no").cast("long"),
        "eligible",
        weight.alias("weight"),
    )


def _get_latest_corrections(feedback: DataFrame) -> DataFrame:
    by_request = get_latest_ratings(feedback).groupBy("request_id")
    return by_request.agg(F.max(_timestamped_correction()).alias("correction")).dropna()


def _timestamped_correction() -> Column:
    """Return a sortable struct whose maximum holds the latest non-blank correction."""
    return when(has_words("correction"), struct(*RATING_ORDER, "correction"))
