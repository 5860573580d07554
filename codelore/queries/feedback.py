"""Queries on human feedback for logged answers."""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators import feedback
from codelore.operators.chain import get_valid_questions
from codelore.plans import learning
from codelore.queries.defaults import CUTOFF
from codelore.session import new_temp_path
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import read_table, read_tables


def feedback_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feedback per request, using each reviewer's latest rating."""
    return feedback.summarize_feedback(read_table(spark, data_dir, "review_feedback"))


def feedback_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute ratings to the cited notebooks, to find those that lead to rejected answers."""
    tables = read_tables(spark, data_dir, "review_feedback", "served_passages")
    return feedback.feedback_by_document(*tables)


def judged_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute online retrieval precision per chain version and rank from relevance labels."""
    tables = read_tables(
        spark, data_dir, "review_feedback", "served_passages", "serving_log"
    )
    return feedback.compute_judged_precision(*tables)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's rate of agreement with other reviewers."""
    return feedback.compute_reviewer_agreement(
        read_table(spark, data_dir, "review_feedback")
    )


def gold_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store new evaluation questions from passage relevance labels and corrections."""
    requests, served, ratings = read_tables(
        spark, data_dir, "chat_requests", "served_passages", "review_feedback"
    )
    gold_questions = feedback.build_gold_questions(
        get_valid_questions(requests), served, ratings
    )
    return StoredTable(
        spark, new_temp_path(spark, "test-questions"), ["question_id"]
    ).replace(gold_questions)


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 unrated answers per day and chain version."""
    log, ratings = read_tables(spark, data_dir, "serving_log", "review_feedback")
    return feedback.sample_for_review(log, ratings)


def predict_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rejection probability for answers since the cutoff, training on earlier ones."""
    tables = read_tables(
        spark, data_dir, "serving_log", "served_passages", "review_feedback"
    )
    return learning.predict_rejections(
        *tables, CUTOFF, new_temp_path(spark, "rejection-model")
    )


def learn_passage_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict relevance probability for each passage served since the cutoff."""
    served, ratings, requests, chunks = read_tables(
        spark,
        data_dir,
        "served_passages",
        "review_feedback",
        "chat_requests",
        "code_chunks",
    )
    questions = get_valid_questions(requests)
    location = new_temp_path(spark, "relevance-model")
    return learning.predict_relevance(
        served, ratings, questions, chunks, CUTOFF, location
    )
