"""Queries that evaluate retrieval and answer quality."""

from pyspark.sql import DataFrame, SparkSession

from codelore.models import HashEmbedder
from codelore.models.configured import get_judge
from codelore.operators import evaluation
from codelore.operators.changes import apply_changes
from codelore.operators.grading import calibrate_grades
from codelore.operators.index import build_transient_index
from codelore.operators.lineage import summarize_table_usage
from codelore.operators.materialize import materialize
from codelore.operators.monitoring import parse_logged_answers
from codelore.operators.retrieval import (
    DEFAULT_K,
    exact_retriever,
    retrieve,
    with_passages,
)
from codelore.plans import answering, learning
from codelore.queries.defaults import (
    CHAT_MODEL,
    EMBEDDER,
    read_deployed_chunks,
    build_deployed_index,
)
from codelore.session import new_temp_path
from codelore.sources.tables import read_table, read_tables

K_VALUES = (1, 3, 5, 10, 20)
CHUNK_SIZES = (50, 100, 200, 400)
EMBEDDING_DIMS = (64, 256, 1024)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each evaluation question's top three hits against the expert-labelled documents."""
    return evaluation.evaluate_retrieval(
        _retrieve_eval_passages(spark, data_dir, DEFAULT_K)
    )


def evaluate_usage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a usage search for each table retrieves the notebooks that reference it."""
    usage = summarize_table_usage(read_deployed_chunks(spark, data_dir))
    return evaluation.evaluate_usage_search(
        usage, exact_retriever(build_deployed_index(spark, data_dir))
    )


def retrieval_quality_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval quality at several values of k, using a single search."""
    return evaluation.evaluate_quality_by_k(
        _retrieve_eval_passages(spark, data_dir, max(K_VALUES)), K_VALUES
    )


def compare_chunk_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval quality with the codebase rechunked at several chunk sizes."""
    questions = _read_eval_questions(spark, data_dir)
    chunks = read_deployed_chunks(spark, data_dir)
    return evaluation.compare_chunk_sizes(questions, chunks, EMBEDDER, CHUNK_SIZES)


def compare_embedders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval quality for hashing embedders of different dimensions."""
    questions = _read_eval_questions(spark, data_dir)
    chunks = read_deployed_chunks(spark, data_dir)
    embedders = [HashEmbedder(dim) for dim in EMBEDDING_DIMS]
    return evaluation.compare_embedders(questions, chunks, embedders).drop(
        "embedder_id"
    )


def evaluate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score answers with and without retrieval against the expert reference answers."""
    retriever = exact_retriever(build_deployed_index(spark, data_dir))
    return evaluation.evaluate_answers(
        _read_eval_questions(spark, data_dir), retriever, CHAT_MODEL
    )


def retrieval_shift_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluation question's hits before and after applying the change feed."""
    feed = read_table(spark, data_dir, "chunk_feed")
    synced_chunks = materialize(
        apply_changes(read_deployed_chunks(spark, data_dir), feed)
    )
    return evaluation.compare_index_versions(
        _read_eval_questions(spark, data_dir),
        old=exact_retriever(build_deployed_index(spark, data_dir)),
        new=exact_retriever(build_transient_index(synced_chunks, EMBEDDER)),
    )


def answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each logged answer is grounded in its passages, to spot hallucinations."""
    log, served, chunks = read_tables(
        spark, data_dir, "serving_log", "served_passages", "code_chunks"
    )
    return evaluation.answer_grounding(parse_logged_answers(log), served, chunks)


def fit_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an embedder on the chunks, save it, and retrieve hits for the evaluation questions."""
    chunks = read_deployed_chunks(spark, data_dir)
    index = build_transient_index(
        chunks, learning.fit_embedder(chunks, new_temp_path(spark, "embedder"))
    )
    hits = retrieve(_read_eval_questions(spark, data_dir), index, columns=["file_path"])
    return hits.select("question_id", "hit_rank", "row_no", "file_path", "score")


def judge_answers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Grade every logged answer from 1 to 5 with the configured judge, recorded in judge_id."""
    tables = read_tables(
        spark,
        data_dir,
        "chat_requests",
        "serving_log",
        "served_passages",
        "code_chunks",
    )
    output_path = location or new_temp_path(spark, "grades")
    return answering.judge_answers(*tables, get_judge(spark), output_path)


def calibrate_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate judge grades against human verdicts and estimate each version's approval rate."""
    log, feedback = read_tables(spark, data_dir, "serving_log", "review_feedback")
    report = calibrate_grades(judge_answers(spark, data_dir), log, feedback)
    return report.withColumnRenamed("passage_use_auc", "groundedness_auc")


def _read_eval_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_questions")


def _retrieve_eval_passages(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    questions = evaluation.filter_labelled(_read_eval_questions(spark, data_dir))
    return with_passages(
        questions, exact_retriever(build_deployed_index(spark, data_dir), k)
    )
