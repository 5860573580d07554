"""Jobs that run requests through a chat model and persist the responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from codelore.functions.text import has_words
from codelore.models import ChatModel, Embedder
from codelore.operators import chain
from codelore.operators.chain_steps import build_nested_steps
from codelore.operators.grading import build_grading_prompts, parse_grades
from codelore.operators.monitoring import parse_logged_answers
from codelore.operators.retrieval import (
    DEFAULT_K,
    Retriever,
    approximate_retriever,
    exact_retriever,
)
from codelore.plans.indexing import open_index
from codelore.plans.model_calls import generate_resumably
from codelore.sources.stored_table import StoredTable

ANSWER_COLUMNS = ("request_id", "question", "passages", "answer", "error")
GRADE_COLUMNS = (
    "request_id",
    "judge_id",
    "correctness",
    "passage_use",
    "reason",
    "error",
)


def open_retriever(
    spark: SparkSession,
    location: str,
    embedder: Embedder,
    k: int = DEFAULT_K,
    approximate: bool = False,
) -> Retriever:
    """Return a top-`k` passage retriever over the latest committed version of a stored index."""
    index = open_index(spark, location, embedder)
    return approximate_retriever(index, k) if approximate else exact_retriever(index, k)


def answer_requests(
    requests: DataFrame,
    index_location: str,
    embedder: Embedder,
    model: ChatModel,
    output: str,
    *,
    template: str = chain.TEMPLATE,
    k: int = DEFAULT_K,
    approximate: bool = False,
    resumable: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Answer requests using the stored index, then overwrite and return the table at `output`.

    Each request has a JSON `body` or typed `messages`. Columns in `keep` are passed through to the
    output. Use `approximate` retrieval when both the request set and the index are large; the index
    must be prepared for it. With `resumable` (recommended for hosted models), responses are cached
    incrementally, and a rerun sends only the prompts that have no response or previously failed.
    """
    spark = requests.sparkSession
    retriever = open_retriever(spark, index_location, embedder, k, approximate)
    generator = make_caching_generator(output) if resumable else chain.generate
    answers = chain.answer(requests, retriever, model, template, generator, keep)
    table = StoredTable(spark, output, ["request_id"])
    return table.replace(
        answers.select(*ANSWER_COLUMNS, *keep), model_id=model.model_id
    )


def trace_requests(
    requests: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    output: str,
    template: str = chain.TEMPLATE,
) -> DataFrame:
    """Answer requests once, then persist and return the input and output of every step."""
    trace = chain.trace_answers(
        _with_answers(requests, retriever, model, template), "request"
    )
    return StoredTable(
        requests.sparkSession, output, ["request_id", "step_no"]
    ).replace(trace)


def trace_nested_steps(
    requests: DataFrame,
    index_location: str,
    embedder: Embedder,
    model: ChatModel,
    output: str,
    template: str = chain.TEMPLATE,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Answer requests once using the stored index, then persist and return their nested steps.

    See `build_nested_steps` for the output format.
    """
    retriever = open_retriever(requests.sparkSession, index_location, embedder, k)
    steps = build_nested_steps(
        _with_answers(requests, retriever, model, template), "request"
    )
    table = StoredTable(requests.sparkSession, output, ["request_id", "step_path"])
    return table.replace(steps, model_id=model.model_id)


def rebuild_logged_prompts(
    requests: DataFrame,
    served: DataFrame,
    chunks: DataFrame,
    template: str = chain.TEMPLATE,
) -> DataFrame:
    """Rebuild the passages and messages of each valid request from the log of served passages."""
    questions = chain.with_served_passages(
        chain.get_valid_questions(requests), served, chunks
    )
    prompts = chain.render_prompt(chain.format_context(questions), template)
    return prompts.select("request_id", "passages", "messages")


def judge_answers(
    requests: DataFrame,
    log: DataFrame,
    served: DataFrame,
    chunks: DataFrame,
    judge: ChatModel,
    output: str,
) -> DataFrame:
    """Grade logged answers to valid requests with `judge`, then persist and return the grades.

    Judge responses are cached incrementally, so a rerun does not pay to regrade the same answers.
    """
    answers = (
        parse_logged_answers(log)
        .select("request_id", "answer")
        .where(has_words("answer"))
    )
    qa_pairs = chain.get_valid_questions(requests).join(answers, "request_id")
    prompts = build_grading_prompts(
        chain.with_served_passages(qa_pairs, served, chunks)
    )
    responses = make_caching_generator(output)(
        prompts.select("request_id", "passages", "messages"), judge
    )
    grades = parse_grades(responses).withColumn("judge_id", lit(judge.model_id))
    table = StoredTable(requests.sparkSession, output, ["request_id"])
    return table.replace(grades.select(*GRADE_COLUMNS))


def make_caching_generator(output: str) -> chain.Generator:
    """Return a generator that caches responses under `output` and retries earlier failures."""
    location = f"{output.rstrip('/')}/saved-replies"
    return partial(generate_resumably, location=location, retry_failed=True)


def _with_answers(
    requests: DataFrame, retriever: Retriever, model: ChatModel, template: str
) -> DataFrame:
    """Run the chain, preserving the original input in `request`; `messages` holds the prompt."""
    with_raw_request = requests.withColumn(
        "request", col(chain.get_request_column(requests))
    )
    return chain.answer(with_raw_request, retriever, model, template, keep=["request"])
