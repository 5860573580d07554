"""Queries that run the answering chain, or its individual steps, on all requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, size, struct, transform

from codelore.models import ExtractiveModel
from codelore.models.configured import get_chat_model, get_embedder
from codelore.operators import chain
from codelore.operators.monitoring import parse_logged_answers
from codelore.operators.retrieval import exact_retriever
from codelore.operators.skew import spread
from codelore.plans import answering
from codelore.plans.assistant import AssistantSettings, run_assistant
from codelore.plans.corrections import answer_with_corrections
from codelore.plans.indexing import create_index
from codelore.plans.ingest import build_numbered_chunks, texts_as_documents
from codelore.plans.model_calls import generate_resumably
from codelore.queries.defaults import (
    CHAT_MODEL,
    EMBEDDER,
    read_deployed_chunks,
    build_deployed_index,
    get_notebook_paths,
    row_nos,
    store_deployed_index,
)
from codelore.session import new_temp_path
from codelore.sources.tables import (
    new_temp_table_name,
    read_table,
    read_tables,
    table_path,
)

_LOGGED_PROMPT_TABLES = ("chat_requests", "served_passages", "code_chunks")


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat request from the three nearest chunks in the stored index."""
    index_path = store_deployed_index(spark, data_dir)
    output_path = new_temp_path(spark, "answers")
    requests = _read_requests(spark, data_dir)
    stored = answering.answer_requests(
        requests, index_path, EMBEDDER, CHAT_MODEL, output_path
    )
    answers = chain.format_context(stored)
    return answers.select(
        "request_id", "question", row_nos(), "context", "answer", "error"
    )


def answer_requests_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat request from three chunks found by approximate posting list search."""
    index_path = store_deployed_index(spark, data_dir, approximate=True)
    output_path = new_temp_path(spark, "answers")
    answers = answering.answer_requests(
        _read_requests(spark, data_dir),
        index_path,
        EMBEDDER,
        CHAT_MODEL,
        output_path,
        approximate=True,
    )
    scores = col("passages.score").alias("scores")
    return answers.select("request_id", row_nos(), scores, "answer", "error")


def answer_with_hosted_model(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Answer every chat request with the configured models; model_id identifies the chat model.

    Results are saved incrementally, so passing the `run_dir` of an interrupted run resumes it.
    """
    run_dir = run_dir or new_temp_path(spark, "hosted-answers")
    embedder = get_embedder(spark)
    model = get_chat_model(spark)
    index_path = f"{run_dir}/index"
    requests = _read_requests(spark, data_dir)
    create_index(read_deployed_chunks(spark, data_dir), index_path, embedder)
    answers = answering.answer_requests(
        requests, index_path, embedder, model, f"{run_dir}/answers", resumable=True
    )
    model_id = lit(model.model_id).alias("model_id")
    return answers.select(
        "request_id", "question", row_nos(), model_id, "answer", "error"
    )


def answer_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each conversation from the prose documents, keeping all passage columns."""

    def to_chunk_struct(passage: Column) -> Column:
        return struct(
            passage["id"].alias("row_no"),
            passage["metadata"]["file_name"].alias("file_name"),
            passage["doc_uri"].alias("file_path"),
            passage["metadata"]["chunk_no"].alias("chunk_no"),
            passage["text"].alias("chunk_text"),
        )

    requests = _read_conversation_requests(spark, data_dir).withColumn(
        "turns", size("messages")
    )
    index_path = _store_prose_index(spark, data_dir)
    output_path = new_temp_path(spark, "answers")
    chain_args = index_path, EMBEDDER, CHAT_MODEL, output_path
    return answering.answer_requests(requests, *chain_args, keep=["turns"]).select(
        col("request_id").alias("conv_id"),
        col("turns").cast("long").alias("message_count"),
        "question",
        transform("passages", to_chunk_struct).alias("passages"),
        "answer",
        "error",
    )


def corrections_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add reviewer corrections to the index and answer every rejected request again."""
    answers = answer_with_corrections(
        *read_tables(
            spark, data_dir, "chat_requests", "review_feedback", "code_chunks"
        ),
        store_deployed_index(spark, data_dir),
        EMBEDDER,
        CHAT_MODEL,
        new_temp_table_name(spark, "corrected_chunks"),
        new_temp_path(spark, "answers"),
    )
    doc_uris = col("passages.doc_uri").alias("doc_uris")
    return answers.select("request_id", row_nos(), doc_uris, "answer", "own_correction")


def codebase_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and index the raw notebooks, then answer every evaluation question with sources."""
    run_dir = new_temp_path(spark, "assistant")
    settings = AssistantSettings(
        *get_notebook_paths(data_dir),
        questions_path=table_path(data_dir, "eval_questions"),
        chunk_table=new_temp_table_name(spark, "chunks"),
        index_location=f"{run_dir}/index",
        answers_location=f"{run_dir}/answers",
        embedder=EMBEDDER,
        model=CHAT_MODEL,
    )
    answers = run_assistant(spark, settings, run_id="first")
    doc_uris = col("passages.doc_uri").alias("doc_uris")
    return answers.select("question_id", row_nos(), doc_uris, "answer")


def answer_without_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat request with an empty context, as a baseline."""
    return chain.answer_without_context(
        _read_requests(spark, data_dir), CHAT_MODEL
    ).select(
        "request_id",
        col("messages")[0]["content"].alias("system_message"),
        col("messages")[1]["content"].alias("user_message"),
        "answer",
        "error",
    )


def trace_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat request and store the input and output of each step."""
    retriever = exact_retriever(build_deployed_index(spark, data_dir))
    output_path = new_temp_path(spark, "trace")
    return answering.trace_requests(
        _read_requests(spark, data_dir), retriever, CHAT_MODEL, output_path
    )


def trace_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each conversation and store the chain's nested steps, with results and failures."""
    chain_args = (
        _store_prose_index(spark, data_dir),
        EMBEDDER,
        CHAT_MODEL,
        new_temp_path(spark, "trace"),
    )
    steps = answering.trace_nested_steps(
        _read_conversation_requests(spark, data_dir), *chain_args
    )
    steps = steps.withColumnsRenamed({"request_id": "conv_id", "request": "messages"})
    return steps.select(
        "conv_id", "step_path", "span_status", "step_output", "messages"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw request and return its question or validation error."""
    return chain.validate_requests(_read_requests(spark, data_dir)).drop("body")


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last message of each conversation from a table with one row per turn."""
    return chain.get_last_turns(read_table(spark, data_dir, "conversations"))


def format_served_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the context that the deployed chain served for each request."""
    requests, served, chunks = read_tables(spark, data_dir, *_LOGGED_PROMPT_TABLES)
    with_passages = chain.with_served_passages(
        requests.select("request_id").distinct(), served, chunks
    )
    passage_count = size("passages").cast("long").alias("passages")
    return chain.format_context(with_passages).select(
        "request_id", passage_count, "context"
    )


def render_prompts(
    spark: SparkSession, data_dir: str, template: str = chain.TEMPLATE
) -> DataFrame:
    """Build the two-message prompt for each valid request from its served passages."""
    prompts = answering.rebuild_logged_prompts(
        *read_tables(spark, data_dir, *_LOGGED_PROMPT_TABLES), template
    )
    return prompts.drop("passages")


def generate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store replies to the logged prompts, recording errors for overlong questions."""
    prompts = answering.rebuild_logged_prompts(
        *read_tables(spark, data_dir, *_LOGGED_PROMPT_TABLES)
    )
    model = ExtractiveModel(max_question_words=1000)
    return generate_resumably(
        prompts, model, location=new_temp_path(spark, "replies")
    ).select(
        "request_id",
        col("reply.role").alias("reply_role"),
        col("reply.content").alias("reply_content"),
        "error",
    )


def parse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged JSON reply into its text, finish reason and token counts."""
    return parse_logged_answers(
        read_table(spark, data_dir, "serving_log").select("request_id", "reply")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_requests").select("request_id", "body")


def _read_conversation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.conversations_to_requests(read_table(spark, data_dir, "conversations"))


def _store_prose_index(spark: SparkSession, data_dir: str) -> str:
    texts = spread(read_table(spark, data_dir, "documents"))
    location = new_temp_path(spark, "prose")
    documents = texts_as_documents(texts, concat(lit("doc_"), "doc_id"), "text")
    create_index(build_numbered_chunks(documents), location, EMBEDDER)
    return location
