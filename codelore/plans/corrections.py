"""Feedback loop that indexes human corrections so that later answers can cite them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, exists, lit

from codelore.models import ChatModel, Embedder
from codelore.operators import chain
from codelore.operators.chunking import (
    MAX_WORDS,
    build_chunk_table,
    chunk_words,
    number_documents,
)
from codelore.operators.feedback import get_corrected_questions, summarize_feedback
from codelore.operators.materialize import materialize, stage
from codelore.operators.retrieval import (
    exact_retriever,
    join_question_results,
    text_key,
)
from codelore.plans.answering import ANSWER_COLUMNS
from codelore.plans.refresh import sync_from_table
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import conform_chunks, write_chunk_table

CORRECTIONS_FOLDER = "/corrections/"


def answer_with_corrections(
    requests: DataFrame,
    feedback: DataFrame,
    chunks: DataFrame,
    index_location: str,
    embedder: Embedder,
    model: ChatModel,
    table_name: str,
    output: str,
    template: str = chain.TEMPLATE,
) -> DataFrame:
    """Add active corrections to `chunks`, sync the index, and regenerate rejected answers.

    The combined chunks are written to the catalog table `table_name`, and the index syncs from it
    through a change feed under `index_location`. The table is rebuilt from `chunks` on every run,
    so superseded or withdrawn corrections leave no stale rows. The answers overwrite the table at
    `output`; own_correction indicates whether an answer cites the correction for its own question.
    """
    spark = requests.sparkSession
    chunks = conform_chunks(chunks)
    questions = materialize(chain.get_valid_questions(requests))
    documents = build_correction_documents(
        get_corrected_questions(questions, feedback), chunks
    )
    write_chunk_table(chunks.unionByName(build_chunk_table(documents)), table_name)
    index = sync_from_table(
        spark, table_name, f"{index_location}/feed", index_location, embedder
    )

    rejected = summarize_feedback(feedback).where(col("rejections") > col("approvals"))
    chunk_ranges = documents.select("question", "first_row_no", "chunk_count")
    chunk_ranges = chunk_ranges.withColumn("text_key", text_key("question"))
    retry_questions = materialize(
        join_question_results(
            questions.join(rejected, "request_id", "left_semi"), chunk_ranges
        )
    )
    answers = chain.answer_questions(
        retry_questions, exact_retriever(index), model, template
    )
    cites_own_correction = coalesce(
        exists("passages.id", _is_document_chunk), lit(False)
    )
    answers = answers.select(
        *ANSWER_COLUMNS, cites_own_correction.alias("own_correction")
    )
    return StoredTable(spark, output, ["request_id"]).replace(
        answers, model_id=model.model_id
    )


def build_correction_documents(
    corrections: DataFrame, chunks: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Chunk each question and its expert_reply as one document, numbered after all of `chunks`."""
    file_name = col("question_id").cast("string")
    documents = corrections.select(
        "question_id",
        "question",
        file_name.alias("file_name"),
        concat(lit(CORRECTIONS_FOLDER), file_name).alias("file_path"),
        concat_ws("\n", "question", "expert_reply").alias("file_text"),
    )
    chunked = stage(chunk_words(documents, "file_text", max_words).drop("file_text"))
    numbered = number_documents(
        chunked, ["question_id"], first_row_no=col("chunk_count")
    )
    max_ids = chunks.agg(F.max("file_no"), F.max("row_no")).first()
    return numbered.withColumns(
        {
            id_col: col(id_col) + (0 if max_id is None else max_id + 1)
            for id_col, max_id in zip(("file_no", "first_row_no"), max_ids)
        }
    )


def _is_document_chunk(row_no: Column) -> Column:
    first_row_no = col("first_row_no")
    return (row_no >= first_row_no) & (row_no < first_row_no + col("chunk_count"))
