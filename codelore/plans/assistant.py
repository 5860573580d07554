"""Resumable end-to-end pipeline from raw notebooks to answers."""

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from codelore.models import ChatModel, Embedder, ExtractiveModel, HashEmbedder
from codelore.operators import chain
from codelore.operators.chunking import MAX_WORDS
from codelore.operators.notebooks import EXCLUDED_NAMES
from codelore.operators.retrieval import DEFAULT_K
from codelore.operators.skew import spread
from codelore.plans.answering import open_retriever
from codelore.plans.indexing import create_index
from codelore.plans.ingest import ingest_codebase
from codelore.schemas import conform_to_schema
from codelore.sources.records import RecordLog
from codelore.sources.stored_table import StoredTable

_QUESTION_COLUMNS = {"question_id": "bigint", "question": "string"}


@dataclass(frozen=True)
class AssistantSettings:
    """Input and output locations, models and chain settings for the pipeline."""

    entries_path: str
    exports_path: str
    questions_path: str
    chunk_table: str
    index_location: str
    answers_location: str
    embedder: Embedder = HashEmbedder()
    model: ChatModel = ExtractiveModel()
    template: str = chain.TEMPLATE
    excluded: tuple[str, ...] = EXCLUDED_NAMES
    max_words: int = MAX_WORDS
    k: int = DEFAULT_K
    approximate: bool = False

    def describe(self) -> dict[str, str]:
        """Return the settings as strings, with each model represented by its ID."""
        serialized = {
            field.name: str(getattr(self, field.name)) for field in fields(self)
        }
        return {
            **serialized,
            "embedder": self.embedder.embedder_id,
            "model": self.model.model_id,
        }


def run_assistant(
    spark: SparkSession, settings: AssistantSettings, run_id: str
) -> DataFrame:
    """Run the ingest, index and answer stages, and return the stored answers with their passages.

    If `run_id` and settings match the previous run, the pipeline resumes after its last completed
    stage. Otherwise it starts from the beginning.
    """
    chain.check_template(settings.template)
    progress_log = RecordLog(spark, f"{settings.answers_location}/progress")
    run_config = {"run_id": run_id, **settings.describe()}
    sequence_no, checkpoint = progress_log.newest()
    completed_stages = (
        checkpoint["finished"] if checkpoint and checkpoint["run"] == run_config else []
    )
    for name, stage in _STAGES.items():
        if name not in completed_stages:
            stage(spark, settings)
            sequence_no = sequence_no + 1
            completed_stages = [*completed_stages, name]
            progress_log.write(
                sequence_no, {"run": run_config, "finished": completed_stages}
            )
    return StoredTable(spark, settings.answers_location).read()


def _run_ingest_stage(spark: SparkSession, settings: AssistantSettings) -> None:
    ingest_codebase(
        spark,
        settings.entries_path,
        settings.exports_path,
        settings.chunk_table,
        excluded=settings.excluded,
        max_words=settings.max_words,
    )


def _run_index_stage(spark: SparkSession, settings: AssistantSettings) -> None:
    chunks = spread(spark.table(settings.chunk_table))
    location = settings.index_location
    embedder = settings.embedder
    create_index(chunks, location, embedder, approximate=settings.approximate)


def _run_answer_stage(spark: SparkSession, settings: AssistantSettings) -> None:
    questions = conform_to_schema(
        spark.read.parquet(settings.questions_path), _QUESTION_COLUMNS, "questions"
    )
    retriever = open_retriever(
        spark,
        settings.index_location,
        settings.embedder,
        settings.k,
        settings.approximate,
    )
    answers = chain.answer_questions(
        questions, retriever, settings.model, settings.template
    )
    table = StoredTable(spark, settings.answers_location, ["question_id"])
    table.replace(answers.drop("context", "messages"), model_id=settings.model.model_id)


_STAGES: dict[str, Callable[[SparkSession, AssistantSettings], None]] = {
    "ingest": _run_ingest_stage,
    "index": _run_index_stage,
    "answer": _run_answer_stage,
}
