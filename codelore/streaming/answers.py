"""Answer chat requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from codelore.models import ChatModel, Embedder
from codelore.operators import chain
from codelore.operators.retrieval import DEFAULT_K, Retriever
from codelore.plans.answering import (
    ANSWER_COLUMNS,
    open_retriever,
    make_caching_generator,
)
from codelore.sources.stored_table import StoredTable
from codelore.streaming.runner import materialize_stream


def answer_stream(
    requests: DataFrame,
    index_location: str,
    embedder: Embedder,
    model: ChatModel,
    location: str,
    checkpoint: str,
    template: str = chain.TEMPLATE,
    k: int = DEFAULT_K,
    approximate: bool = False,
    resumable: bool = False,
) -> DataFrame:
    """Append answers for unanswered requests to the table at `location`, and return the table.

    Each batch uses the latest committed snapshot of the index. If the model fails on a request,
    the error is stored until a later run retries the request and replaces its row. With `resumable`,
    responses are cached as they arrive, so an interrupted batch only makes the remaining calls.
    """
    chain.check_template(template)
    chain_args = (
        model,
        template,
        make_caching_generator(location) if resumable else chain.generate,
    )

    def load_retriever(spark: SparkSession) -> Retriever:
        return open_retriever(spark, index_location, embedder, k, approximate)

    def merge_batch(batch_df: DataFrame) -> None:
        answers_table = StoredTable(batch_df.sparkSession, location, ["request_id"])
        unanswered_df = answers_table.absent(
            batch_df.select("request_id", chain.get_request_column(batch_df))
        )
        answered_df = chain.answer(
            unanswered_df, load_retriever(batch_df.sparkSession), *chain_args
        )
        answers_table.append(answered_df.select(*ANSWER_COLUMNS))

    target_table = StoredTable(requests.sparkSession, location)
    if target_table.exists:
        failed_df = (
            target_table.read()
            .select("request_id", "question", "error")
            .dropna()
            .drop("error")
        )
        if not failed_df.isEmpty():
            retried_df = chain.answer_questions(
                failed_df, load_retriever(target_table.spark), *chain_args
            )
            target_table.upsert(retried_df.select(*ANSWER_COLUMNS))
    return materialize_stream(requests, merge_batch, location, checkpoint)
