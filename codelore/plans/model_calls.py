"""Checkpoint slow or paid model calls so that a restarted job never recomputes a saved result."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, to_json

from codelore.functions.text import text_hash
from codelore.models import ChatModel, Embedder
from codelore.operators.chain import generate
from codelore.operators.index import embed_text
from codelore.operators.materialize import materialize, measure, portions
from codelore.operators.skew import skew_lookup_join
from codelore.session import limit
from codelore.sources.stored_table import StoredTable


def embed_resumably(
    rows: DataFrame, text: str, embedder: Embedder, *, location: str
) -> DataFrame:
    """Run `embed_text`, caching each distinct text's vector in the table at `location`.

    The table also records the `refusal` for each text that the embedder rejected.
    """
    hashed = rows.withColumn("text_hash", text_hash(coalesce(text, lit(""))))
    vectors = _compute_missing_results(
        StoredTable(rows.sparkSession, location, ["text_hash"]),
        hashed.select("text_hash", text),
        lambda batch: embed_text(batch, text, embedder, with_refusal=True).drop(text),
        embedder.embedder_id,
    )
    return skew_lookup_join(hashed, vectors, ["text_hash"]).select(
        *rows.columns, "embedding"
    )


def generate_resumably(
    prompts: DataFrame, model: ChatModel, *, location: str, retry_failed: bool = False
) -> DataFrame:
    """Run `generate`, caching each distinct prompt's result in the table at `location`.

    Cached failures are retried only if `retry_failed` is set.
    """
    input_columns = (
        ["messages", "passages.text"] if "passages" in prompts.columns else ["messages"]
    )
    hashed = materialize(
        prompts.withColumn("prompt_hash", text_hash(to_json(struct(*input_columns))))
    )
    replies = _compute_missing_results(
        StoredTable(prompts.sparkSession, location, ["prompt_hash"]),
        hashed,
        lambda batch: generate(batch, model).select("prompt_hash", "reply", "error"),
        model.model_id,
        final=isnull("error") if retry_failed else None,
    )
    return skew_lookup_join(hashed, replies, ["prompt_hash"]).drop("prompt_hash")


def _compute_missing_results(
    results: StoredTable,
    inputs: DataFrame,
    call_model: Callable[[DataFrame], DataFrame],
    model_id: str,
    final: Column | None = None,
) -> DataFrame:
    """Call the model for keys in `inputs` that have no final result, saving after each batch."""
    spark = results.spark
    if results.properties.get("model_id", model_id) != model_id:
        raise ValueError(
            f"{results.location} holds results of {results.properties['model_id']}"
        )
    inputs = inputs.dropDuplicates(results.key)
    if results.exists:
        completed = results.read() if final is None else results.read().where(final)
        inputs = inputs.join(completed, results.key, "left_anti")
    pending = measure(inputs)
    num_batches = math.ceil(pending.rows / limit(spark, "modelRowsPerSave"))
    save = results.append if final is None else results.upsert
    for batch in portions(pending.df, results.key, num_batches):
        # Model calls are slow relative to their input size, so repartition across all cores.
        repartitioned = batch.repartition(
            spark.sparkContext.defaultParallelism, *results.key
        )
        save(call_model(repartitioned), model_id=model_id)
    return results.read()
