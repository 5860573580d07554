"""Line-level deduplication of boilerplate such as footers and licence notices.

Texts are split on newlines. A line's key is the line with ASCII whitespace trimmed and ASCII
letters lowercased. Lines with a common key, as defined by `LineDedupConfig`, are kept only in the
largest doc_id that contains them. Keys are compared by 128-bit hashes persisted by `line_runs`, so
a corpus can grow incrementally without rereading earlier text.

A null text is treated as empty and has one empty line. Rows with the same doc_id count as one
document. Rows with a null doc_id also count as one, with the smallest id. Each text is loaded in
full, so a few copies of it must fit in task memory. Other columns are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from codelore.llm.batches import concat_ranges, text_slices
from codelore.llm.line_runs import LineDedupConfig, LineRunStore
from codelore.operators.materialize import measure_staged, stage
from codelore.operators.skew import skew_lookup_join, choose_partition_count
from codelore.session import new_temp_path
from codelore.streaming.runner import run_batches

_ASCII_SPACE = " \t\n\v\f\r"
_NULL_ID = -(2**63)


def dedup_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    location: str | None = None,
    batches: int = 4,
) -> DataFrame:
    """Add `docs` to the run store at `location`, then remove common lines from their texts.

    Returns one row per input row (none for empty input) with doc_id, the remaining `text`, the
    original n_lines, and `dropped`, the sorted zero-based numbers of the removed lines.

    Without a `location`, a new store is created. With one, documents from earlier calls also count;
    use `remove_common_lines` to update their texts. `batches` sets how many batches the lines are
    ingested in, which bounds the size of each shuffle without affecting the result.
    """
    if batches < 1:
        raise ValueError(f"there must be at least 1 batch, not {batches}")
    spark = docs.sparkSession
    if location:
        store = LineRunStore(spark, location, config)
    else:
        store = LineRunStore(
            spark,
            new_temp_path(spark, "lines"),
            config,
            buckets=choose_partition_count(docs),
        )
    occurrences = stage(extract_line_occurrences(docs, config.min_chars))
    for batch_id in range(batches):
        store.add(occurrences.where(pmod(xxhash64("doc_id"), batches) == batch_id))
    return _strip_common_lines(docs, occurrences, store)


def record_line_stream(
    docs: DataFrame,
    location: str,
    checkpoint: str,
    config: LineDedupConfig = LineDedupConfig(),
) -> LineRunStore:
    """Add each unprocessed micro-batch of `docs` to the store at `location` and return the store.

    Replaying a batch after a restart is idempotent because its entries are already stored. Texts
    are not cleaned here, since a later batch can still make a line common or change which document
    retains it. Pass the store to `remove_common_lines` when the corpus is needed.
    """
    spark = docs.sparkSession

    def add_batch(batch: DataFrame) -> None:
        LineRunStore(batch.sparkSession, location, config).add(
            extract_line_occurrences(batch, config.min_chars)
        )

    run_batches(docs, checkpoint, add_batch)
    return LineRunStore(spark, location, config)


def remove_common_lines(docs: DataFrame, store: LineRunStore) -> DataFrame:
    """Remove common lines as `dedup_lines` does, using `store` without updating it."""
    return _strip_common_lines(
        docs, stage(extract_line_occurrences(docs, store.rule.min_chars)), store
    )


def extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, version, line_no and the hash `line` for each key of at least `min_chars`."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _ASCII_SPACE))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_chars
            )
            key_bytes = (
                keys.take(eligible_indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = pa.array(map(xxhash.xxh3_128_digest, key_bytes), pa.binary())
            line_numbers = concat_ranges(0, lines.value_lengths().to_numpy())[
                eligible_indices
            ].astype(np.int32)
            doc_keys = batch.drop_columns("text").take(
                lines.value_parent_indices().take(eligible_indices)
            )
            yield doc_keys.append_column(
                "line_no", pa.array(line_numbers)
            ).append_column("line", hashes)

    schema = "doc_id long, version long, line_no int, line binary"
    return docs.select(*_doc_version_columns()).mapInArrow(hash_lines, schema)


def _doc_version_columns() -> list[Column]:
    """Return non-null id and text columns, and a `version` hash to distinguish an id's texts."""
    text = coalesce("text", lit(""))
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return [doc_id.alias("doc_id"), xxhash64(text).alias("version"), text.alias("text")]


def _strip_common_lines(
    docs: DataFrame, occurrences: DataFrame, store: LineRunStore
) -> DataFrame:
    """Remove common lines, aggregating only line numbers so individual lines are never shuffled."""
    common_occurrences = skew_lookup_join(
        occurrences, measure_staged(store.common_lines()), ["line"]
    )
    duplicates = common_occurrences.where(col("doc_id") != col("keeper")).groupBy(
        "doc_id", "version"
    )
    duplicates = measure_staged(
        duplicates.agg(sort_array(collect_set("line_no")).alias("dropped"))
    )
    texts = docs.select(col("doc_id").alias("given_id"), *_doc_version_columns())
    texts = skew_lookup_join(texts, duplicates, ["doc_id", "version"], "left")
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    return texts.withColumn("lines", split("text", "\n")).select(
        col("given_id").alias("doc_id"),
        when(isnull("dropped"), col("text")).otherwise(cleaned_text).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
