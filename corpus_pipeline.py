"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the data folder. All but the last
return unmodified rows of `documents`, and empty input produces empty output. If `BATCH_SETTING` is
not set on the session, a stage sets it to `BATCH_BYTES` and leaves it in effect for the caller that
writes the result; `run` restores it.

Run with `python corpus_pipeline.py DATA OUTPUT`, or pass the same arguments to spark-submit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from codelore.llm.jaccard_join import drop_near_duplicates
from codelore.llm.language import filter_by_language, fit_language_profiles
from codelore.llm.mixing import cyclic_weights, mix_sources
from codelore.llm.packing import pack_documents
from codelore.llm.queries import PACKING_VOCABULARY, SOURCE_WEIGHTS, read_corpus_table
from codelore.llm.toxicity import fit_toxicity
from codelore.llm.vocabularies import resolve_vocabulary_path
from codelore.operators.materialize import passing_stages
from codelore.operators.skew import spread
from codelore.session import changed_setting, get_session

# A task holds several off-heap copies of each Arrow batch, and tokenizing a batch takes tens of
# times its size. Spark's default is tens of megabytes. Rows over the limit are still passed intact.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the `lang` labels, and drop documents that match none of them.

    Texts that are null or have no letters are dropped. Rows with a null `lang` are classified like
    any other. Duplicate rows each count in training, and are kept or dropped together.
    """
    docs = _prepare_documents(spark, docs)
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents in `labels`, and drop texts classified as toxic.

    Null text is treated as empty. If no document is labeled, all are kept. Duplicate rows count
    once in training, and are kept or dropped together.
    """
    docs = _prepare_documents(spark, docs)
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).keep_clean(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Texts without words and rows with a null id are not grouped. One row is kept per duplicated id.
    """
    return drop_near_duplicates(_prepare_documents(spark, docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight.

    Null is treated as a separate source. Texts without words are dropped. Duplicate rows all count.
    """
    docs = _prepare_documents(spark, docs)
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every row's token ids as segments, each with its sequence and offset within it.

    Duplicate rows are packed once per occurrence, and null text is treated as empty.
    """
    return pack_documents(
        _prepare_documents(spark, docs), resolve_vocabulary_path(PACKING_VOCABULARY)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared folder.

    Only the final stage's files are retained.
    """
    docs, (*upstream_stages, (_, last_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    batch_bytes = spark.conf.get(BATCH_SETTING, None) or BATCH_BYTES
    with changed_setting(spark, BATCH_SETTING, batch_bytes), passing_stages(
        spark
    ) as materialize_result:
        for _, apply_stage in upstream_stages:
            with passing_stages(spark) as materialize_stage:
                docs = materialize_stage(apply_stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cap the size of Arrow batches sent to Python, and repartition small tables across cores."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spread(docs, "doc_id")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.data).write.parquet(options.output)
