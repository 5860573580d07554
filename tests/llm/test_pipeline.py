"""End-to-end pipeline tests on a synthetic corpus with duplicates, toxic texts and edge cases."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from codelore.llm.batches import row_slices, text_slices
from codelore.operators.materialize import stage
from tests.building import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, table
from tests.measuring import measure_released_memory_fraction


@pytest.fixture(autouse=True)
def default_batches(spark):
    yield
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: prose(rng, 120) for n in range(100)} | {None: prose(rng, 20_000)}
    toxic = {
        n: f"{prose(rng, 50)} stupid {prose(rng, 9)} idiot" for n in range(100, 130)
    }
    duplicates = {200: clean[1], 201: f"{clean[1]} tako", 202: clean[2].upper()}
    no_language = {300: None, 301: "", 302: "12 34"}
    rows = [
        (n, text, rng.choice(["aa", None]), rng.choice(["x", "y", None]))
        for n, text in (clean | toxic | duplicates | no_language).items()
    ]
    labels = [(n, int(n in toxic)) for n in range(0, 130, 2)]
    corpus_dir = write_corpus(spark, tmp_path, rows + rows[:1], labels)

    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    id_counts = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(apply_stage(spark, docs_df, corpus_dir))
        doc_level_df = docs_df.where("piece = 0") if name == "packing" else docs_df
        id_counts[name] = Counter(row.doc_id for row in doc_level_df.collect())
    assert id_counts["language_id"] == Counter([0, *clean, *toxic, *duplicates])
    assert id_counts["toxicity"] == Counter([0, *clean, *duplicates])
    assert id_counts["near_duplicates"] == Counter([*clean])
    assert (
        id_counts["source_mix"].keys() < clean.keys()
        and 1 < max(id_counts["source_mix"].values()) <= 3
    )
    assert id_counts["packing"] == id_counts["source_mix"]


def test_empty_corpus_passes_all_stages(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [])
    ).collect()
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None


def test_stage_limits_batch_size_without_splitting_oversized_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    corpus_pipeline.pack_sequences(spark, table(spark, DOCUMENT_SCHEMA, []), "")
    max_bytes = corpus_pipeline.BATCH_BYTES
    length_expr = f"if(id = 2000, {3 * max_bytes}, 8000)"
    texts_df = spark.range(0, 2001, numPartitions=1).selectExpr(
        f"repeat('a', {length_expr})"
    )
    *regular_sizes, last_size = (
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert max(regular_sizes) < 1.1 * max_bytes and last_size >= 3 * max_bytes


def test_stage_preserves_session_batch_size(spark):
    spark.conf.set(corpus_pipeline.BATCH_SETTING, "32m")
    corpus_pipeline.pack_sequences(spark, table(spark, DOCUMENT_SCHEMA, []), "")
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == "32m"


@pytest.mark.parametrize("slices", [text_slices, row_slices])
def test_stage_releases_memory_freed_by_earlier_stages(slices):
    batch = pa.record_batch({"text": ["some words"]})
    assert measure_released_memory_fraction(lambda: list(slices([batch], 100))) > 0.7
