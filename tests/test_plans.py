"""Tests for the physical plan properties that large-scale jobs depend on."""

import pytest
from pyspark.sql import DataFrame

from codelore.operators import chunking, materialize, neighbours
from codelore.queries import answering, feedback, ingest, search
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import read_table
from tests.building import make_df
from tests.comparing import data_dir


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return data_dir("sf0.001")


@pytest.fixture
def checkpointed(monkeypatch):
    """Capture the plan of each DataFrame materialized, or staged by a search, during a test."""
    plans = []
    original_materialize = materialize.materialize

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        materialize, "materialize", lambda df: original_materialize(record_plan(df))
    )
    monkeypatch.setattr(
        neighbours,
        "stage_all",
        lambda dfs: materialize.stage_all(map(record_plan, dfs)),
    )
    return plans


def test_chunking_splits_each_text_once_in_jvm_without_shuffle(spark, folder):
    plan = get_executed_plan(
        chunking.chunk_documents(read_table(spark, folder, "documents"), "text")
    )
    assert plan.count("split(") == 1 and "Python" not in plan and "Exchange" not in plan


def test_manifest_prunes_content_column(spark, folder):
    assert "content" not in get_executed_plan(ingest.source_manifest(spark, folder))


def test_document_filter_is_pushed_down_to_scan(spark, folder):
    assert "EqualTo(file_no,3)" in get_executed_plan(
        ingest.document_chunks(spark, folder, 3)
    )


def test_request_body_is_parsed_once_despite_downstream_filter(spark, folder):
    assert (
        get_executed_plan(answering.render_prompts(spark, folder)).count("parseJson")
        == 1
    )


def test_stratified_sample_applies_group_limit_before_shuffle(spark, folder):
    assert "row_number(), 20, Partial" in get_executed_plan(
        feedback.sample_for_review(spark, folder)
    )


def test_key_lookup_pushes_down_lower_bound_for_data_skipping(spark, folder, location):
    table = StoredTable(spark, location, ["id"])
    table.replace(spark.range(100))
    recent_df = table.rows_for(make_df(spark, "id long", [(90,), (95,)]))
    assert "GreaterThanOrEqual(id,90)" in get_executed_plan(recent_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_search_avoids_cross_join_and_applies_partial_top_k(
    spark, folder, checkpointed, configure, broadcast_bytes
):
    configure({"broadcastBytes": broadcast_bytes})
    search.retrieve_by_vector(spark, folder)
    plans = "\n".join(checkpointed)
    assert "row_number(), 3, Partial" in plans
    assert "CartesianProduct" not in plans and "NestedLoop" not in plans


def test_inputs_above_threshold_are_not_broadcast(
    spark, folder, checkpointed, configure
):
    configure({"broadcastBytes": 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    plans = "\n".join(
        [get_executed_plan(search.retrieve_passages(spark, folder)), *checkpointed]
    )
    assert "MapInArrow" in plans and "Broadcast" not in plans
