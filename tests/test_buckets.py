"""Tests for reading and writing bucketed directories."""

from codelore.sources.buckets import read_buckets, use_bucket_sort_order, write_buckets
from tests.building import collect_sorted_tuples
from tests.measuring import work_done


def test_bucketed_join_avoids_shuffle_and_sort_and_leaves_no_catalog_tables(
    spark, tmp_path
):
    def make_bucketed_df(name: str, step: int):
        path = str(tmp_path / name)
        write_buckets(spark.range(0, 30, step).repartition(3, "id"), path, "id", 3)
        return read_buckets(spark, path, "id long", "id", 3)

    joined = make_bucketed_df("it's even", 2).join(
        make_bucketed_df("by five", 5).hint("merge"), "id"
    )
    with use_bucket_sort_order(spark), work_done(spark) as metrics:
        assert sorted(joined.collect()) == [(0,), (10,), (20,)]
    assert metrics["inputRecords"] > 0 and metrics["shuffleWriteRecords"] == 0
    assert "Sort [" not in joined._jdf.queryExecution().executedPlan().toString()
    assert not collect_sorted_tuples(spark.sql("SHOW TABLES LIKE 'codelore_buckets*'"))
