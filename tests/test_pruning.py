"""Tests comparing exact branch-and-bound search with brute-force search and a full scan."""

import numpy as np
import pytest

from codelore.operators.index import select_valid_vectors
from codelore.operators.matrices import to_matrix, unit_rows
from codelore.operators.pruning import (
    iter_candidate_cell_masks,
    retrieve_pruned,
    with_score_floors,
)
from codelore.operators.retrieval import similarity_search
from codelore.plans.cell_store import CellStore
from codelore.plans.indexing import create_index, prepare_approximate_search
from codelore.sources.tables import read_tables
from tests.building import TopicEmbedder, make_df, collect_sorted_tuples
from tests.comparing import data_dir
from tests.measuring import work_done
from tests.test_neighbours import brute_force_search, make_random_queries_and_items


@pytest.mark.parametrize("k, tile_bytes", [(1, 2000), (8, 1 << 20)])
def test_pruned_search_matches_brute_force_with_ties_zero_vectors_and_multiple_spaces(
    spark, location, configure, k, tile_bytes
):
    configure({"tileBytes": tile_bytes})
    queries, items = make_random_queries_and_items(3, 60, 400)
    for n, row in enumerate(queries + items):
        row["space"] = 10 * len(row["embedding"]) + (n % 59 == 0)
        row |= {"k": k, "spaces": [row["space"]], "as_of": 1}
    vector_schema = "embedding array<float>, space long"
    index = CellStore(spark, location).build(
        make_df(spark, f"row_no long, {vector_schema}", items)
    )
    queries_df = make_df(
        spark, f"query long, {vector_schema}", [*queries, (99, [1.0], 5)]
    )
    actual = collect_sorted_tuples(
        retrieve_pruned(queries_df, index, "query", k).drop("metric")
    )
    assert [(query, *hit) for query, _, *hit in actual] == brute_force_search(
        queries, items, "cosine"
    )
    assert retrieve_pruned(queries_df.limit(0), index, "query", k).isEmpty()


def test_search_of_clustered_vectors_skips_most_rows(spark, location, configure):
    configure({"skewCheckBytes": 0})
    notes = spark.range(40_000).selectExpr(
        "id", "concat('topic', id % 50, ' ', id) as note"
    )
    flat_index = create_index(notes, location, TopicEmbedder(), key="id", text="note")
    full_scan_hits = similarity_search(
        flat_index, "topic7 question", columns=["note"]
    ).collect()
    clustered_index = prepare_approximate_search(spark, location, TopicEmbedder())
    with work_done(spark) as metrics:
        assert (
            similarity_search(
                clustered_index, "topic7 question", columns=["note"]
            ).collect()
            == full_scan_hits
        )
    assert metrics["inputRecords"] < 40_000 / 4 and metrics["shuffleWriteRecords"] < 500


def test_prunes_most_query_vector_pairs_in_sample_dataset(spark, location):
    calls, chunk_vectors = read_tables(
        spark, data_dir("sf0.1"), "search_calls", "chunk_vectors"
    )
    calls = select_valid_vectors(
        calls.where("size(query_vector) = 64"), "call_id", "query_vector"
    )
    vectors = select_valid_vectors(
        chunk_vectors.where("size(embedding) = 64"), "row_no"
    )
    index = CellStore(spark, location).build(vectors)
    cells = index.centres.table.df.toArrow()
    queries_df = with_score_floors(calls, index, "call_id", 3)
    bounds = unit_rows(to_matrix(cells["centre"])), cells["radius"].to_numpy()
    candidate_mask = np.vstack(
        [mask for _, mask in iter_candidate_cell_masks(queries_df.toArrow(), *bounds)]
    )
    assert np.average(candidate_mask.mean(axis=0), weights=cells["members"]) < 0.5
