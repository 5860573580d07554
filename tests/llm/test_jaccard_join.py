"""Tests for the Jaccard join against a brute-force reference. All texts are synthetic."""

import random
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat_ws, explode, lit, shiftright

from codelore.llm.jaccard_join import (
    JaccardDedupConfig,
    _find_candidates,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from codelore.session import get_shared_folder
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_tuples,
    documents,
    brute_force_components,
    prose,
    table,
    words_of,
)
from tests.measuring import work_done


def shingles(text: str | None, width: int) -> set:
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def similarity(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left) + len(right) - len(left & right) or 1)


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = prose(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    passage = prose(rng, 60)
    long_text = prose(rng, 30_000)
    unique_words = [f"w{n}" for n in range(90)]
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "ÜNÏ ÇÖDÉ 漢字 😀",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
    ]
    texts += ["same " * 7, "same " * 900, long_text, edited(rng, long_text, 300)]
    # Sets of 64, 80 and 81 shingles: exactly at the threshold, just below it, and in two bands.
    texts += [
        " ".join(unique_words[:68]),
        " ".join(unique_words[:84]),
        " ".join(unique_words[:85]),
    ]
    texts += [f"{passage} {prose(rng, n)}" for n in range(0, 60, 3)]
    for size in (12, 36, 70, 130, 260):
        base = prose(rng, size)
        texts += [edited(rng, base, rng.randint(0, 1 + size // 40)) for _ in range(16)]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [*zip(ids, texts), (ids[-1], texts[-1]), (ids[-1], passage), (None, passage)]

    sets = [shingles(text, 5) for _, text in rows]
    expected = brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: similarity(sets[a], sets[b]) >= Fraction(4, 5),
    )
    assert_same_tuples(
        find_near_duplicate_groups(
            table(spark, DOCUMENT_SCHEMA, rows), count_links=True
        ),
        [
            (row[0], len(shingle_set), *group)
            for row, shingle_set, group in zip(rows, sets, expected)
        ],
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.45"])
def test_index_finds_all_pairs_with_one_set_per_tile(spark, threshold):
    rng = random.Random(1)
    bases = [prose(rng, rng.choice([2, 5, 9, 17, 33, 60]), "a b c") for _ in range(25)]
    texts = list({edited(rng, base, rng.randint(0, 5)): None for base in bases * 13})
    sets = [shingles(text, 1) for text in texts]
    scores = {
        (a, b): similarity(sets[a], sets[b]) for b in range(len(sets)) for a in range(b)
    }
    expected = [
        (*ids, float(scores[ids]))
        for ids in scores
        if scores[ids] >= Fraction(threshold)
    ]
    assert len(expected) > 200
    config = JaccardDedupConfig(1, float(threshold), tile_shingles=1)
    assert_same_tuples(find_similar_pairs(documents(spark, texts), config), expected)


def test_posting_lists_emit_each_pair_once_within_and_across_tiles(spark):
    rng = random.Random(5)
    bases = [prose(rng, 40) for _ in range(12)]
    texts = list({edited(rng, base, 1): None for base in bases * 3 + bases[:2] * 30})
    sets = [shingles(text, 2) for text in texts]
    scores = {
        (a, b): similarity(sets[a], sets[b]) for b in range(len(sets)) for a in range(b)
    }
    expected = [
        (*ids, float(scores[ids])) for ids in scores if scores[ids] >= Fraction(4, 5)
    ]
    assert len(expected) > 200
    assert_same_tuples(
        find_similar_pairs(documents(spark, texts), JaccardDedupConfig(2, 0.8, 200)),
        expected,
    )


def test_dense_cluster_components_match_brute_force(spark):
    rng = random.Random(3)

    def make_variant(start: int, n_edits: int) -> str:
        words = [f"w{n}" for n in range(start, start + 40)]
        for pos in rng.sample(range(40), n_edits):
            words[pos] = f"own{rng.randrange(10**9)}"
        return " ".join(words)

    # One text connects the clusters at 0 and 6. The cluster at 14 is close but stays separate.
    texts = [make_variant(start, 1) for start in (0, 6, 14) for _ in range(250)] + [
        make_variant(3, 0)
    ]
    # A loose cluster at the threshold, outliers, and a chain extending from a cluster.
    texts += [make_variant(100, rng.randint(2, 4)) for _ in range(300)]
    texts += [make_variant(0, rng.randint(3, 6)) for _ in range(60)]
    texts += [make_variant(start, 0) for start in range(17, 50, 4)] + EDGE_CASE_TEXTS
    ids = rng.sample(range(5000), len(texts))
    sets = [shingles(text, 1) for text in texts]
    expected = brute_force_components(
        ids, lambda a, b: 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    )
    assert expected[0][0] == expected[250][0] != expected[500][0]
    assert_same_tuples(
        find_near_duplicate_groups(
            table(spark, DOCUMENT_SCHEMA, zip(ids, texts)),
            JaccardDedupConfig(1, 0.8, 800),
        ),
        [
            (doc_id, len(shingle_set), component_id)
            for doc_id, shingle_set, (component_id, _) in zip(ids, sets, expected)
        ],
    )


def test_shuffle_scales_linearly_with_cluster_size(spark):
    text = prose(random.Random(4), 60)
    shuffle_records = []
    for size in (1000, 4000):
        docs = spark.range(size).select(
            col("id").alias("doc_id"), concat_ws(" ", lit(text), "id").alias("text")
        )
        with work_done(spark) as metrics:
            groups = find_near_duplicate_groups(
                docs, JaccardDedupConfig(tile_shingles=4000)
            )
            assert collect_sorted_tuples(groups.groupBy("component_id").count()) == [
                (0, size)
            ]
        shuffle_records.append(metrics["shuffleWriteRecords"])
    assert shuffle_records[1] < 4.2 * shuffle_records[0]


def test_shared_posting_lists_do_not_cause_row_explosion(spark, any_size):
    set_ids = range(-4096, 4096, 9)
    tiles = range(-4, 4)
    n_segments = 10
    sets = spark.range(set_ids.start, set_ids.stop, set_ids.step).toDF("set_no")
    postings = sets.withColumn(
        "segment", explode(lit(list(range(n_segments))))
    ).withColumns(
        {
            "signature": col("segment").cast("long"),
            "whole": lit(True),
            "tile": shiftright("set_no", 10),
            "band": lit(6),
            "spare": lit(0),
        }
    )
    with work_done(spark) as metrics:
        actual = collect_sorted_tuples(
            _find_candidates(postings), "set_no", "tile", "other"
        )
    assert sorted(actual) == [
        (set_id, set_id >> 10, other_tile) for set_id in set_ids for other_tile in tiles
    ]
    assert metrics["mostRowsFromAStep"] <= 2 * n_segments * len(set_ids)


def test_shingles_of_unmatched_texts_are_not_staged_to_disk(spark):
    texts = [" ".join(f"w{n}x{pos}" for pos in range(5000)) for n in range(40)]
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.glob("stage-*/*"))
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_tuples(groups, "n_shingles") == [(4996,)] * 40
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.glob("stage-*/*")) - existing_files
        )
        < 40 * 4996
    )


def test_empty_table_has_no_groups(spark):
    assert not find_near_duplicate_groups(table(spark, DOCUMENT_SCHEMA, [])).collect()


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, configure):
    configure({"broadcastBytes": 0, "hotKeyRows": 20, "skewCheckBytes": 0})
    text = prose(random.Random(2), 100)
    rows = [(n, text) for n in range(10, 70)] + [(7, f"{text} more", "en")] * 2
    rows += [(1, ""), (2, ""), (3, "other"), (3, "other"), (None, text)]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "lang") == [
        (n, None) for n in (None, 1, 2, 3)
    ] + [(7, "en")]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardDedupConfig(threshold=0)
