"""Tests for line deduplication against an in-memory reference, using synthetic texts."""

import random
from collections import defaultdict

import pytest

from codelore.llm import line_runs
from codelore.llm.line_dedup import (
    dedup_lines,
    extract_line_occurrences,
    record_line_stream,
    remove_common_lines,
)
from codelore.llm.line_runs import LineDedupConfig, LineRunStore
from codelore.sources.buckets import use_bucket_sort_order
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_tuples,
    documents,
    get_executed_plan,
    table,
)
from tests.measuring import work_done

RULE = LineDedupConfig(min_chars=6, min_docs=3)


def brute_force_dedup_lines(rows: list[tuple], config: LineDedupConfig) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    split_docs = [
        (doc_id, -1e99 if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for _, rank, lines in split_docs:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)
    max_rank_by_line = {
        line: max(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= config.min_chars and len(ranks) >= config.min_docs
    }
    cleaned = []
    for doc_id, rank, lines in split_docs:
        keep_mask = [
            max_rank_by_line.get(normalize(line), rank) == rank for line in lines
        ]
        text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        cleaned.append(
            (
                doc_id,
                text,
                len(lines),
                [n for n, keep in enumerate(keep_mask) if not keep],
            )
        )
    return cleaned


def make_random_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    lines = [f"line {n}" for n in range(count)] + [
        "short",
        "ééééé",
        "",
        "Émigré",
        "émigré",
    ] * 4

    def random_line() -> str:
        line = rng.choice(lines)
        return rng.choice([line, line.upper(), f" \t{line}\r", f"{line}\xa0"])

    ids = [None, None, *range(-5, count), *range(5)]
    return [
        (doc_id, "\n".join(random_line() for _ in range(rng.randrange(8))))
        for doc_id in ids
    ]


def make_line_occurrences(spark, line_expr: str, count: int, first_id: int = 0):
    ids_df = spark.range(first_id, first_id + count, numPartitions=4)
    return ids_df.selectExpr(f"unhex(md5(string({line_expr}))) as line", "id as doc_id")


def test_dedup_lines_matches_brute_force(spark, any_size):
    rows = make_random_rows(60) + [*enumerate(EDGE_CASE_TEXTS, 100)]
    rows += [*rows[10:14], (-9, "line 1\nown line\n" * 60_000)]
    assert_same_tuples(
        dedup_lines(table(spark, DOCUMENT_SCHEMA, rows), RULE),
        brute_force_dedup_lines(rows, RULE),
    )


def test_default_config_requires_forty_code_points_and_five_documents(spark):
    common = "😀" * 40
    short = "é" * 39
    rare = "r" * 40
    texts = [f"{common}\n{short}\n{rare}\n{common}"] * 4 + [
        f"{short}\n{common}\n{common}"
    ]
    cleaned_df = dedup_lines(documents(spark, texts), batches=1)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "dropped") == [
        *((n, [0, 3]) for n in range(4)),
        (4, []),
    ]


def test_stream_with_redelivered_batch_matches_brute_force(spark, location, tmp_path):
    rows = make_random_rows(30)
    input_dir = str(tmp_path / "arriving")
    for batch in (rows[20:], rows[:20], rows[20:]):
        table(spark, DOCUMENT_SCHEMA, batch).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(input_dir)
        store = record_line_stream(
            stream_df, location, str(tmp_path / "checkpoint"), RULE
        )
    assert len(store.runs) == 2
    cleaned_df = remove_common_lines(table(spark, DOCUMENT_SCHEMA, rows), store)
    assert_same_tuples(cleaned_df, brute_force_dedup_lines(rows, RULE))


def test_dedup_state_persists_across_calls(spark, location):
    dedup_lines(
        table(spark, DOCUMENT_SCHEMA, [(5, "a footer"), (6, "A FOOTER")]),
        RULE,
        location,
        1,
    )
    cleaned_df = dedup_lines(
        table(spark, DOCUMENT_SCHEMA, [(1, "own\na footer")]), RULE, location, 1
    )
    assert collect_sorted_tuples(cleaned_df) == [(1, "own", 2, [1])]


def test_overlapping_batches_are_compacted_across_levels(spark, location, monkeypatch):
    monkeypatch.setattr(line_runs, "_FRESH_RUNS", 2)
    monkeypatch.setattr(line_runs, "_FIRST_LEVEL_ENTRIES_PER_BUCKET", 35)
    rows, levels = make_random_rows(40), []
    random.Random(1).shuffle(rows)
    for start in range(0, len(rows), 8):
        store = LineRunStore(spark, location, RULE, buckets=2)
        store.add(
            extract_line_occurrences(
                table(spark, DOCUMENT_SCHEMA, rows[start : start + 11]), RULE.min_chars
            )
        )
        levels.append([run.level for run in store.runs])
    assert levels == [[0], [1], [0, 1], [2], [0, 2], [1, 2], [0, 1, 2]]
    cleaned_df = remove_common_lines(table(spark, DOCUMENT_SCHEMA, rows), store)
    assert_same_tuples(cleaned_df, brute_force_dedup_lines(rows, RULE))


def test_batch_merge_does_not_shuffle_or_sort_existing_runs(spark, location):
    store = LineRunStore(spark, location)
    store.add(make_line_occurrences(spark, "id", 20_000))
    with work_done(spark) as metrics:
        store.add(make_line_occurrences(spark, "id", 100, first_id=19_950))
    assert [run.entries for run in store.runs] == [50, 20_000] and metrics[
        "shuffleWriteRecords"
    ] <= 300
    with use_bucket_sort_order(spark):
        plan = get_executed_plan(
            store.unrecorded(make_line_occurrences(spark, "id", 100))
        )
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
    assert "Sort [known_line" not in plan


def test_line_in_every_document_is_stored_once_without_skew(spark, location, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = LineRunStore(spark, location)
    with work_done(spark) as metrics:
        for first_id in (20_000, 0):
            store.add(make_line_occurrences(spark, "7", 20_000, first_id))
    assert [run.entries for run in store.runs] == [1] and metrics[
        "mostShuffledToATask"
    ] < 6000
    assert collect_sorted_tuples(store.common_lines(), "keeper") == [(39_999,)]


def test_failed_batch_preserves_existing_runs(spark, location):
    LineRunStore(spark, location).add(make_line_occurrences(spark, "7", 5))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        LineRunStore(spark, location).add(
            make_line_occurrences(spark, "7 / (id - 8)", 9)
        )
    assert collect_sorted_tuples(
        LineRunStore(spark, location).common_lines(), "keeper"
    ) == [(4,)]
    with pytest.raises(ValueError, match="follow the rule"):
        LineRunStore(spark, location, RULE)


def test_empty_input_returns_no_rows(spark):
    assert not dedup_lines(documents(spark, []), batches=1).collect()
