"""Brute-force accuracy checks for approximate and ML results, usable on any data folder."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from codelore.models import ExtractiveModel, HashEmbedder, Prompt
from codelore.queries import common_sql, evaluation_sql, feedback_sql
from codelore.queries.indexing_sql import VECTOR_PROBLEMS_SQL, is_valid_vector_sql
from tests.comparing import run_sql

_DEPLOYED_VECTOR_FILTER = "embedder_id = 'dense-v2' AND len(vector) = 64"


def check_approximate_hits(hits: DataFrame, folder: str) -> float:
    in_top_k = []
    for reported_scores, exact_scores, top_scores in _get_reported_and_exact_scores(
        hits, folder
    ):
        assert reported_scores == pytest.approx(exact_scores, abs=1e-6)
        in_top_k += [score >= top_scores[-1] - 1e-9 for score in exact_scores]
    assert np.mean(in_top_k) >= 0.9
    return np.mean(in_top_k)


def check_compact_hits(hits: DataFrame, folder: str) -> None:
    for reported_scores, exact_scores, top_scores in _get_reported_and_exact_scores(
        hits, folder
    ):
        assert reported_scores == pytest.approx(exact_scores, abs=0.01)
        assert exact_scores == pytest.approx(top_scores, abs=0.02)


def check_approximate_answers(answers: DataFrame, folder: str) -> float:
    texts = dict(_rows("SELECT row_no, chunk_text FROM code_chunks", folder))
    positions = {row_no: n for n, row_no in enumerate(texts)}
    chunk_vectors = _l2_normalize(HashEmbedder().embed(list(texts.values())))
    requests_sql = (
        f"SELECT request_id, question, error FROM ({common_sql.VALIDATED_REQUESTS})"
    )
    requests = _rows(requests_sql, folder)
    answers_by_request = {row.request_id: row for row in answers.collect()}
    assert len(answers_by_request) == answers.count() == len(requests)
    actual_total = 0.0
    ideal_total = 0.0
    in_top_k = []
    hits_by_question = {}
    for request_id, question, error in requests:
        row = answers_by_request[request_id]
        assert row.error == error
        if error:
            assert (row.row_nos, row.scores, row.answer) == (None, None, None)
            continue
        scores = chunk_vectors @ _l2_normalize(HashEmbedder().embed([question]))[0]
        _assert_ranked(row.row_nos, row.scores, len(texts))
        assert row.scores == pytest.approx(
            [scores[positions[n]] for n in row.row_nos], abs=1e-6
        )
        assert hits_by_question.setdefault(question, row.row_nos) == row.row_nos
        prompt = Prompt([{"content": question}], [texts[n] for n in row.row_nos])
        assert row.answer == ExtractiveModel().reply(prompt, 0.01, 500)
        actual_total = actual_total + sum(row.scores)
        ideal_total = ideal_total + np.sort(scores)[-3:].sum()
        in_top_k += [score >= np.sort(scores)[-3:][0] - 1e-6 for score in row.scores]
    assert actual_total >= 0.9 * ideal_total and np.mean(in_top_k) >= 0.9
    return np.mean(in_top_k)


def check_hits_after_syncs(hits: DataFrame, folder: str) -> tuple[float, ...]:
    """Return recall and the actual-to-ideal score ratios for all calls and for changed keys."""
    chunks_sql = f"SELECT row_no, file_name, chunk_no, chunk_text FROM ({common_sql.apply_change_feed_sql()})"
    chunks = _rows(f"{chunks_sql} ORDER BY row_no", folder)
    initial_texts = dict(_rows("SELECT row_no, chunk_text FROM code_chunks", folder))
    positions = {chunk: n for n, chunk in enumerate(chunks)}
    vectors = _l2_normalize(HashEmbedder().embed([text for *_, text in chunks]))
    hits_by_call = defaultdict(list)
    for hit in hits.orderBy("hit_rank").collect():
        hits_by_call[hit.call_id].append(hit)
    metrics, hits_by_query = [], {}
    calls_sql = (
        "SELECT call_id, query_text FROM search_calls WHERE query_text IS NOT NULL"
    )
    for call_id, text in _rows(calls_sql, folder):
        call_hits = hits_by_call.pop(call_id)
        exact_scores = (vectors @ _l2_normalize(HashEmbedder().embed([text]))[0]).round(
            6
        )
        keys = [hit.row_no for hit in call_hits]
        scores = [hit.score for hit in call_hits]
        _assert_ranked(keys, scores, len(chunks))
        assert [hit.hit_rank for hit in call_hits] == list(range(1, len(call_hits) + 1))
        assert scores == pytest.approx(
            [exact_scores[positions[hit[2:6]]] for hit in call_hits], abs=2e-6
        )
        assert hits_by_query.setdefault(text, keys) == keys
        top_scores, (key, *_, top_text) = (
            np.sort(exact_scores)[-3:],
            chunks[exact_scores.argmax()],
        )
        recall = np.mean(np.array(scores) >= top_scores[0] - 2e-6)
        metrics.append(
            (sum(scores), top_scores.sum(), recall, initial_texts.get(key) != top_text)
        )
    actual, ideal, recalls, is_changed = np.array(metrics).T
    score_ratios = actual.sum() / ideal.sum(), actual @ is_changed / (
        ideal @ is_changed
    )
    assert not hits_by_call and recalls.mean() >= 0.9 and min(score_ratios) >= 0.95
    return recalls.mean(), *score_ratios


def check_growing_cells(stages: DataFrame, folder: str) -> list[tuple]:
    """Return the recall, cell count and fraction of reassigned rows for each non-empty stage."""

    def read_nonzero_vectors(*source: str) -> dict:
        return {
            key: v
            for key, _, v in _read_valid_vectors(
                *source, folder, _DEPLOYED_VECTOR_FILTER
            )
            if any(v)
        }

    vectors = read_nonzero_vectors("row_no", "embedding", "chunk_vectors")
    queries = np.array(
        list(read_nonzero_vectors("call_id", "query_vector", "search_calls").values())
    )
    embedded_since_sql = (
        "SELECT row_no FROM chunk_vectors WHERE embedded_at >= '2025-03-02 {}:00:00+00'"
    )
    excluded_by_stage = [
        _rows(embedded_since_sql.format(hour), folder) for hour in ("06", "12", "18")
    ]
    excluded_by_stage += [
        [],
        _rows(f"SELECT row_no FROM ({VECTOR_PROBLEMS_SQL})", folder),
    ]
    rows, cell_by_key, metrics = stages.collect(), {}, []
    for stage, excluded in enumerate(excluded_by_stage, 1):
        assignments = sorted(row[1:] for row in rows if row.stage == stage)
        assert [key for key, _ in assignments] == sorted(
            vectors.keys() - {key for key, in excluded}
        )
        reassigned = [
            cell_by_key[key] != cell for key, cell in assignments if key in cell_by_key
        ] or [False]
        cell_by_key = dict(assignments)
        if assignments:
            points = np.array([*map(vectors.get, cell_by_key)])
            cells = np.array([*cell_by_key.values()])
            recall = check_bounded_cells(points, cells, queries)
            metrics.append((recall, len(set(cells)), np.mean(reassigned)))
        assert np.mean(reassigned) <= 0.5
    return metrics


def check_bounded_cells(
    points: np.ndarray, cells: np.ndarray, queries: np.ndarray
) -> float:
    """Check that cell count and sizes are within 2 * sqrt(n) and probing gives high recall."""
    sqrt_n = math.ceil(math.sqrt(len(points)))
    distinct = {(*point, cell) for point, cell in zip(points.tolist(), cells)}
    cell_sizes = Counter(cell for *_, cell in distinct)
    assert len(distinct) == len(np.unique(points, axis=0))
    assert max(len(cell_sizes), *cell_sizes.values()) <= 2 * sqrt_n
    cell_ids, assignments = np.unique(cells, return_inverse=True)
    centroids = _l2_normalize(
        np.array(
            [
                _l2_normalize(points[cells == cell_id]).mean(axis=0)
                for cell_id in cell_ids
            ]
        )
    )
    probed_cells = np.argsort(-queries @ centroids.T)[
        :, : max(8, math.ceil(sqrt_n / 10))
    ]
    exact_top_k = np.argsort(
        -(_l2_normalize(queries) @ _l2_normalize(points).T).round(6), kind="stable"
    )[:, :3]
    recall = (
        (assignments[exact_top_k][:, :, None] == probed_cells[:, None, :])
        .any(axis=2)
        .mean()
    )
    assert recall >= 0.9
    return recall


def check_cells(cells: DataFrame, folder: str) -> float:
    vectors = _read_valid_vectors(
        "row_no", "embedding", "chunk_vectors", folder, _DEPLOYED_VECTOR_FILTER
    )
    points = np.array([v for _, _, v in vectors])
    rows = cells.orderBy("row_no").toPandas()
    n_cells = math.ceil(math.sqrt(len(points)))
    assert rows.row_no.tolist() == [key for key, _, _ in vectors]
    assert rows.cell.between(0, n_cells - 1).all()
    assignments, centroids = _compute_centroids(points, rows.cell.to_numpy())
    assert rows.distance.to_numpy() == pytest.approx(
        ((points - centroids[assignments]) ** 2).sum(axis=1)
    )

    def compute_inertia(candidate_centroids: np.ndarray) -> float:
        return np.min(
            [
                ((points - centroid) ** 2).sum(axis=1)
                for centroid in candidate_centroids
            ],
            axis=0,
        ).sum()

    assert compute_inertia(centroids) >= 0.99 * rows.distance.sum()
    assert compute_inertia(points[::n_cells]) >= rows.distance.sum()
    return compute_inertia(centroids) / rows.distance.sum()


def check_topics(topics: DataFrame, folder: str) -> float:
    vectors = _read_valid_vectors(
        "call_id", "query_vector", "search_calls", folder, _DEPLOYED_VECTOR_FILTER
    )
    vectors = {key: vector for key, _, vector in vectors if any(vector)}
    points = _l2_normalize(np.array(list(vectors.values())))
    rows = topics.orderBy("call_id").toPandas()
    assert rows.call_id.tolist() == list(vectors) and rows.topic.between(0, 19).all()
    assignments, centroids = _compute_centroids(points, rows.topic.to_numpy())
    cosines = points @ _l2_normalize(centroids).T
    assigned_cosines = cosines[np.arange(len(points)), assignments]
    assert rows.similarity.to_numpy() == pytest.approx(assigned_cosines, abs=1e-6)
    assert (
        rows.similarity.mean() >= (points @ points[:20].T).max(axis=1).round(6).mean()
    )
    ranked = rows.sort_values("similarity", ascending=False, kind="stable")
    assert set(rows.call_id[rows.is_example]) == set(
        ranked.groupby("topic").head(1).call_id
    )
    converged_fraction = np.mean(assigned_cosines >= cosines.max(axis=1) - 1e-12)
    assert converged_fraction >= 0.95
    return converged_fraction


def check_user_estimates(estimates: DataFrame, folder: str) -> None:
    day_sql = common_sql.utc_day_sql("received_at")
    requests = _rows(
        f"SELECT {day_sql}, user_id, conversation_id FROM chat_requests", folder
    )
    rows = estimates.collect()
    assert sorted(row.day for row in rows) == sorted(
        {request[0] for request in requests}
    )
    for row in rows:
        for estimate, column, window_days in zip(
            row[1:], [1, 2, 1, 1], [1, 1, 7, math.inf]
        ):
            distinct_ids = {
                r[column] for r in requests if 0 <= (row.day - r[0]).days < window_days
            } - {None}
            assert estimate == pytest.approx(len(distinct_ids), rel=0.05, abs=2)


def check_latency_estimates(estimates: DataFrame, folder: str) -> None:
    groups = _rows(
        f"""SELECT {common_sql.utc_day_sql("started_at")}, step_name,
                   list((epoch_us(ended_at) - epoch_us(started_at)) / 1000)
            FROM (SELECT DISTINCT * FROM trace_spans) WHERE ended_at >= started_at GROUP BY ALL""",
        folder,
    )
    rows = sorted(estimates.collect())
    for row, (day, step, durations) in zip(rows, sorted(groups), strict=True):
        assert (*row[:3], row.max_ms) == (day, step, len(durations), max(durations))
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert estimate in durations
            assert np.mean(np.array(durations) < estimate) <= quantile + 0.005
            assert np.mean(np.array(durations) <= estimate) >= quantile - 0.005


def check_learned_hits(hits: DataFrame, folder: str) -> tuple[float, float]:
    retrieved_paths = defaultdict(set)
    for hit in hits.collect():
        retrieved_paths[hit.question_id].add(hit.file_path)
    labelled_sql = "eval_questions WHERE list_count(relevant_paths) > 0"
    ground_truth = _rows(
        f"SELECT question_id, relevant_paths FROM {labelled_sql}", folder
    )
    hit_rate = np.mean(
        [
            bool(retrieved_paths[question_id] & set(paths))
            for question_id, paths in ground_truth
        ]
    )
    baseline_hit_rate = np.mean(
        _rows(f"SELECT hit FROM ({evaluation_sql.RETRIEVAL_SCORES_SQL})", folder)
    )
    assert hit_rate >= min(baseline_hit_rate + 0.05, 0.9)
    return hit_rate, baseline_hit_rate


def check_risks(risks: DataFrame, folder: str) -> float:
    labelled_sql = f"""
        SELECT DISTINCT requested_at >= {common_sql.CUTOFF},
               if(rejections = approvals, NULL, rejections > approvals), request_id
        FROM serving_log LEFT JOIN ({feedback_sql.REQUEST_VERDICTS_SQL}) USING (request_id)
        WHERE status_code = 200"""
    return _check_probabilities(risks, _rows(labelled_sql, folder), least_gain=0.05)


def check_relevance(relevance: DataFrame, folder: str) -> float:
    labelled_sql = f"""
        SELECT DISTINCT served_at >= {common_sql.CUTOFF}, verdict, request_id, hit_rank
        FROM served_passages LEFT JOIN ({feedback_sql.PASSAGE_VERDICTS_SQL})
        USING (request_id, hit_rank)"""
    return _check_probabilities(relevance, _rows(labelled_sql, folder), least_gain=0.15)


def _check_probabilities(
    result: DataFrame, rows: list[tuple], least_gain: float
) -> float:
    """Check that all test rows are scored and, with enough labels, log loss beats the base rate."""
    predictions = {tuple(row[:-1]): row[-1] for row in result.collect()}
    test_labels = {tuple(key): label for is_test, label, *key in rows if is_test}
    assert predictions.keys() == test_labels.keys() and result.count() == len(
        predictions
    )
    assert all(0 < prob < 1 for prob in predictions.values())
    train_labels = [
        label for is_test, label, *_ in rows if not is_test and label is not None
    ]
    held_out = {key: label for key, label in test_labels.items() if label is not None}
    if min(len(train_labels), len(held_out)) < 300:
        return math.nan

    def log_loss(probs: dict) -> float:
        likelihoods = (
            probs[key] if label else 1 - probs[key] for key, label in held_out.items()
        )
        return -sum(map(math.log, likelihoods))

    gain = 1 - log_loss(predictions) / log_loss(
        dict.fromkeys(held_out, np.mean(train_labels))
    )
    assert gain >= least_gain
    return gain


def _get_reported_and_exact_scores(hits: DataFrame, folder: str):
    """Yield each call's reported scores, the exact scores of its hits and the exact top scores."""
    spaces = defaultdict(dict)
    hits_by_call = defaultdict(list)
    for row_no, embedder, vector in _read_valid_vectors(
        "row_no", "embedding", "chunk_vectors", folder
    ):
        spaces[embedder, len(vector)][row_no] = vector
    matrices = {
        space: _l2_normalize(np.array(list(vectors.values())))
        for space, vectors in spaces.items()
    }
    for hit in hits.orderBy("hit_rank").collect():
        hits_by_call[hit.call_id].append(hit)
    for call_id, embedder, vector in _read_valid_vectors(
        "call_id", "query_vector", "search_calls", folder
    ):
        space, query = (embedder, len(vector)), _l2_normalize(np.array([vector]))[0]
        if space in matrices:
            call_hits = hits_by_call.pop(call_id)
            keys, reported_scores = [hit.row_no for hit in call_hits], [
                hit.score for hit in call_hits
            ]
            assert [hit.hit_rank for hit in call_hits] == list(
                range(1, len(call_hits) + 1)
            )
            _assert_ranked(keys, reported_scores, len(spaces[space]))
            exact_scores = (
                _l2_normalize(np.array([spaces[space][key] for key in keys])) @ query
            )
            yield reported_scores, exact_scores.tolist(), np.sort(
                matrices[space] @ query
            )[:-4:-1].tolist()
    assert not hits_by_call


def _assert_ranked(keys: list[int], scores: list[float], n_candidates: int) -> None:
    assert len(set(keys)) == len(keys) == min(3, n_candidates)
    sort_keys = [(-score, key) for key, score in zip(keys, scores)]
    assert sort_keys == sorted(sort_keys)


def _compute_centroids(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster index and the centroids; equal points must share a cluster."""
    assert len({(*p, label) for p, label in zip(points.tolist(), labels)}) == len(
        np.unique(points, axis=0)
    )
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    return assignments, np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )


def _read_valid_vectors(
    key: str, column: str, table: str, folder: str, condition: str = "true"
) -> list:
    return _rows(
        f"""SELECT {key}, embedder_id, {column} AS vector FROM {table}
            WHERE {is_valid_vector_sql(column)} AND {condition} ORDER BY 1""",
        folder,
    )


def _rows(sql: str, folder: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, folder).columns)))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
