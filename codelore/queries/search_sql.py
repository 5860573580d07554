"""DuckDB SQL equivalents of the queries in `queries.search`."""

from codelore.queries.answering_sql import LAST_TURNS_SQL
from codelore.queries.common_sql import EVAL_QUESTIONS, top_k_chunks_sql, context, cut
from codelore.queries.indexing_sql import is_valid_vector_sql

_EXAMPLE_QUESTION = "SELECT 0 AS id, 'What notebooks JOIN depot_registry ?' AS question"

HIT_PREVIEWS_SQL = f"""
SELECT hit_rank, row_no, file_name, chunk_no, substring(chunk_text, 1, 50) AS preview, score
FROM ({top_k_chunks_sql(_EXAMPLE_QUESTION)})"""

_TEXT_CALLS = """
SELECT call_id AS id, query_text AS question, num_results, called_at FROM search_calls"""

_REQUESTED_COLUMNS = ", ".join(
    f"CASE WHEN list_contains(wanted, '{name}') THEN {name} END AS {name}"
    for name in ("file_no", "file_name", "file_path", "chunk_no", "chunk_text")
)

TEXT_SEARCH_HITS_SQL = f"""
SELECT call_id, hit_rank, score, row_no, {_REQUESTED_COLUMNS}
FROM ({top_k_chunks_sql(_TEXT_CALLS, k="coalesce(q.num_results, 3)")})
JOIN (SELECT call_id, coalesce(result_columns,
                               ['file_name', 'file_path', 'chunk_no', 'chunk_text']) AS wanted
      FROM search_calls) ON call_id = id"""

_CHUNK_VERSIONS = """
SELECT s.row_no, s.file_path, s.chunk_no, s.chunk_text, s.committed_at AS since,
       (SELECT min(f.committed_at) FROM chunk_feed f WHERE f.row_no = s.row_no
        AND coalesce(f.commit_version > s.commit_version, true)) AS until
FROM (FROM code_chunks UNION BY NAME FROM chunk_feed) s
WHERE s.change_type IS DISTINCT FROM 'delete'"""

_IS_VALID_AT_CALL_TIME = (
    "coalesce(c.since <= q.called_at, true) AND coalesce(q.called_at < c.until, true)"
)

POINT_IN_TIME_HITS_SQL = f"""
SELECT id AS call_id, hit_rank, row_no, file_path, chunk_no, score
FROM ({top_k_chunks_sql(_TEXT_CALLS, _CHUNK_VERSIONS, visible=_IS_VALID_AT_CALL_TIME)})"""

EVAL_PASSAGES_SQL = f"""
SELECT id AS question_id, hit_rank, score,
       struct_pack(id := row_no, text := chunk_text, doc_uri := file_path,
                   metadata := struct_pack(file_name, chunk_no)) AS passage
FROM ({top_k_chunks_sql(EVAL_QUESTIONS)})"""

_PROSE_HITS = top_k_chunks_sql(
    f"SELECT conv_id AS id, question FROM ({LAST_TURNS_SQL})",
    cut("SELECT doc_id, text AS file_text FROM documents"),
    ties="c.doc_id, c.chunk_no",
)

CONVERSATION_CONTEXTS_SQL = f"""
SELECT conv_id, coalesce(doc_ids, []) AS doc_ids, {context("texts")} AS context
FROM (SELECT DISTINCT conv_id FROM conversations)
LEFT JOIN (SELECT id, list(doc_id ORDER BY hit_rank) AS doc_ids,
                  list(chunk_text ORDER BY hit_rank) AS texts
           FROM ({_PROSE_HITS}) GROUP BY id) ON id = conv_id"""

_SCORE_EXPRESSIONS = {
    "cosine": """coalesce(list_dot_product(q.v, c.v)
        / nullif(sqrt(list_dot_product(q.v, q.v) * list_dot_product(c.v, c.v)), 0), 0)""",
    "dot": "list_dot_product(q.v, c.v)",
    "l2": "-list_distance(q.v, c.v)",
}

_QUERY_VECTORS = f"""SELECT call_id AS id, embedder_id, query_vector::DOUBLE[] AS v
             FROM search_calls WHERE {is_valid_vector_sql("query_vector")}"""

_CHUNK_VECTORS = f"""SELECT row_no AS id, embedder_id, embedding::DOUBLE[] AS v
               FROM chunk_vectors WHERE {is_valid_vector_sql("embedding")}"""


def _nearest_neighbours_sql(
    queries_sql: str, candidates_sql: str, k: int | str, metric: str = "cosine"
) -> str:
    return f"""
    SELECT q.id AS call_id, c.id AS row_no, round({_SCORE_EXPRESSIONS[metric]}, 6) AS score,
           row_number() OVER (PARTITION BY q.id ORDER BY score DESC, c.id) AS hit_rank
    FROM ({queries_sql}) q JOIN ({candidates_sql}) c ON q.embedder_id = c.embedder_id AND len(q.v) = len(c.v)
    QUALIFY hit_rank <= {k}"""


VECTOR_HITS_SQL = f"SELECT call_id, hit_rank, row_no, score FROM ({_nearest_neighbours_sql(_QUERY_VECTORS, _CHUNK_VECTORS, 3)})"

_QUERY_VECTORS_WITH_K = f"""
SELECT q.*, coalesce(num_results, 3) AS k FROM ({_QUERY_VECTORS}) q JOIN search_calls ON call_id = id"""

REQUESTED_VECTOR_HITS_SQL = f"""
SELECT call_id, hit_rank, row_no, score FROM ({_nearest_neighbours_sql(_QUERY_VECTORS_WITH_K, _CHUNK_VECTORS, "q.k")})"""

OTHER_METRIC_HITS_SQL = f"""
WITH cosine AS (SELECT call_id, list(row_no) AS by_cosine FROM ({VECTOR_HITS_SQL}) GROUP BY call_id)
SELECT call_id, metric, hit_rank, row_no, score, list_contains(by_cosine, row_no) AS also_by_cosine
FROM (SELECT *, 'dot' AS metric FROM ({_nearest_neighbours_sql(_QUERY_VECTORS, _CHUNK_VECTORS, 3, "dot")})
      UNION ALL SELECT *, 'l2' FROM ({_nearest_neighbours_sql(_QUERY_VECTORS, _CHUNK_VECTORS, 3, "l2")}))
JOIN cosine USING (call_id)"""

RECALL_CURVE_SQL = f"""
WITH calls AS ({_QUERY_VECTORS} AND embedder_id = 'dense-v2' AND len(v) = 64),
chunks AS ({_CHUNK_VECTORS} AND embedder_id = 'dense-v2' AND len(v) = 64),
centres AS (
    FROM chunks QUALIFY (row_number() OVER (ORDER BY id) - 1) % ceil(sqrt(count(*) OVER ())) = 0
),
homes AS (SELECT call_id AS chunk, row_no FROM ({_nearest_neighbours_sql("FROM chunks", "FROM centres", 1)})),
exact AS (SELECT call_id, row_no AS chunk, score FROM ({_nearest_neighbours_sql("FROM calls", "FROM chunks", 3)})),
pairs AS (
    SELECT visits.hit_rank AS turn, exact.score
    FROM ({_nearest_neighbours_sql("FROM calls", "FROM centres", 32)}) visits JOIN homes USING (row_no)
    LEFT JOIN exact USING (call_id, chunk)
)
SELECT n_probe, count(turn) AS pairs_scored, count(score) AS hits_found,
       count(score) / nullif((SELECT count(*) FROM exact), 0) AS recall
FROM (SELECT unnest([1, 2, 4, 8, 16, 32])::BIGINT AS n_probe) LEFT JOIN pairs ON turn <= n_probe
GROUP BY n_probe"""
