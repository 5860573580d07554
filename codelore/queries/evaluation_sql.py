"""DuckDB reference SQL for the queries in `queries.evaluation`."""

from codelore.queries.common_sql import (
    PARSED_LOG,
    SERVED_CHUNKS,
    EVAL_QUESTIONS,
    top_k_chunks_sql,
    cut,
    extractive_answers_sql,
    apply_change_feed_sql,
    words,
)
from codelore.queries.ingest_sql import TABLE_USAGE_SQL, REASSEMBLED_DOCUMENTS_SQL


def _retrieval_scores_sql(hits: str) -> str:
    return f"""
    WITH gold AS (
        SELECT DISTINCT *, true AS relevant
        FROM (SELECT question_id AS id, unnest(relevant_paths) AS file_path FROM eval_questions)
        WHERE file_path IS NOT NULL
    ),
    found AS (
        SELECT id, file_path, row_number() OVER (PARTITION BY id ORDER BY min(hit_rank)) AS place
        FROM ({hits}) GROUP BY id, file_path
    )
    SELECT id AS question_id, gold_docs, count(place) AS found_docs, count(relevant) AS matched,
           count(relevant) > 0 AS hit,
           coalesce(count(relevant) / nullif(count(place), 0), 0) AS doc_precision,
           count(relevant) / gold_docs AS doc_recall,
           coalesce(1 / min(place) FILTER (relevant), 0) AS reciprocal_rank
    FROM (SELECT id, count(*) AS gold_docs FROM gold GROUP BY id)
    LEFT JOIN (FROM found LEFT JOIN gold USING (id, file_path)) USING (id)
    GROUP BY id, gold_docs"""


def _retrieval_quality_sql(config_columns: str, hits: str) -> str:
    return f"""
    SELECT {config_columns}, count(*) AS questions, avg(hit::INT) AS hit_rate,
           avg(doc_precision) AS mean_precision, avg(doc_recall) AS mean_recall,
           avg(reciprocal_rank) AS mean_reciprocal_rank
    FROM ({_retrieval_scores_sql(hits)})"""


def _chunk_size_quality_sql(size: int) -> str:
    chunks = cut(
        f"SELECT file_path, file_text FROM ({REASSEMBLED_DOCUMENTS_SQL})", str(size)
    )
    return _retrieval_quality_sql(
        f"{size}::BIGINT AS max_words, (SELECT count(*) FROM ({chunks})) AS chunks",
        top_k_chunks_sql(EVAL_QUESTIONS, chunks, ties="c.file_path, c.chunk_no"),
    )


def _distinct_words_sql(text: str) -> str:
    return f"list_distinct({words(text)})"


def _f1_sql(text: str) -> str:
    answer_words = _distinct_words_sql(text)
    return f"2 * len(list_intersect({answer_words}, expected)) / (len({answer_words}) + len(expected))"


_EVAL_ANSWERS = extractive_answers_sql(EVAL_QUESTIONS, top_k_chunks_sql(EVAL_QUESTIONS))

RETRIEVAL_SCORES_SQL = _retrieval_scores_sql(top_k_chunks_sql(EVAL_QUESTIONS))

_USAGE_QUESTIONS = """
SELECT DISTINCT table_name AS id, 'Which notebooks use ' || table_name || ' ?' AS question
FROM usage"""

TABLE_USAGE_RECALL_SQL = f"""
WITH usage AS ({TABLE_USAGE_SQL}), hits AS ({top_k_chunks_sql(_USAGE_QUESTIONS)})
SELECT table_name, count(DISTINCT usage.file_path) AS notebooks,
       count(DISTINCT hits.file_path) AS matched, min(hit_rank) AS first_hit_rank
FROM usage LEFT JOIN hits ON id = table_name AND hits.file_path = usage.file_path
GROUP BY table_name"""

QUALITY_BY_K_SQL = " UNION ALL ".join(
    _retrieval_quality_sql(
        f"{k}::BIGINT AS k", top_k_chunks_sql(EVAL_QUESTIONS, k=str(k))
    )
    for k in (1, 3, 5, 10, 20)
)

QUALITY_BY_CHUNK_SIZE_SQL = " UNION ALL ".join(
    map(_chunk_size_quality_sql, (50, 100, 200, 400))
)

QUALITY_BY_DIMENSION_SQL = " UNION ALL ".join(
    _retrieval_quality_sql(
        f"{dim}::BIGINT AS width", top_k_chunks_sql(EVAL_QUESTIONS, width=dim)
    )
    for dim in (64, 256, 1024)
)

ANSWER_SCORES_SQL = f"""
SELECT question_id, answer, {_f1_sql("answer")} AS answer_f1,
       {_f1_sql("'No passage found.'")} AS baseline_f1,
       len(list_intersect(expected, {words("array_to_string(texts, ' ')")})) / len(expected)
           AS context_recall
FROM (SELECT question_id, {_distinct_words_sql("expert_reply")} AS expected FROM eval_questions)
JOIN ({_EVAL_ANSWERS}) ON id = question_id
WHERE len(expected) > 0"""

HITS_BEFORE_AND_AFTER_SYNC_SQL = f"""
SELECT question_id, a.row_nos AS old_row_nos, b.row_nos AS new_row_nos,
       a.texts = b.texts AS same_context,
       CASE WHEN coalesce(list_count(relevant_paths), 0) = 0 THEN 'unlabelled'
            WHEN list_has_any(a.doc_uris, relevant_paths)
            THEN if(list_has_any(b.doc_uris, relevant_paths), 'kept', 'lost')
            ELSE if(list_has_any(b.doc_uris, relevant_paths), 'gained', 'missed') END AS outcome
FROM eval_questions JOIN ({_EVAL_ANSWERS}) a ON a.id = question_id
JOIN ({extractive_answers_sql(EVAL_QUESTIONS, top_k_chunks_sql(EVAL_QUESTIONS, apply_change_feed_sql()))}) b
ON b.id = question_id"""

ANSWER_GROUNDEDNESS_SQL = f"""
SELECT request_id, len(said) AS answer_words,
       len(list_distinct(flatten(list(backed)))) AS backed_words,
       len(list_distinct(flatten(list(backed)))) / len(said) AS backed_share,
       first(hit_rank ORDER BY len(backed) DESC, hit_rank) FILTER (len(backed) > 0) AS best_hit_rank
FROM (SELECT request_id, hit_rank, {_distinct_words_sql("answer")} AS said,
             list_intersect(said, {words("chunk_text")}) AS backed
      FROM ({PARSED_LOG}) LEFT JOIN ({SERVED_CHUNKS}) ON id = request_id)
WHERE len(said) > 0 GROUP BY request_id, said"""
