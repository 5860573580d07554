"""DuckDB SQL equivalents of the queries in `queries.monitoring`."""

from string import ascii_lowercase, ascii_uppercase

from codelore.queries.common_sql import (
    VALIDATED_REQUESTS,
    PARSED_LOG,
    DISTINCT_SERVED_PASSAGES,
    utc_hour_sql,
    words,
)
from codelore.queries.feedback_sql import REQUEST_VERDICTS_SQL

_IS_FAILED = "(status_code IS DISTINCT FROM 200)"


def hourly_metrics_sql(predicate: str) -> str:
    """Return the SQL aggregates for hourly metrics over log rows matching `predicate`."""
    return f"""
    count(*) FILTER ({predicate}) AS requests, count(*) FILTER ({predicate} AND {_IS_FAILED}) AS failures,
    avg({_IS_FAILED}::INT) FILTER ({predicate}) AS error_rate,
    avg(latency_ms) FILTER ({predicate} AND isfinite(latency_ms)) AS mean_latency_ms,
    max(latency_ms) FILTER ({predicate} AND isfinite(latency_ms)) AS max_latency_ms"""


HOURLY_HEALTH_SQL = f"""
SELECT {utc_hour_sql("requested_at")} AS hour_start, {hourly_metrics_sql("true")}
FROM (SELECT DISTINCT * FROM serving_log) GROUP BY hour_start"""

REQUEST_RECORDS_SQL = f"""
SELECT request_id, received_at, question, status_code, latency_ms, answer,
       coalesce(doc_uris, []) AS doc_uris,
       coalesce(approvals, 0) AS approvals, coalesce(rejections, 0) AS rejections
FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({PARSED_LOG}) USING (request_id)
LEFT JOIN (SELECT request_id, list(doc_uri ORDER BY hit_rank) AS doc_uris
           FROM ({DISTINCT_SERVED_PASSAGES}) WHERE doc_uri IS NOT NULL GROUP BY request_id) USING (request_id)
LEFT JOIN ({REQUEST_VERDICTS_SQL}) USING (request_id)"""

VERSION_METRICS_SQL = f"""
SELECT coalesce(chain_version, 0) AS chain_version, count(*) AS requests,
       avg({_IS_FAILED}::INT) AS error_rate,
       median(latency_ms) FILTER (status_code = 200 AND isfinite(latency_ms)) AS median_latency_ms,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (finish_reason = 'length') AS cut_replies,
       sum(approvals) / nullif(sum(approvals + rejections), 0) AS approval_rate
FROM ({PARSED_LOG}) LEFT JOIN ({REQUEST_VERDICTS_SQL}) USING (request_id) GROUP BY 1"""

IDLE_PERIODS_SQL = """
SELECT request_id, idle_from, requested_at AS woke_at,
       (epoch_us(requested_at) - epoch_us(idle_from)) / 1e6 AS idle_seconds, latency_ms
FROM (SELECT *, lag(requested_at) OVER (ORDER BY requested_at, request_id) AS idle_from
      FROM (SELECT DISTINCT * FROM serving_log))
WHERE idle_seconds > 1800"""

_NORMALIZED_QUESTIONS = f"""
SELECT request_id, user_id, received_at,
       translate(array_to_string({words("question")}, ' '),
                 '{ascii_uppercase}', '{ascii_lowercase}') AS plain
FROM ({VALIDATED_REQUESTS}) WHERE plain <> ''"""

TOP_QUESTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, plain) AS place, plain AS question,
       count(*) AS requests, count(DISTINCT user_id) AS users,
       min(received_at) AS first_asked_at, max(received_at) AS last_asked_at
FROM ({_NORMALIZED_QUESTIONS}) GROUP BY plain QUALIFY place <= 100"""

POORLY_SERVED_QUESTIONS_SQL = f"""
SELECT plain AS question, count(DISTINCT request_id) AS requests, max(score) AS best_score,
       first(row_no ORDER BY score DESC, row_no) AS closest_row_no
FROM ({_NORMALIZED_QUESTIONS}) JOIN served_passages USING (request_id)
WHERE isfinite(score) GROUP BY plain HAVING max(score) < 0.5"""

DOCUMENT_USAGE_SQL = f"""
SELECT file_path, count(DISTINCT c.row_no) AS chunks, count(DISTINCT s.row_no) AS chunks_served,
       count(s.row_no) AS times_served, count(*) FILTER (hit_rank = 1) AS times_first,
       count(DISTINCT request_id) AS requests, max(served_at) AS last_served_at
FROM code_chunks c LEFT JOIN ({DISTINCT_SERVED_PASSAGES}) s ON s.row_no = c.row_no GROUP BY file_path"""
