"""DuckDB SQL equivalents of the final output tables in `queries.streams`."""

from codelore.queries.answering_sql import REQUEST_ANSWERS_SQL
from codelore.queries.common_sql import (
    cut,
    index_rows_sql,
    apply_change_feed_sql,
    utc_hour_sql,
)
from codelore.queries.feedback_sql import LATEST_RATINGS
from codelore.queries.ingest_sql import (
    DECODED_EXPORTS,
    IS_LATEST_EXPORT,
    INCLUDED_SOURCES,
)
from codelore.queries.monitoring_sql import hourly_metrics_sql

VERSIONED_INDEX_SQL = index_rows_sql(apply_change_feed_sql())

STREAMED_ANSWERS_SQL = f"SELECT * EXCLUDE (context) FROM ({REQUEST_ANSWERS_SQL})"

CURRENT_NOTEBOOK_CHUNKS_SQL = cut(f"""
    SELECT notebook_path AS file_path, export_id, file_text FROM ({DECODED_EXPORTS})
    WHERE error IS NULL AND notebook_path IN (SELECT file_path FROM ({INCLUDED_SOURCES}))
    QUALIFY {IS_LATEST_EXPORT}""")

ON_TIME_HOURLY_METRICS_SQL = f"""
SELECT hour_start, {hourly_metrics_sql("NOT late")}, count(*) FILTER (late) AS late_requests
FROM (SELECT DISTINCT *, {utc_hour_sql("requested_at")} AS hour_start,
             logged_at > hour_start + INTERVAL 70 MINUTES AS late FROM serving_log)
GROUP BY hour_start"""

INCIDENTS_SQL = """
WITH log AS (
    SELECT DISTINCT request_id, epoch_us(requested_at) AS instant,
           status_code IS DISTINCT FROM 200 AS failed
    FROM serving_log),
alarms AS (
    SELECT (floor(instant / 600000000)::BIGINT - earlier) * 600000000 AS begins,
           avg(failed::INT) AS rate
    FROM log, range(6) steps(earlier) GROUP BY begins HAVING rate >= 0.25),
incidents AS (
    SELECT min(begins) AS begins, max(begins) + 3600000000 AS ends, max(rate) AS peak_error_rate
    FROM (SELECT *, sum(opens::INT) OVER (ORDER BY begins) AS incident_no
          FROM (SELECT *, coalesce(begins > lag(begins) OVER (ORDER BY begins) + 3600000000, true)
                              AS opens
                FROM alarms))
    GROUP BY incident_no)
SELECT to_timestamp(begins // 1000000) AS incident_start,
       to_timestamp(ends // 1000000) AS incident_end,
       count(*) AS requests, count(*) FILTER (failed) AS failures, peak_error_rate
FROM incidents JOIN log ON instant >= begins AND instant < ends GROUP BY ALL"""

FINALIZED_HOURLY_METRICS_SQL = f"""
WITH timed AS (
    SELECT DISTINCT *, greatest(requested_at, logged_at - INTERVAL 10 MINUTES) AS counted_at,
           {utc_hour_sql("counted_at")} AS hour_start, hour_start > requested_at AS late
    FROM serving_log)
SELECT hour_start, {hourly_metrics_sql("NOT late")}, count(*) FILTER (late) AS late_requests
FROM timed
WHERE hour_start + INTERVAL 70 MINUTES <= (SELECT max(counted_at) FROM timed)
GROUP BY hour_start"""

RATING_HISTORIES_SQL = f"""
SELECT request_id, reviewer_id, feedback_id, rated_at, approved, correction, submissions,
       first_rated_at
FROM ({LATEST_RATINGS})
JOIN (SELECT request_id, reviewer_id, count(DISTINCT feedback_id) AS submissions,
             min(rated_at) AS first_rated_at FROM review_feedback GROUP BY ALL)
USING (request_id, reviewer_id)"""

ALERTS_SQL = """
SELECT DISTINCT request_id, r.user_id, received_at,
       CASE WHEN logged_at IS NULL THEN 'never_logged'
            WHEN status_code IS DISTINCT FROM 200 THEN 'failed' ELSE 'logged_late' END AS reason,
       logged_at, status_code
FROM chat_requests r LEFT JOIN serving_log USING (request_id)
WHERE (status_code = 200 AND logged_at <= received_at + INTERVAL 10 MINUTES) IS NOT TRUE"""

TRACE_SUMMARIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans)
SELECT s.request_id, count(*) AS spans, count(*) FILTER (s.span_status = 'ERROR') AS failed_spans,
       count(*) FILTER (s.step_name = 'retry') AS retries,
       min(s.started_at) AS started_at, max(s.ended_at) AS ended_at,
       list(s.step_name ORDER BY s.started_at, s.span_id) AS step_names,
       count(s.parent_span_id) = count(*) - 1 AND count(p.span_id) = count(*) - 1
           AND count(s.ended_at) = count(*) AS complete
FROM s LEFT JOIN s p ON p.span_id = s.parent_span_id AND p.request_id = s.request_id
GROUP BY s.request_id"""

CHAT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(received_at >= lag(received_at) OVER w + INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM chat_requests WHERE user_id IS NOT NULL)
    WINDOW w AS (PARTITION BY user_id ORDER BY received_at)
)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS requests, count(DISTINCT conversation_id) AS conversations
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY received_at) AS session_no
      FROM marked)
GROUP BY user_id, session_no"""
