"""DuckDB SQL equivalents of the queries in `queries.traces`."""

from codelore.queries.common_sql import utc_day_sql

SPAN_PATHS_SQL = """
WITH RECURSIVE spans AS (SELECT DISTINCT * FROM trace_spans),
tree AS (
    SELECT span_id, request_id, span_id AS root_span_id, 0::BIGINT AS depth, step_name AS step_path
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.span_id, s.request_id, root_span_id, depth + 1, step_path || '/' || s.step_name
    FROM tree t JOIN spans s ON s.parent_span_id = t.span_id AND s.request_id = t.request_id
)
SELECT span_id, request_id, root_span_id, depth, step_path
FROM spans LEFT JOIN tree USING (span_id, request_id)"""

# Split each span at child start and end times. Intervals with no active child count as self time.
SELF_TIME_SQL = """
WITH timed AS (
    SELECT DISTINCT *, epoch_us(started_at) AS a, epoch_us(ended_at) AS b
    FROM trace_spans WHERE ended_at >= started_at
),
edges AS (
    SELECT p.span_id, least(greatest(unnest([c.a, c.b]), p.a), p.b) AS t, unnest([1, -1]) AS step
    FROM timed p JOIN timed c ON c.parent_span_id = p.span_id AND c.request_id = p.request_id
),
stretches AS (
    SELECT span_id, lead(t) OVER w - t AS length, sum(sum(step)) OVER w AS open_children
    FROM edges GROUP BY span_id, t WINDOW w AS (PARTITION BY span_id ORDER BY t)
),
busy AS (SELECT span_id, sum(length) AS covered FROM stretches WHERE open_children > 0 GROUP BY 1)
SELECT user_id, step_name, count(*) AS spans, sum(b - a)::BIGINT AS total_us,
       sum(b - a - coalesce(covered, 0))::BIGINT AS self_us
FROM timed LEFT JOIN busy USING (span_id) WHERE user_id IS NOT NULL GROUP BY ALL"""

FAILURE_ORIGINS_SQL = f"""
WITH failed AS (
    SELECT DISTINCT * FROM trace_spans WHERE span_status = 'ERROR' AND step_name <> 'retry'
)
SELECT {utc_day_sql("started_at")} AS day, step_name, coalesce(failure.kind, 'unknown') AS failure_kind,
       count(*) AS origins, count(DISTINCT request_id) AS requests,
       count(DISTINCT user_id) AS users, min(request_id) AS example_request_id
FROM failed f
WHERE NOT EXISTS (FROM failed c WHERE c.request_id = f.request_id AND c.parent_span_id = f.span_id
                  AND c.span_id <> f.span_id)
GROUP BY ALL"""
