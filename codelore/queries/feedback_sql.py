"""DuckDB reference SQL for the queries in `queries.feedback`."""

from codelore.queries.common_sql import (
    VALIDATED_REQUESTS,
    DISTINCT_SERVED_PASSAGES,
    utc_day_sql,
    words,
)

LATEST_RATINGS = f"""
SELECT *, len({words("correction")}) > 0 AS corrected FROM review_feedback
QUALIFY row_number() OVER (
    PARTITION BY request_id, reviewer_id ORDER BY rated_at DESC, feedback_id DESC
) = 1"""

_VERDICT_AGGREGATES = """
count(*) FILTER (approved) AS approvals, count(*) FILTER (NOT approved) AS rejections,
avg(approved::INT) AS approval_rate, count(*) FILTER (corrected) AS corrections"""

_LATEST_CORRECTION = (
    "first(correction ORDER BY rated_at DESC, feedback_id DESC) FILTER (corrected)"
)

REQUEST_VERDICTS_SQL = f"""
SELECT request_id, count(*) AS reviewers, {_VERDICT_AGGREGATES}, {_LATEST_CORRECTION} AS latest_correction
FROM ({LATEST_RATINGS}) GROUP BY request_id"""

DOCUMENT_VERDICTS_SQL = f"""
SELECT doc_uri, count(DISTINCT request_id) AS rated_requests, {_VERDICT_AGGREGATES}
FROM (SELECT DISTINCT request_id, doc_uri FROM served_passages WHERE doc_uri IS NOT NULL)
JOIN ({LATEST_RATINGS}) USING (request_id) GROUP BY doc_uri"""

PASSAGE_VERDICTS_SQL = f"""
WITH marks AS (
    SELECT request_id, reviewer_id, unnest(passage_marks, recursive := true),
           generate_subscripts(passage_marks, 1) AS place
    FROM ({LATEST_RATINGS})
),
votes AS (
    SELECT request_id, reviewer_id, hit_rank, arg_max(relevant, place) AS vote
    FROM marks WHERE hit_rank IS NOT NULL AND relevant IS NOT NULL GROUP BY ALL
)
SELECT request_id, hit_rank, avg(vote::INT) > 0.5 AS verdict
FROM votes GROUP BY request_id, hit_rank HAVING avg(vote::INT) <> 0.5"""

JUDGED_PRECISION_SQL = f"""
SELECT coalesce(l.chain_version, 0) AS chain_version, hit_rank, count(*) AS served,
       count(verdict) AS judged, count(*) FILTER (verdict) AS relevant,
       avg(verdict::INT) AS precision_rate
FROM ({DISTINCT_SERVED_PASSAGES}) LEFT JOIN ({PASSAGE_VERDICTS_SQL}) USING (request_id, hit_rank)
LEFT JOIN (SELECT DISTINCT request_id, chain_version FROM serving_log) l USING (request_id)
GROUP BY 1, 2"""

AGREEMENT_SQL = f"""
WITH standing AS ({LATEST_RATINGS}),
pairs AS (
    SELECT a.reviewer_id, a.approved = b.approved AS agree FROM standing a JOIN standing b
    ON a.request_id = b.request_id AND a.reviewer_id <> b.reviewer_id
)
SELECT reviewer_id, verdicts, approval_rate, count(agree) AS comparisons,
       count(*) FILTER (agree) AS agreements, avg(agree::INT) AS agreement_rate
FROM (SELECT reviewer_id, count(approved) AS verdicts, avg(approved::INT) AS approval_rate
      FROM standing GROUP BY reviewer_id)
LEFT JOIN pairs USING (reviewer_id) GROUP BY ALL"""

NEW_EVAL_QUESTIONS_SQL = f"""
WITH asked AS (SELECT request_id, question FROM ({VALIDATED_REQUESTS}) WHERE error IS NULL),
paths AS (
    SELECT question, list_sort(list(DISTINCT doc_uri)) AS relevant_paths
    FROM ({DISTINCT_SERVED_PASSAGES}) JOIN ({PASSAGE_VERDICTS_SQL}) USING (request_id, hit_rank)
    JOIN asked USING (request_id) WHERE verdict AND doc_uri IS NOT NULL GROUP BY question
),
replies AS (
    SELECT question, min(request_id) AS question_id, {_LATEST_CORRECTION} AS expert_reply
    FROM asked LEFT JOIN ({LATEST_RATINGS}) USING (request_id) GROUP BY question
)
SELECT question_id, question, coalesce(paths.relevant_paths, []) AS relevant_paths, expert_reply
FROM replies LEFT JOIN paths USING (question)
WHERE paths.relevant_paths IS NOT NULL OR expert_reply IS NOT NULL"""

RATING_SAMPLE_SQL = f"""
SELECT request_id, day, chain_version,
       row_number() OVER (stratum ORDER BY md5(request_id::VARCHAR), request_id) AS draw_no,
       count(*) OVER stratum AS eligible, eligible / least(eligible, 20) AS weight
FROM (SELECT DISTINCT request_id, {utc_day_sql("requested_at")} AS day,
             coalesce(chain_version, 0) AS chain_version
      FROM serving_log ANTI JOIN review_feedback USING (request_id) WHERE status_code = 200)
WINDOW stratum AS (PARTITION BY day, chain_version) QUALIFY draw_no <= 20"""
