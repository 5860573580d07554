"""DuckDB reference SQL for the queries in `queries.changes`."""

from codelore.queries.common_sql import (
    CHUNK_COLUMNS,
    CUTOFF,
    DISTINCT_SERVED_PASSAGES,
    apply_change_feed_sql,
    words,
)
from codelore.queries.ingest_sql import PRE_CUTOFF_CHUNKS_SQL, INGESTED_CHUNKS_SQL


def _table_diff_sql(old: str, new: str) -> str:
    return f"""
    SELECT *, if(row_no IN (SELECT row_no FROM {old}), 'update', 'insert') AS change_type
    FROM (FROM {new} EXCEPT FROM {old})
    UNION ALL
    SELECT *, 'delete' FROM {old} ANTI JOIN {new} USING (row_no)"""


INGEST_AND_ROLLBACK_SQL = f"""
WITH earlier AS ({PRE_CUTOFF_CHUNKS_SQL}), later AS ({INGESTED_CHUNKS_SQL})
SELECT *, 1::BIGINT AS commit_version FROM ({_table_diff_sql("earlier", "later")})
UNION ALL
SELECT *, 2 FROM ({_table_diff_sql("later", "earlier")})"""

CONTIGUOUS_KEYS_SQL = f"""
SELECT t.row_no AS old_row_no,
       row_number() OVER (ORDER BY file_path, chunk_no, t.row_no) - 1 AS row_no,
       dense_rank() OVER (ORDER BY file_path) - 1 AS file_no, file_path, chunk_no
FROM ({apply_change_feed_sql()}) t"""

NET_CHANGES_SQL = f"""
WITH later AS (SELECT {CHUNK_COLUMNS} FROM ({apply_change_feed_sql()}))
SELECT * FROM ({_table_diff_sql("code_chunks", "later")})
JOIN (SELECT row_no, max(commit_version) AS commit_version FROM chunk_feed GROUP BY row_no)
USING (row_no)"""

RESTORED_TABLE_SQL = apply_change_feed_sql(
    f"FROM chunk_feed WHERE committed_at <= {CUTOFF}"
)

CHUNK_HISTORY_SQL = """
SELECT row_no,
       row_number() OVER (PARTITION BY row_no ORDER BY from_version NULLS FIRST) AS state_no,
       file_path, chunk_no, chunk_text, from_version, to_version, valid_from, valid_to
FROM (SELECT *, commit_version AS from_version, lead(commit_version) OVER w AS to_version,
             committed_at AS valid_from, lead(committed_at) OVER w AS valid_to
      FROM (FROM code_chunks UNION BY NAME FROM chunk_feed)
      WINDOW w AS (PARTITION BY row_no ORDER BY commit_version NULLS FIRST))
WHERE change_type IS DISTINCT FROM 'delete'"""

EMBEDDING_WORK_SQL = f"""
WITH changes AS (
    SELECT *, change_type <> 'delete' AS upsert, len({words("chunk_text")}) AS n,
           upsert AND chunk_text NOT IN (SELECT chunk_text FROM code_chunks)
           AND row_number() OVER (PARTITION BY chunk_text, upsert ORDER BY commit_version) = 1
           AS is_new
    FROM (SELECT DISTINCT * FROM chunk_feed)
)
SELECT *, (sum(new_words) OVER (ORDER BY commit_version))::BIGINT AS total_new_words
FROM (SELECT commit_version, count(*) FILTER (upsert) AS upserts,
             count(*) FILTER (NOT upsert) AS deletes, sum(if(upsert, n, 0))::BIGINT AS upsert_words,
             count(*) FILTER (is_new) AS new_texts, sum(if(is_new, n, 0))::BIGINT AS new_words
      FROM changes GROUP BY commit_version)"""

STALE_PASSAGES_SQL = f"""
SELECT request_id, hit_rank, s.row_no,
       CASE WHEN change_type = 'delete' THEN 'deleted'
            WHEN f.file_path <> c.file_path THEN 'other_document'
            WHEN f.chunk_text <> c.chunk_text THEN 'edited' END AS staleness, commit_version
FROM ({DISTINCT_SERVED_PASSAGES}) s JOIN code_chunks c ON c.row_no = s.row_no
JOIN chunk_feed f ON f.row_no = s.row_no AND committed_at <= served_at
QUALIFY row_number() OVER (PARTITION BY request_id, hit_rank ORDER BY commit_version DESC) = 1
    AND staleness IS NOT NULL"""
