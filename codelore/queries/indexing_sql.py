"""DuckDB reference SQL for the queries in `queries.indexing`."""

from codelore.queries.common_sql import (
    CHUNK_COLUMNS,
    index_rows_sql,
    apply_change_feed_sql,
)
from codelore.queries.ingest_sql import PRE_CUTOFF_CHUNKS_SQL, INGESTED_CHUNKS_SQL


def is_valid_vector_sql(vector: str) -> str:
    """Return SQL that checks that a vector is non-empty and all its elements are finite."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) > 0 AND {finite_count} = len({vector}), false)"


def refreshed_index_sql(previous_chunks: str, current_chunks: str) -> str:
    """Return SQL for the index after a refresh from `previous_chunks` to `current_chunks`."""
    return index_rows_sql(f"""
    WITH earlier AS ({previous_chunks})
    SELECT {CHUNK_COLUMNS},
           CASE WHEN unchanged THEN 'kept'
                WHEN chunk_text IN (SELECT chunk_text FROM earlier) THEN 'reused'
                ELSE 'embedded' END AS vector_source
    FROM ({current_chunks})
    LEFT JOIN (SELECT *, true AS unchanged FROM earlier) USING ({CHUNK_COLUMNS})""")


_IS_ZERO_VECTOR = "len(list_filter(embedding, lambda x: x <> 0)) = 0"

BUILT_INDEX_SQL = index_rows_sql("FROM code_chunks")

SYNCED_INDEX_SQL = index_rows_sql(f"""
    SELECT {CHUNK_COLUMNS},
           CASE WHEN commit_version IS NULL THEN 'kept'
                WHEN chunk_text IN (SELECT chunk_text FROM code_chunks) THEN 'reused'
                ELSE 'embedded' END AS vector_source
    FROM ({apply_change_feed_sql()})""")

REFRESHED_INDEX_SQL = refreshed_index_sql(PRE_CUTOFF_CHUNKS_SQL, INGESTED_CHUNKS_SQL)

VECTOR_HEALTH_SQL = f"""
SELECT embedder_id, coalesce(len(embedding), 0) AS width, count(*) AS vectors,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND {_IS_ZERO_VECTOR}) AS zero_vectors,
       avg(CASE WHEN usable
                THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) END)
           AS mean_norm,
       min(embedded_at) AS first_embedded_at, max(embedded_at) AS last_embedded_at
FROM (SELECT *, {is_valid_vector_sql("embedding")} AS usable FROM chunk_vectors) GROUP BY ALL"""

VECTOR_PROBLEMS_SQL = f"""
SELECT coalesce(t.row_no, v.row_no) AS row_no,
       CASE WHEN t.row_no IS NULL THEN 'orphan'
            WHEN v.row_no IS NULL THEN 'missing'
            WHEN embedder_id <> 'dense-v2' THEN 'other_embedder'
            WHEN NOT {is_valid_vector_sql("embedding")} OR len(embedding) <> 64 OR {_IS_ZERO_VECTOR}
            THEN 'bad_vector'
            WHEN c.chunk_text IS DISTINCT FROM t.chunk_text THEN 'outdated' END AS problem,
       t.file_path
FROM ({apply_change_feed_sql()}) t FULL JOIN chunk_vectors v ON v.row_no = t.row_no
LEFT JOIN code_chunks c ON c.row_no = t.row_no
WHERE problem IS NOT NULL"""
