"""DuckDB reference SQL for the queries in `queries.ingest`."""

from codelore.queries.common_sql import CUTOFF, chunk_table, chunk_words_sql, words

_EXCLUDED_NAMES = "('archive', 'sandbox', 'scratch', 'templates')"

_SOURCES = """
SELECT entry_path, replace(entry_name, '/', '') AS file_name,
       replace(entry_path || 'tables/' || file_name, 'file:', '') AS file_path
FROM workspace_entries"""

INCLUDED_SOURCES = f"""
SELECT DISTINCT file_name, file_path FROM ({_SOURCES}) WHERE file_name NOT IN {_EXCLUDED_NAMES}"""

DECODED_EXPORTS = """
SELECT export_id, notebook_path, exported_at, try(decode(bytes)) AS file_text,
       CASE WHEN content IS NULL THEN 'no_content' WHEN bytes IS NULL THEN 'bad_base64'
            WHEN file_text IS NULL THEN 'bad_utf8' END AS error
FROM (SELECT *, CASE WHEN length(kept) % 4 = 0 AND regexp_full_match(kept, '[^=]*={0,2}')
                     THEN from_base64(kept) END AS bytes
      FROM (SELECT DISTINCT *, regexp_replace(content, '[^A-Za-z0-9+/=]', '', 'g') AS kept
            FROM notebook_exports))"""

IS_LATEST_EXPORT = "row_number() OVER (PARTITION BY notebook_path ORDER BY exported_at DESC, export_id DESC) = 1"


def _ingested_chunks_sql(condition: str) -> str:
    return chunk_table(f"""
        SELECT file_name, file_path, file_text FROM ({INCLUDED_SOURCES})
        JOIN (FROM ({DECODED_EXPORTS}) WHERE {condition} QUALIFY {IS_LATEST_EXPORT})
          ON notebook_path = file_path
        WHERE error IS NULL""")


INGESTED_CHUNKS_SQL = _ingested_chunks_sql("true")

PRE_CUTOFF_CHUNKS_SQL = _ingested_chunks_sql(f"exported_at < {CUTOFF}")

QUARANTINED_SOURCES_SQL = f"""
SELECT file_name, file_path, if(export_id IS NULL, 'no_export', error) AS reason
FROM ({INCLUDED_SOURCES})
LEFT JOIN (FROM ({DECODED_EXPORTS}) QUALIFY {IS_LATEST_EXPORT}) ON notebook_path = file_path
WHERE reason IS NOT NULL"""

SOURCE_STATUS_SQL = f"""
SELECT entry_path, file_name, file_path,
       CASE WHEN file_name IN {_EXCLUDED_NAMES} THEN 'excluded'
            WHEN count(e.export_id) = 0 THEN 'missing' ELSE 'ready' END AS status,
       count(DISTINCT e.export_id) AS exports,
       first(e.export_id ORDER BY exported_at DESC, e.export_id DESC) AS export_id
FROM ({_SOURCES}) LEFT JOIN notebook_exports e ON notebook_path = file_path
GROUP BY entry_path, file_name, file_path"""

DECODED_PAYLOADS_SQL = (
    f"SELECT export_id, notebook_path, file_text, error FROM ({DECODED_EXPORTS})"
)

WORD_CHUNKS_SQL = f"""
SELECT doc_id, len(w) AS word_count, {chunk_words_sql("w")} AS chunks
FROM (SELECT doc_id, {words("text")} AS w FROM documents)"""

FIRST_DOCUMENT_SQL = (
    "FROM code_chunks WHERE file_no = (SELECT min(file_no) FROM code_chunks)"
)

REASSEMBLED_DOCUMENTS_SQL = f"""
SELECT file_path, coalesce(array_to_string(w, ' '), '') AS file_text, chunk_count,
       len(w) AS word_count
FROM (SELECT file_path, count(*) AS chunk_count,
             flatten(list({words("chunk_text")} ORDER BY chunk_no, row_no)) AS w
      FROM code_chunks GROUP BY file_path)"""

_MENTIONS = """
FROM (SELECT *, unnest(regexp_extract_all(chunk_text, '[A-Za-z0-9_]+')) AS name FROM code_chunks)
WHERE name <> file_name AND name IN (SELECT file_name FROM code_chunks)"""

TABLE_USAGE_SQL = f"""
SELECT name AS table_name, file_path, count(*) AS mentions, count(DISTINCT row_no) AS chunks,
       min(row_no) AS first_row_no
FROM ({_MENTIONS}) GROUP BY ALL"""

TABLE_LINEAGE_SQL = f"""
WITH RECURSIVE reads AS (SELECT DISTINCT file_name AS reader, name FROM ({_MENTIONS})),
routes(table_name, source_name, hops) USING KEY (table_name, source_name) AS (
    SELECT reader, name, 1::BIGINT FROM reads
    UNION ALL
    SELECT DISTINCT r.table_name, name, r.hops + 1
    FROM routes r JOIN reads ON reader = r.source_name
    ANTI JOIN recurring.routes known ON known.table_name = r.table_name AND known.source_name = name
    WHERE name <> r.table_name
)
SELECT * FROM routes"""
