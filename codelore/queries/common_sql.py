"""Shared DuckDB SQL fragments for the reference queries. Brute force, so for small tables only."""

CUTOFF = "TIMESTAMPTZ '2025-03-10 00:00:00+00'"
PROMPT_INSTRUCTION = (
    "'Answer from these passages and skip any that do not help.' || chr(10) || chr(10)"
)
CHUNK_COLUMNS = "row_no, file_no, file_name, file_path, chunk_no, chunk_text"

# Matches a run of characters other than the 29 whitespace delimiters.
_WORD_PATTERN = (
    r"[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def words(text: str) -> str:
    """Return SQL that splits text into a list of words."""
    return f"regexp_extract_all(coalesce({text}, ''), '{_WORD_PATTERN}')"


def chunk_words_sql(word_list: str, chunk_size: str = "100") -> str:
    """Return SQL that groups a word list into chunks of up to `chunk_size` words."""
    return f"""list_transform(range(0, len({word_list}), {chunk_size}),
        lambda skipped: array_to_string({word_list}[skipped + 1:skipped + {chunk_size}], ' '))"""


def utc_day_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"to_timestamp(epoch_us({timestamp}) // 3600000000 * 3600)"


def cut(documents: str, chunk_size: str = "100") -> str:
    """Return SQL that explodes file_text into one row per chunk, with chunk_no and chunk_text."""
    return f"""
    SELECT * EXCLUDE (file_text, w, groups), generate_subscripts(groups, 1) AS chunk_no,
           unnest(groups) AS chunk_text
    FROM (SELECT *, {chunk_words_sql("w", chunk_size)} AS groups
          FROM (SELECT *, {words("file_text")} AS w FROM ({documents})))"""


def chunk_table(documents: str) -> str:
    """Return SQL that builds the numbered chunk table from file_name, file_path and file_text."""
    numbered = f"""SELECT *, row_number() OVER (ORDER BY file_path, file_name) - 1 AS file_no
                   FROM ({documents})"""
    return f"""
    SELECT row_number() OVER (ORDER BY file_no, chunk_no) - 1 AS row_no,
           file_no, file_name, file_path, chunk_no, chunk_text
    FROM ({cut(numbered)})"""


def embedded(source: str, text_col: str, width: int = 256) -> str:
    """Return SQL that adds a feature-hashed `embedding`, dropping rows with null text."""
    return f"""
    WITH source AS MATERIALIZED ({source}),
    hashes AS (
        SELECT t, ('0x' || md5(word)[:8])::BIGINT AS h
        FROM (SELECT t, unnest({words("t")}) AS word FROM (SELECT DISTINCT {text_col} AS t FROM source))
    ),
    sums AS (
        SELECT t, h % {width} AS p, sum(1 - 2 * (h // {width} % 2)) AS v FROM hashes GROUP BY ALL
    ),
    vectors AS (
        SELECT t, list(coalesce(v, 0)::FLOAT ORDER BY p) AS embedding
        FROM (SELECT t, unnest(range({width})) AS p FROM (SELECT DISTINCT {text_col} AS t FROM source))
        LEFT JOIN sums USING (t, p) GROUP BY t
    )
    SELECT source.*, embedding FROM source JOIN vectors ON t = source.{text_col}"""


def index_rows_sql(chunks: str) -> str:
    """Return SQL that adds the index columns embedding, text_hash and embedder_id to chunks."""
    return f"""SELECT *, sha256(chunk_text) AS text_hash, 'hash-256' AS embedder_id
               FROM ({embedded(chunks, "chunk_text")})"""


def top_k_chunks_sql(
    questions: str,
    chunks: str = "FROM code_chunks",
    k: str = "3",
    ties: str = "c.row_no",
    width: int = 256,
    visible: str = "true",
) -> str:
    """Return SQL for the top-k chunks (alias `c`) per question (alias `q`) by cosine similarity.

    `questions` must have id and question columns. The result has id, hit_rank, score and the
    chunk columns.
    """

    def vectors_with_norms_sql(source: str, text_col: str) -> str:
        return f"""SELECT * EXCLUDE (embedding), row_number() OVER () AS n,
                          embedding::DOUBLE[] AS v, list_dot_product(v, v) AS squared
                   FROM ({embedded(source, text_col, width)})"""

    return f"""
    WITH q AS MATERIALIZED ({vectors_with_norms_sql(questions, "question")}),
    c AS MATERIALIZED ({vectors_with_norms_sql(chunks, "chunk_text")}),
    best AS (
        SELECT q.id, c.n,
               coalesce(round(list_dot_product(q.v, c.v)
                              / nullif(sqrt(q.squared * c.squared), 0), 6), 0) AS score,
               row_number() OVER (PARTITION BY q.id ORDER BY score DESC, {ties}) AS hit_rank
        FROM q JOIN c ON {visible} QUALIFY hit_rank <= {k}
    )
    SELECT id, hit_rank, score, c.* EXCLUDE (n, v, squared) FROM best JOIN c USING (n)"""


def apply_change_feed_sql(feed: str = "FROM chunk_feed") -> str:
    """Return SQL for the chunk table after a change feed, with each row's last commit_version."""
    return f"""
    SELECT {CHUNK_COLUMNS}, commit_version
    FROM (FROM code_chunks UNION ALL BY NAME ({feed}))
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY commit_version DESC NULLS LAST) = 1
        AND change_type IS DISTINCT FROM 'delete'"""


def context(texts: str) -> str:
    """Return SQL that formats a list of passage texts as prompt context."""
    lines = (
        f"list_transform({texts}, lambda passage: 'Passage: ' || passage || chr(10))"
    )
    return f"coalesce(array_to_string({lines}, ''), '')"


def extractive_answers_sql(questions: str, hits: str) -> str:
    """Return SQL that collects each question's hits into lists and adds the extractive answer."""
    word_overlap = f"len(list_intersect({words('question')}, {words('chunk_text')}))"
    return f"""
    SELECT id, question,
           coalesce(list(row_no ORDER BY hit_rank) FILTER (hit_rank NOTNULL), []) AS row_nos,
           coalesce(list(file_path ORDER BY hit_rank) FILTER (hit_rank NOTNULL), []) AS doc_uris,
           coalesce(list(chunk_text ORDER BY hit_rank) FILTER (hit_rank NOTNULL), []) AS texts,
           CASE WHEN count(hit_rank) = 0 THEN 'No passage found.'
                ELSE first(coalesce(array_to_string({words("chunk_text")}[:500], ' '), '')
                           ORDER BY {word_overlap} DESC, hit_rank) END AS answer
    FROM ({questions}) LEFT JOIN ({hits}) USING (id) GROUP BY id, question"""


def _json_string_sql(json_col: str, path: str) -> str:
    return f"CASE WHEN json_type({json_col}, '{path}') = 'VARCHAR' THEN {json_col} ->> '{path}' END"


def _json_bigint_sql(path: str) -> str:
    return f"""CASE WHEN error IS NULL AND json_type(j, '{path}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(j ->> '{path}' AS BIGINT) END"""


VALIDATED_REQUESTS = f"""
SELECT *, {_json_string_sql("j", "$.messages[#-1].content")} AS question,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_array_length(j, '$.messages'), 0) = 0 THEN 'no_messages'
            WHEN question IS NULL THEN 'no_content' END AS error,
       CASE WHEN error IS NULL THEN json_array_length(j, '$.messages')::BIGINT END AS message_count,
       CASE WHEN error IS NULL THEN {_json_string_sql("j", "$.messages[#-1].role")} END AS last_role
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS j FROM chat_requests)"""

PARSED_LOG = f"""
SELECT *, {_json_string_sql("j", "$.content")} AS answer,
       CASE WHEN reply IS NULL THEN 'no_reply'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN answer IS NULL THEN 'no_content' END AS error,
       CASE WHEN error IS NULL THEN {_json_string_sql("j", "$.finish_reason")} END AS finish_reason,
       {_json_bigint_sql("$.usage.prompt_tokens")} AS prompt_tokens,
       {_json_bigint_sql("$.usage.completion_tokens")} AS completion_tokens
FROM (SELECT DISTINCT *, CASE WHEN json_valid(reply) THEN reply END AS j FROM serving_log)"""

DISTINCT_SERVED_PASSAGES = "SELECT DISTINCT * FROM served_passages"

SERVED_CHUNKS = f"""
SELECT request_id AS id, hit_rank, code_chunks.* FROM ({DISTINCT_SERVED_PASSAGES}) JOIN code_chunks USING (row_no)"""

EVAL_QUESTIONS = "SELECT question_id AS id, question FROM eval_questions"
