"""DuckDB reference SQL for the queries in `queries.answering`."""

from codelore.queries.common_sql import (
    VALIDATED_REQUESTS,
    PROMPT_INSTRUCTION,
    PARSED_LOG,
    SERVED_CHUNKS,
    EVAL_QUESTIONS,
    top_k_chunks_sql,
    chunk_table,
    context,
    cut,
    extractive_answers_sql,
    words,
)
from codelore.queries.feedback_sql import NEW_EVAL_QUESTIONS_SQL, REQUEST_VERDICTS_SQL
from codelore.queries.ingest_sql import INGESTED_CHUNKS_SQL

_VALID_QUESTIONS_SQL = (
    f"SELECT request_id AS id, question FROM ({VALIDATED_REQUESTS}) WHERE error IS NULL"
)

REQUEST_ANSWERS_SQL = f"""
SELECT request_id, r.question, row_nos,
       CASE WHEN error IS NULL THEN {context("texts")} END AS context, answer, error
FROM ({VALIDATED_REQUESTS}) r
LEFT JOIN ({extractive_answers_sql(_VALID_QUESTIONS_SQL, top_k_chunks_sql(_VALID_QUESTIONS_SQL))}) ON id = request_id"""

ANSWERS_FROM_NOTEBOOKS_SQL = f"""
SELECT id AS question_id, row_nos, doc_uris, answer
FROM ({extractive_answers_sql(EVAL_QUESTIONS, top_k_chunks_sql(EVAL_QUESTIONS, INGESTED_CHUNKS_SQL))})"""

BASELINE_ANSWERS_SQL = f"""
SELECT request_id, CASE WHEN error IS NULL THEN {PROMPT_INSTRUCTION} END AS system_message,
       question AS user_message, CASE WHEN error IS NULL THEN 'No passage found.' END AS answer,
       error
FROM ({VALIDATED_REQUESTS})"""

ANSWER_STEPS_SQL = f"""
SELECT request_id, step_no,
       ['question', 'retrieval', 'context', 'prompt', 'answer'][step_no] AS step,
       flow[step_no] AS step_input, flow[step_no + 1] AS step_output, error
FROM (SELECT request_id, error, unnest(range(1, if(error IS NULL, 6, 2))) AS step_no,
             [body, question, coalesce(array_to_string(row_nos, ','), ''), context,
              {PROMPT_INSTRUCTION} || context, answer] AS flow
      FROM ({REQUEST_ANSWERS_SQL})
      JOIN (SELECT DISTINCT request_id, body FROM chat_requests) USING (request_id))"""

REQUEST_CHECKS_SQL = f"""
SELECT request_id, message_count, last_role, question, error FROM ({VALIDATED_REQUESTS})"""

LAST_TURNS_SQL = """
SELECT conv_id, turn AS last_turn, role AS last_role, text AS question FROM conversations
QUALIFY row_number() OVER (
    PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, text DESC NULLS LAST, role DESC NULLS LAST
) = 1"""

SERVED_CONTEXTS_SQL = f"""
SELECT request_id, coalesce(len(texts), 0) AS passages, {context("texts")} AS context
FROM (SELECT DISTINCT request_id FROM chat_requests)
LEFT JOIN (SELECT id, list(chunk_text ORDER BY hit_rank) AS texts
           FROM ({SERVED_CHUNKS}) GROUP BY id) ON id = request_id"""

LOGGED_PROMPTS_SQL = f"""
SELECT request_id, [struct_pack(role := 'system', content := {PROMPT_INSTRUCTION} || context),
                    struct_pack(role := 'user', content := question)] AS messages
FROM ({SERVED_CONTEXTS_SQL}) JOIN ({_VALID_QUESTIONS_SQL}) ON id = request_id"""

PROMPT_REPLIES_SQL = f"""
SELECT id AS request_id, if(too_long, NULL, 'assistant') AS reply_role,
       if(too_long, NULL, answer) AS reply_content, if(too_long, 'too_long', NULL) AS error
FROM (SELECT *, len({words("question")}) > 1000 AS too_long
      FROM ({extractive_answers_sql(_VALID_QUESTIONS_SQL, SERVED_CHUNKS)}))"""

PARSED_REPLIES_SQL = f"""
SELECT request_id, answer, finish_reason, prompt_tokens, completion_tokens, error
FROM ({PARSED_LOG})"""

_PROSE_CHUNKS = chunk_table("""
    SELECT 'doc_' || doc_id AS file_name,
           '/' || file_name || '/tables/' || file_name AS file_path, text AS file_text
    FROM documents""")

_ANSWERED_CONVERSATIONS = f"""
WITH requests AS (
    SELECT conv_id AS id,
           list(struct_pack(role := role, content := text)
                ORDER BY turn NULLS FIRST, text NULLS FIRST, role NULLS FIRST) AS messages
    FROM conversations GROUP BY conv_id),
asked AS (SELECT id, messages[-1].content AS question FROM requests WHERE question IS NOT NULL),
hits AS MATERIALIZED ({top_k_chunks_sql("FROM asked", _PROSE_CHUNKS)})
FROM requests LEFT JOIN ({extractive_answers_sql("FROM asked", "FROM hits")}) USING (id)
LEFT JOIN (SELECT id, list(struct_pack(row_no, file_name, file_path, chunk_no, chunk_text)
                           ORDER BY hit_rank) AS found
           FROM hits GROUP BY id) USING (id)"""

CONVERSATION_ANSWERS_SQL = f"""
SELECT id AS conv_id, len(messages) AS message_count, question, answer,
       if(question IS NULL, NULL, coalesce(found, [])) AS passages,
       if(question IS NULL, 'no_content', NULL) AS error
FROM ({_ANSWERED_CONVERSATIONS})"""

CONVERSATION_STEPS_SQL = f"""
SELECT id AS conv_id, step.key AS step_path, if(question IS NULL, 'ERROR', 'OK') AS span_status,
       step.value AS step_output, if(step_path = 'chain', messages, NULL) AS messages
FROM (SELECT *, unnest(map_entries(MAP {{
          'chain': answer,
          'chain/branches': NULL,
          'chain/branches/extract_question': question,
          'chain/branches/context': context,
          'chain/branches/context/extract_question': question,
          'chain/branches/context/retrieve': coalesce(array_to_string(row_nos, ','), ''),
          'chain/branches/context/format_context': context,
          'chain/render_prompt': {PROMPT_INSTRUCTION} || context,
          'chain/chat_model': answer,
          'chain/parse_answer': answer}})[:if(question IS NULL, 3, 10)]) AS step
      FROM (SELECT *, {context("texts")} AS context FROM ({_ANSWERED_CONVERSATIONS})))"""

_CORRECTIONS = f"""
SELECT question_id, question AS corrected, question || chr(10) || expert_reply AS file_text
FROM ({NEW_EVAL_QUESTIONS_SQL}) WHERE expert_reply IS NOT NULL"""

CORRECTED_ANSWERS_SQL = f"""
WITH extended AS (
    SELECT row_no, file_path, chunk_text, NULL AS corrected FROM code_chunks
    UNION ALL
    SELECT (SELECT coalesce(max(row_no), -1) FROM code_chunks)
               + row_number() OVER (ORDER BY question_id, chunk_no),
           '/corrections/' || question_id, chunk_text, corrected
    FROM ({cut(_CORRECTIONS)})),
asked AS MATERIALIZED (
    FROM ({_VALID_QUESTIONS_SQL})
    WHERE id IN (SELECT request_id FROM ({REQUEST_VERDICTS_SQL}) WHERE rejections > approvals)),
hits AS MATERIALIZED ({top_k_chunks_sql("FROM asked", "FROM extended")})
SELECT id AS request_id, row_nos, doc_uris, answer,
       id IN (SELECT id FROM hits JOIN asked USING (id) WHERE corrected = asked.question)
           AS own_correction
FROM ({extractive_answers_sql("FROM asked", "FROM hits")})"""
