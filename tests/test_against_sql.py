"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from codelore.queries import (
    answering,
    answering_sql,
    changes,
    changes_sql,
    evaluation,
    evaluation_sql,
    feedback,
    feedback_sql,
    indexing,
    indexing_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    traces,
    traces_sql,
)
from tests.comparing import assert_same_rows, data_dir, run_sql

QUERY_CASES = [
    (ingest.ingest_codebase, ingest_sql.INGESTED_CHUNKS_SQL),
    (ingest.quarantined_sources, ingest_sql.QUARANTINED_SOURCES_SQL),
    (ingest.source_manifest, ingest_sql.SOURCE_STATUS_SQL),
    (ingest.decode_payloads, ingest_sql.DECODED_PAYLOADS_SQL),
    (ingest.chunk_words, ingest_sql.WORD_CHUNKS_SQL),
    (ingest.document_chunks, ingest_sql.FIRST_DOCUMENT_SQL),
    (ingest.reassemble_documents, ingest_sql.REASSEMBLED_DOCUMENTS_SQL),
    (ingest.table_usage, ingest_sql.TABLE_USAGE_SQL),
    (ingest.table_lineage, ingest_sql.TABLE_LINEAGE_SQL),
    (changes.chunk_changes, changes_sql.INGEST_AND_ROLLBACK_SQL),
    (changes.renumber_chunks, changes_sql.CONTIGUOUS_KEYS_SQL),
    (changes.net_chunk_changes, changes_sql.NET_CHANGES_SQL),
    (changes.restore_chunk_table, changes_sql.RESTORED_TABLE_SQL),
    (changes.chunk_history, changes_sql.CHUNK_HISTORY_SQL),
    (changes.embedding_work_by_commit, changes_sql.EMBEDDING_WORK_SQL),
    (changes.stale_citations, changes_sql.STALE_PASSAGES_SQL),
    (indexing.build_vector_index, indexing_sql.BUILT_INDEX_SQL),
    (indexing.sync_vector_index, indexing_sql.SYNCED_INDEX_SQL),
    (indexing.refresh_codebase_index, indexing_sql.REFRESHED_INDEX_SQL),
    (indexing.describe_index, indexing_sql.VECTOR_HEALTH_SQL),
    (indexing.audit_index, indexing_sql.VECTOR_PROBLEMS_SQL),
    (search.search_index, search_sql.HIT_PREVIEWS_SQL),
    (search.search_by_text, search_sql.TEXT_SEARCH_HITS_SQL),
    (search.search_as_of, search_sql.POINT_IN_TIME_HITS_SQL),
    (search.retrieve_passages, search_sql.EVAL_PASSAGES_SQL),
    (search.retrieve_context, search_sql.CONVERSATION_CONTEXTS_SQL),
    (search.retrieve_by_vector, search_sql.VECTOR_HITS_SQL),
    (search.retrieve_pruned, search_sql.VECTOR_HITS_SQL),
    (search.retrieve_requested_hits, search_sql.REQUESTED_VECTOR_HITS_SQL),
    (search.retrieve_by_other_metrics, search_sql.OTHER_METRIC_HITS_SQL),
    (search.probe_recall_curve, search_sql.RECALL_CURVE_SQL),
    (answering.answer_requests, answering_sql.REQUEST_ANSWERS_SQL),
    (answering.answer_conversations, answering_sql.CONVERSATION_ANSWERS_SQL),
    (answering.corrections_to_answers, answering_sql.CORRECTED_ANSWERS_SQL),
    (answering.trace_conversations, answering_sql.CONVERSATION_STEPS_SQL),
    (answering.codebase_to_answers, answering_sql.ANSWERS_FROM_NOTEBOOKS_SQL),
    (answering.answer_without_context, answering_sql.BASELINE_ANSWERS_SQL),
    (answering.trace_answers, answering_sql.ANSWER_STEPS_SQL),
    (answering.validate_requests, answering_sql.REQUEST_CHECKS_SQL),
    (answering.extract_questions, answering_sql.LAST_TURNS_SQL),
    (answering.format_served_context, answering_sql.SERVED_CONTEXTS_SQL),
    (answering.render_prompts, answering_sql.LOGGED_PROMPTS_SQL),
    (answering.generate_replies, answering_sql.PROMPT_REPLIES_SQL),
    (answering.parse_answers, answering_sql.PARSED_REPLIES_SQL),
    (evaluation.evaluate_retrieval, evaluation_sql.RETRIEVAL_SCORES_SQL),
    (evaluation.evaluate_usage_search, evaluation_sql.TABLE_USAGE_RECALL_SQL),
    (evaluation.retrieval_quality_by_k, evaluation_sql.QUALITY_BY_K_SQL),
    (evaluation.compare_chunk_sizes, evaluation_sql.QUALITY_BY_CHUNK_SIZE_SQL),
    (evaluation.compare_embedders, evaluation_sql.QUALITY_BY_DIMENSION_SQL),
    (evaluation.evaluate_answers, evaluation_sql.ANSWER_SCORES_SQL),
    (
        evaluation.retrieval_shift_after_sync,
        evaluation_sql.HITS_BEFORE_AND_AFTER_SYNC_SQL,
    ),
    (evaluation.answer_grounding, evaluation_sql.ANSWER_GROUNDEDNESS_SQL),
    (feedback.feedback_by_request, feedback_sql.REQUEST_VERDICTS_SQL),
    (feedback.feedback_by_document, feedback_sql.DOCUMENT_VERDICTS_SQL),
    (feedback.judged_precision, feedback_sql.JUDGED_PRECISION_SQL),
    (feedback.reviewer_agreement, feedback_sql.AGREEMENT_SQL),
    (feedback.gold_from_feedback, feedback_sql.NEW_EVAL_QUESTIONS_SQL),
    (feedback.sample_for_review, feedback_sql.RATING_SAMPLE_SQL),
    (monitoring.monitor_requests, monitoring_sql.HOURLY_HEALTH_SQL),
    (monitoring.build_request_log, monitoring_sql.REQUEST_RECORDS_SQL),
    (monitoring.compare_chain_versions, monitoring_sql.VERSION_METRICS_SQL),
    (monitoring.cold_starts, monitoring_sql.IDLE_PERIODS_SQL),
    (monitoring.frequent_questions, monitoring_sql.TOP_QUESTIONS_SQL),
    (monitoring.knowledge_gaps, monitoring_sql.POORLY_SERVED_QUESTIONS_SQL),
    (monitoring.document_coverage, monitoring_sql.DOCUMENT_USAGE_SQL),
    (traces.trace_tree, traces_sql.SPAN_PATHS_SQL),
    (traces.step_self_time, traces_sql.SELF_TIME_SQL),
    (traces.failure_origins, traces_sql.FAILURE_ORIGINS_SQL),
    (streams.sync_index_stream, streams_sql.VERSIONED_INDEX_SQL),
    (streams.answer_request_stream, streams_sql.STREAMED_ANSWERS_SQL),
    (streams.ingest_export_stream, streams_sql.CURRENT_NOTEBOOK_CHUNKS_SQL),
    (streams.monitor_request_stream, streams_sql.ON_TIME_HOURLY_METRICS_SQL),
    (streams.outage_stream, streams_sql.INCIDENTS_SQL),
    (streams.closed_hours_stream, streams_sql.FINALIZED_HOURLY_METRICS_SQL),
    (streams.merge_feedback_stream, streams_sql.RATING_HISTORIES_SQL),
    (streams.unanswered_request_stream, streams_sql.ALERTS_SQL),
    (streams.assemble_trace_stream, streams_sql.TRACE_SUMMARIES_SQL),
    (streams.chat_session_stream, streams_sql.CHAT_SESSIONS_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql", QUERY_CASES, ids=[q.__name__ for q, _ in QUERY_CASES]
)


@parametrize_queries
def test_matches_sql_on_standard_tables(spark, query, sql):
    input_dir = data_dir("sf0.001")
    assert_same_rows(query(spark, input_dir), run_sql(sql, input_dir))


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), run_sql(sql, odd_tables))


# Together these queries cover the main large-table code paths; the rest are opt-in.
_ALWAYS_RUN_LARGE_MODE = {
    "ingest_codebase",
    "sync_vector_index",
    "answer_requests",
    "stale_citations",
    "step_self_time",
    "feedback_by_document",
    "monitor_request_stream",
}


def _make_large_mode_case(query, sql):
    marks = () if query.__name__ in _ALWAYS_RUN_LARGE_MODE else pytest.mark.exhaustive
    return pytest.param(query, sql, id=query.__name__, marks=marks)


@pytest.mark.parametrize(
    "query, sql", [_make_large_mode_case(*case) for case in QUERY_CASES]
)
def test_matches_sql_in_large_table_mode(spark, as_if_large, configure, query, sql):
    configure({"tileBytes": 250_000})
    input_dir = data_dir("sf0.001")
    assert_same_rows(query(spark, input_dir), run_sql(sql, input_dir))
