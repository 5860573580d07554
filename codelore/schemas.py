"""Input table schemas and schema validation."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

CHUNK_SCHEMA = {
    "row_no": "bigint",
    "file_no": "bigint",
    "file_name": "string",
    "file_path": "string",
    "chunk_no": "bigint",
    "chunk_text": "string",
}
CHUNK_COLUMNS = tuple(CHUNK_SCHEMA)

TABLE_SCHEMAS = {
    "workspace_entries": {
        "entry_path": "string",
        "entry_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
    },
    "notebook_exports": {
        "export_id": "bigint",
        "notebook_path": "string",
        "exported_at": "timestamp",
        "file_type": "string",
        "content": "string",
    },
    "code_chunks": CHUNK_SCHEMA,
    "chunk_feed": {
        **CHUNK_SCHEMA,
        "change_type": "string",
        "commit_version": "bigint",
        "committed_at": "timestamp",
    },
    "chunk_vectors": {
        "row_no": "bigint",
        "embedder_id": "string",
        "embedding": "array<float>",
        "embedded_at": "timestamp",
    },
    "search_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "query_text": "string",
        "result_columns": "array<string>",
        "num_results": "int",
        "embedder_id": "string",
        "query_vector": "array<float>",
    },
    "chat_requests": {
        "request_id": "bigint",
        "conversation_id": "bigint",
        "user_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "serving_log": {
        "request_id": "bigint",
        "user_id": "bigint",
        "requested_at": "timestamp",
        "logged_at": "timestamp",
        "chain_version": "int",
        "status_code": "int",
        "latency_ms": "double",
        "reply": "string",
    },
    "served_passages": {
        "request_id": "bigint",
        "hit_rank": "int",
        "row_no": "bigint",
        "doc_uri": "string",
        "score": "double",
        "served_at": "timestamp",
    },
    "trace_spans": {
        "span_id": "bigint",
        "request_id": "bigint",
        "parent_span_id": "bigint",
        "user_id": "bigint",
        "step_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "span_status": "string",
        "failure": "struct<kind:string,detail:string>",
    },
    "review_feedback": {
        "feedback_id": "bigint",
        "request_id": "bigint",
        "reviewer_id": "bigint",
        "rated_at": "timestamp",
        "approved": "boolean",
        "correction": "string",
        "passage_marks": "array<struct<hit_rank:int,relevant:boolean>>",
    },
    "eval_questions": {
        "question_id": "bigint",
        "question": "string",
        "relevant_paths": "array<string>",
        "expert_reply": "string",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select exactly the columns in `schema`, in order, and cast them to their declared types.

    Numeric types of a different width and timestamps without a time zone are cast. A missing column
    or incompatible type raises a `ValueError` whose message includes `table_name`.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if _get_type_family(actual_types.get(name, "")) != _get_type_family(dtype)
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"cast({name} as {dtype}) as {name}" for name, dtype in schema.items())
    )


def _get_type_family(dtype: str) -> str:
    dtype = re.sub(r"\b(tiny|small|big)int\b", "int", dtype)
    return dtype.replace("double", "float").replace("timestamp_ntz", "timestamp")
