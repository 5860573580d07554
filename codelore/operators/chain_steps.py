"""Per-request traces of the chain's nested steps, for debugging answers."""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

_QUESTION_STEP_PATH = "chain/branches/extract_question"
_RETRIEVAL_STEP_PATH = "chain/branches/context/retrieve"
_MODEL_STEP_PATH = "chain/chat_model"
_STEP_SCHEMA = "struct<path: string, parent: string, input: string, output: string>"


def build_nested_steps(answers: DataFrame, request_col: str) -> DataFrame:
    """Explode the result of `chain.answer`, which must keep `request_col`, into one row per step.

    Each row has request_id, step_path (the full path from the root), parent_path, step_input,
    step_output, span_status ("OK" or "ERROR") and failure. The root also has `request_col` set.
    An error and its message propagate from the failed step to its ancestors. Later steps never ran
    and are omitted. The trace is derived from the answer columns, so no model is called.
    """
    failed_path = (
        when(isnull("error"), None)
        .when(isnull("question"), _QUESTION_STEP_PATH)
        .when(isnull("passages"), _RETRIEVAL_STEP_PATH)
        .otherwise(_MODEL_STEP_PATH)
    )
    steps = _steps_in_completion_order(request_as_json(answers, request_col))
    spans = (
        struct(lit(path), lit(posixpath.dirname(path)), *step_io).cast(_STEP_SCHEMA)
        for path, step_io in steps.items()
    )
    exploded = answers.select(
        "request_id",
        request_col,
        "error",
        failed_path.alias("failed"),
        posexplode(array(*spans)).alias("place", "step"),
    )
    path = col("step.path")
    is_root = col("step.parent") == ""
    has_failed = concat("failed", lit("/")).startswith(concat(path, lit("/")))
    precedes_failure = col("place") + 1 < array_position(
        lit(list(steps)), col("failed")
    )
    is_ok = isnull("failed") | precedes_failure
    return exploded.where(is_ok | has_failed).select(
        "request_id",
        path.alias("step_path"),
        when(~is_root, col("step.parent")).alias("parent_path"),
        col("step.input").alias("step_input"),
        when(is_ok, col("step.output")).alias("step_output"),
        when(is_ok, "OK").otherwise("ERROR").alias("span_status"),
        when(~is_ok, col("error")).alias("failure"),
        when(is_root, col(request_col)).alias(request_col),
    )


def request_as_json(requests: DataFrame, request_col: str) -> Column:
    """Return the request as a JSON string, serializing typed messages if needed."""
    return (
        col(request_col)
        if dict(requests.dtypes)[request_col] == "string"
        else to_json(request_col)
    )


def format_hit_keys() -> Column:
    """Return a row's passage IDs as a comma-separated string in rank order."""
    return array_join(col("passages.id").cast("array<string>"), ",")


def _steps_in_completion_order(request: Column) -> dict[str, tuple[Column, Column]]:
    """Map each step path to its input and output, in post-order (children before parents)."""
    question = col("question")
    context = col("context")
    answer = col("answer")
    return {
        _QUESTION_STEP_PATH: (request, question),
        "chain/branches/context/extract_question": (request, question),
        _RETRIEVAL_STEP_PATH: (question, format_hit_keys()),
        "chain/branches/context/format_context": (format_hit_keys(), context),
        "chain/branches/context": (request, context),
        "chain/branches": (request, lit(None)),
        "chain/render_prompt": (context, col("messages")[0]["content"]),
        _MODEL_STEP_PATH: (to_json("messages"), answer),
        "chain/parse_answer": (answer, answer),
        "chain": (request, answer),
    }
