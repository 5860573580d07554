"""The RAG chain: request, question, passages, context, prompt, reply, answer.

Each step adds columns to a DataFrame, so custom steps can be inserted with `DataFrame.transform`.
A row that fails a step records an `error` and does not affect other rows.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from codelore.functions.json_fields import JsonField, with_json_fields
from codelore.models import ChatModel, Prompt
from codelore.models.factories import with_loaded_model
from codelore.operators.chain_steps import request_as_json, format_hit_keys
from codelore.operators.materialize import materialize
from codelore.operators.retrieval import (
    Retriever,
    with_passage_struct,
    deduplicate_questions,
    collect_passages,
    join_question_results,
    with_passages,
)
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join, spread

TEMPLATE = "Answer from these passages and skip any that do not help.\n\n{context}"

# Chain defaults: the prefix of each passage in the context, and the sampling parameters.
PASSAGE_PREFIX = "Passage: "
TEMPERATURE = 0.01
MAX_TOKENS = 500

_PLACEHOLDER = "{context}"

_REQUEST_FIELDS = {
    "message_count": JsonField("length", ("messages",)),
    "last_role": JsonField("string", ("messages", -1, "role")),
    "question": JsonField("string", ("messages", -1, "content")),
}
_REPLY_FIELDS = {
    "answer": JsonField("string", ("content",)),
    "finish_reason": JsonField("string", ("finish_reason",)),
    "prompt_tokens": JsonField("integer", ("usage", "prompt_tokens")),
    "completion_tokens": JsonField("integer", ("usage", "completion_tokens")),
}

# Takes prompts and a model and adds the reply and error columns, like `generate`.
Generator = Callable[[DataFrame, ChatModel], DataFrame]


def get_request_column(requests: DataFrame) -> str:
    """Return the request column name: `body` (JSON) if present, otherwise `messages` (typed)."""
    return "body" if "body" in requests.columns else "messages"


def validate_requests(requests: DataFrame, request_col: str | None = None) -> DataFrame:
    """Deduplicate by request_id and add message_count, last_role, question and error.

    `request_col` (default: `get_request_column`) holds JSON or an array of (role, content) structs.
    The question is the content of the last message, regardless of role. For invalid requests, error
    is "malformed", "no_messages" or "no_content", and the other three columns are null.
    """
    request_col = request_col or get_request_column(requests)
    deduplicated = spread(requests, "request_id").dropDuplicates(["request_id"])
    if isinstance(requests.schema[request_col].dataType, ArrayType):
        fields = struct(
            array_size(request_col).cast("long").alias("message_count"),
            try_element_at(request_col, lit(-1))["role"].alias("last_role"),
            "question",
        )
        parsed = extract_question(deduplicated, request_col).withColumn(
            "_request", fields
        )
    else:
        parsed = with_json_fields(
            deduplicated, request_col, "_request", _REQUEST_FIELDS
        )
    request = col("_request")
    error = (
        when(request.isNull(), "malformed")
        .when(coalesce(request["message_count"], lit(0)) == 0, "no_messages")
        .when(request["question"].isNull(), "no_content")
    )
    field_cols = (
        when(error.isNull(), request[name]).alias(name) for name in _REQUEST_FIELDS
    )
    return parsed.select(*requests.columns, *field_cols, error.alias("error"))


def get_valid_questions(requests: DataFrame, *columns: str) -> DataFrame:
    """Return request_id, question and the given columns for each valid request."""
    validated = validate_requests(requests).select("request_id", "question", *columns)
    return validated.where(isnotnull("question"))


def extract_question(requests: DataFrame, messages_col: str = "messages") -> DataFrame:
    """Add `question`: the content of the last message in an array of message structs."""
    return requests.withColumn(
        "question", try_element_at(messages_col, lit(-1))["content"]
    )


def get_last_turns(conversations: DataFrame) -> DataFrame:
    """Given one row per turn, return each conversation's last turn, with its text as `question`."""
    return keep_latest_per_key(
        conversations, ["conv_id"], ["turn", "text", "role"]
    ).select(
        "conv_id",
        col("turn").alias("last_turn"),
        col("role").alias("last_role"),
        col("text").alias("question"),
    )


def conversations_to_requests(conversations: DataFrame) -> DataFrame:
    """Aggregate conversations stored as one row per turn into typed requests keyed by conv_id.

    Messages are sorted ascending by turn, text and role, nulls first. Duplicate rows are preserved.
    """
    turns = sort_array(collect_list(struct("turn", "text", "role")))
    messages = transform(
        turns,
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("content")),
    )
    by_request = conversations.groupBy(col("conv_id").alias("request_id"))
    return by_request.agg(messages.alias("messages"))


def with_served_passages(
    requests: DataFrame, served_hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Add the `passages` logged for each request_id, dropping hits with no matching chunk."""
    hits = served_hits.select("request_id", "hit_rank", "row_no", "score").distinct()
    chunk_texts = chunks.select("row_no", "chunk_text", "file_path")
    hits = skew_lookup_join(hits, chunk_texts, ["row_no"], keys_like=served_hits)
    return collect_passages(requests, with_passage_struct(hits), "request_id")


def format_context(df: DataFrame, prefix: str = PASSAGE_PREFIX) -> DataFrame:
    """Add `context`: the row's `passages` concatenated, each prefixed and newline-terminated."""
    lines = transform(
        "passages.text", lambda text: concat(lit(prefix), text, lit("\n"))
    )
    return df.withColumn("context", array_join(lines, ""))


def retrieve_context(questions: DataFrame, retriever: Retriever) -> DataFrame:
    """Add the passages and context for each row's question, without calling a chat model."""
    return format_context(with_passages(questions, retriever))


def check_template(template: str) -> None:
    """Raise a `ValueError` if the template is missing the context placeholder."""
    if _PLACEHOLDER not in template:
        raise ValueError(f"the prompt template must contain {_PLACEHOLDER}")


def message(role: str, content: Column) -> Column:
    """Build a (role, content) chat message struct."""
    return struct(lit(role).alias("role"), content.alias("content"))


def render_prompt(df: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Add `messages`: the rendered template as the system message, then the user's question.

    The template is split before the context is inserted, so braces and escapes in the data stay
    literal. `messages` is null if the question or context is null.
    """
    check_template(template)
    prefix, *segments = map(lit, template.split(_PLACEHOLDER))
    system_prompt = concat(
        prefix, *(concat("context", segment) for segment in segments)
    )
    messages = array(message("system", system_prompt), message("user", col("question")))
    is_complete = isnotnull("question") & isnotnull("context")
    return df.withColumn("messages", when(is_complete, messages))


def generate(
    prompts: DataFrame,
    model: ChatModel,
    temperature: float = TEMPERATURE,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Call the model with each row's `messages` and add its `reply` message or an `error`.

    Both are null for rows without messages. Recomputing the result calls the model again, so
    materialize it before reuse.
    """
    concurrency = getattr(model, "concurrency", None)
    if concurrency:
        # Spark sizes partitions by bytes, which could put hours of slow calls in a single task.
        prompts = prompts.repartition(
            prompts.sparkSession.sparkContext.defaultParallelism
        )

    @arrow_udf("struct<content: string, error: string>")
    def chat(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for loaded_model, batch in with_loaded_model(model, batches):
            yield _generate_batch_replies(
                loaded_model, batch, concurrency, (temperature, max_tokens)
            )

    passage_texts = col("passages.text") if "passages" in prompts.columns else array()
    model_input = struct(
        "messages.role", "messages.content", passage_texts.cast("array<string>")
    )
    result = chat.asNondeterministic()(model_input)
    content = col("_outcome.content")
    reply = when(content.isNotNull(), message("assistant", content))
    return (
        prompts.withColumn("_outcome", result)
        .withColumns({"reply": reply, "error": col("_outcome.error")})
        .drop("_outcome")
    )


def parse_answer(df: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Extract the reply's text into `answer` and drop the reply column.

    A reply logged as JSON also yields finish_reason, prompt_tokens, completion_tokens and error.
    If error is set ("no_reply", "malformed" or "no_content"), the other fields are null.
    """
    if isinstance(df.schema[reply_col].dataType, StructType):
        return df.withColumn("answer", col(reply_col)["content"]).drop(reply_col)
    has_answer = isnotnull("_reply.answer")
    error = (
        when(isnull(reply_col), "no_reply")
        .when(isnull("_reply"), "malformed")
        .when(~has_answer, "no_content")
    )
    return (
        with_json_fields(df, reply_col, "_reply", _REPLY_FIELDS)
        .withColumns(
            {name: when(has_answer, col("_reply")[name]) for name in _REPLY_FIELDS}
        )
        .withColumn("error", error)
        .drop(reply_col, "_reply")
    )


def answer_questions(
    df: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    template: str = TEMPLATE,
    generator: Generator = generate,
) -> DataFrame:
    """Add passages, context, messages, answer and error to each row with a `question`.

    Retrieval and generation run once per distinct question, and the results are joined back.
    A question rejected by the embedder gets that error and null passages, and skips the model call.
    """
    check_template(template)
    questions = deduplicate_questions(df)
    retrieved = collect_passages(questions, retriever(questions), "text_key")
    embedding_error = col("refusal") if "refusal" in retrieved.columns else lit(None)
    retrieved = retrieved.withColumn(
        "passages", when(embedding_error.isNull(), col("passages"))
    )
    answers = parse_answer(
        generator(render_prompt(format_context(retrieved), template), model)
    )
    answers = answers.withColumn("error", coalesce(embedding_error, "error"))
    # Context and messages duplicate the passage text, so rebuild them rather than shuffle them.
    joined = join_question_results(df, answers.drop("context", "messages", "refusal"))
    return render_prompt(format_context(joined), template)


def answer(
    requests: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    template: str = TEMPLATE,
    generator: Generator = generate,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run the full chain on JSON or typed requests; return one row per request_id, valid or not.

    The result has request_id, the request columns in `keep` and those from `answer_questions`.
    """
    validation_error = col("error").alias("_refusal")
    validated = validate_requests(requests).select(
        "request_id", *keep, "question", validation_error
    )
    answers = answer_questions(
        materialize(validated), retriever, model, template, generator
    )
    return _coalesce_errors(answers)


def answer_without_context(
    requests: DataFrame, model: ChatModel, template: str = TEMPLATE
) -> DataFrame:
    """Run the chain with an empty context, as a baseline for measuring the effect of retrieval.

    The model is called once per distinct question.
    """

    def with_messages(df: DataFrame) -> DataFrame:
        return render_prompt(df.withColumn("context", lit("")), template)

    validation_error = col("error").alias("_refusal")
    validated = materialize(
        validate_requests(requests).select("request_id", "question", validation_error)
    )
    answers = parse_answer(
        generate(with_messages(deduplicate_questions(validated)), model)
    )
    joined = join_question_results(validated, answers.drop("context", "messages"))
    return _coalesce_errors(with_messages(joined))


def trace_answers(answers: DataFrame, request_col: str = "body") -> DataFrame:
    """Explode the result of `answer` into one row per step, with its input and output.

    `answers` must include `request_col`. An error is reported on the step that raised it, and later
    steps are omitted.
    """
    outputs = {
        "question": col("question"),
        "retrieval": format_hit_keys(),
        "context": col("context"),
        "prompt": col("messages")[0]["content"],
        "answer": col("answer"),
    }
    inputs = [request_as_json(answers, request_col), *outputs.values()]
    last_step = when(isnull("question"), 1).when(isnull("passages"), 2)
    last_step = last_step.otherwise(len(outputs))
    steps = [
        struct(
            lit(step_no).cast("long").alias("step_no"),
            lit(step).alias("step"),
            inputs[step_no - 1].alias("step_input"),
            output.alias("step_output"),
            when(last_step == step_no, col("error")).alias("error"),
        )
        for step_no, (step, output) in enumerate(outputs.items(), 1)
    ]
    return answers.select("request_id", inline(F.slice(array(*steps), 1, last_step)))


def _generate_batch_replies(
    model: ChatModel,
    batch: pa.Array,
    concurrency: int | None,
    sampling_params: tuple[float, int],
) -> pa.Array:
    """Return the reply content or error for each (roles, contents, passages) struct."""

    def call_model(prompts: Sequence[Prompt]) -> list[dict[str, str]]:
        try:
            if len(prompts) == 1:
                replies = [model.reply(prompts[0], *sampling_params)]
            else:
                replies = model.replies(list(prompts), *sampling_params)
            # Replace lone surrogates so one reply cannot fail the whole batch's Arrow conversion.
            texts = (text.encode(errors="replace").decode() for text in replies)
            return [{"content": text} for _, text in zip(prompts, texts, strict=True)]
        except Exception as exc:
            if len(prompts) > 1:
                return [result for prompt in prompts for result in call_model([prompt])]
            return [{"error": str(exc) or type(exc).__name__}]

    rows = list(zip(*(field.to_pylist() for field in batch.flatten())))
    valid_prompts = (
        Prompt(
            [{"role": role, "content": text} for role, text in zip(*message_fields)],
            passages,
        )
        for *message_fields, passages in rows
        if message_fields[0] is not None
    )
    with ThreadPoolExecutor(concurrency) as pool:
        prompt_batches = itertools.batched(
            valid_prompts, getattr(model, "prompts_per_call", 1)
        )
        results = itertools.chain.from_iterable(
            (pool.map if concurrency else map)(call_model, prompt_batches)
        )
        aligned_results = [{} if row[0] is None else next(results) for row in rows]
    return pa.array(
        aligned_results, pa.struct({"content": pa.string(), "error": pa.string()})
    )


def _coalesce_errors(answers: DataFrame) -> DataFrame:
    return answers.withColumn("error", coalesce("_refusal", "error")).drop("_refusal")
