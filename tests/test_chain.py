"""Tests for the question-answering chain and its jobs. All chat messages are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, lit

from codelore.models import ExtractiveModel, HashEmbedder, OverlapJudge
from codelore.operators import chain
from codelore.operators.grading import calibrate_grades, parse_grades
from codelore.operators.index import build_transient_index
from codelore.operators.retrieval import exact_retriever
from codelore.plans import answering
from codelore.plans.assistant import AssistantSettings, run_assistant
from codelore.plans.indexing import create_index
from codelore.plans.model_calls import generate_resumably
from tests.building import (
    CountingEmbedder,
    CountingModel,
    at,
    body,
    make_chunk,
    make_df,
    payload,
    collect_sorted_tuples,
    write_workspace,
)
from tests.comparing import assert_same_rows

REQUEST_SCHEMA = "request_id long, body string"


class EchoModel:
    """Fake model that echoes its inputs, runs concurrently and times out on the question "fail"."""

    model_id, concurrency = "echo", 3

    def reply(self, prompt, temperature, max_tokens):
        if prompt.messages[-1]["content"] == "fail":
            raise TimeoutError()
        return json.dumps([prompt.messages, temperature, max_tokens])


@pytest.fixture
def chunks(spark):
    texts = ["orders join items", "stock levels", "orders join items"]
    return make_df(
        spark, "code_chunks", [make_chunk(n, text) for n, text in enumerate(texts)]
    )


def make_prompts(spark, *questions):
    questions_df = make_df(spark, "n int, question string", enumerate(questions))
    return chain.render_prompt(questions_df.withColumn("context", lit("")))


def test_invalid_requests_get_matching_error_codes(spark):
    expected = {
        body("a") + " x": "malformed",
        '{"messages": [{"content": "a"}],}': "malformed",
        '{"messages": [{"content": "a"}], "n": NaN}': "malformed",
        '{"messages": [{"content": "raw\ttab"}]}': "malformed",
        '{"messages": "[1]"}': "no_messages",
        body("a", 1): "no_content",
        body(None, ""): None,
    }
    validated = chain.validate_requests(
        make_df(spark, REQUEST_SCHEMA, enumerate(expected))
    )
    assert [
        error for _, error in collect_sorted_tuples(validated, "request_id", "error")
    ] == list(expected.values())


def test_bodies_exceeding_spark_json_parser_limits_are_valid(spark):
    extra_fields = [
        '"n": ' + "[" * 1001 + "]" * 1001,
        '"n": ' + "9" * 1200,
        f'"{"n" * 60_000}": 1',
    ]
    bodies = [
        f'{{{field}, {body("first", "hi")[1:]}'
        for field in [*extra_fields, '"messages": 1']
    ]
    requests = make_df(
        spark, REQUEST_SCHEMA, enumerate([*bodies, body("x" * 21_000_000)])
    )
    original_conf = spark.conf.getAll
    validated = chain.validate_requests(requests).withColumn(
        "question", length("question")
    )
    assert collect_sorted_tuples(
        validated, "question", "message_count", "last_role", "error"
    ) == [
        *[(2, 2, "user", None)] * 4,
        (21_000_000, 1, "user", None),
    ]
    assert spark.conf.getAll == original_conf


def test_typed_requests_are_answered_with_all_retrieved_columns(spark, chunks):
    schema = "request_id long, messages array<struct<role string, content string>>"
    conversations = [
        [("user", "orders"), ("user", "stock")],
        [],
        None,
        [("user", None)],
    ]
    retriever = exact_retriever(build_transient_index(chunks, HashEmbedder()), k=1)
    answers = chain.answer(
        make_df(spark, schema, enumerate(conversations)), retriever, ExtractiveModel()
    )
    valid_row, *invalid_rows = answers.orderBy("request_id").collect()
    assert valid_row.answer == "stock levels"
    assert valid_row.passages[0][2:] == (1, "stock levels", "/ws/orders", ("orders", 1))
    assert [row.error for row in invalid_rows] == [
        "no_messages",
        "no_messages",
        "no_content",
    ]


def test_batched_generation_isolates_failing_prompt(spark):
    class BatchModel(EchoModel):
        concurrency, prompts_per_call = None, 2

        def replies(self, batch, *settings):
            return [f"batched {self.reply(prompt, *settings)}" for prompt in batch]

    prompts = make_prompts(spark, "a", None, "b", "c", "fail").coalesce(1)
    replies = (
        chain.parse_answer(chain.generate(prompts, BatchModel())).orderBy("n").collect()
    )
    outcomes = [
        row.error or (row.answer and row.answer.startswith("batched"))
        for row in replies
    ]
    assert outcomes == [True, None, True, False, "TimeoutError"]


def test_baseline_deduplicates_model_calls(spark):
    model = CountingModel(spark)
    requests = make_df(spark, REQUEST_SCHEMA, enumerate([body("a")] * 3))
    assert len(chain.answer_without_context(requests, model).collect()) == 3
    assert model.calls.value == 1


def test_extract_question_uses_last_message_regardless_of_role(spark):
    messages = [
        {"role": "user", "content": "first"},
        {"role": "assistant", "content": "last"},
    ]
    schema = "messages array<struct<role string, content string>>"
    requests = make_df(spark, schema, [(messages,), ([],)])
    assert collect_sorted_tuples(chain.extract_question(requests), "question") == [
        (None,),
        ("last",),
    ]


def test_template_substitution_is_not_recursive(spark):
    placeholder_text = "{context} {question} %s $1 \\"
    df = make_df(
        spark, "context string, question string", [(placeholder_text, placeholder_text)]
    )
    system, user = chain.render_prompt(df, "{x} {context}|{context}").first().messages
    assert (system.content, user.content) == (
        f"{{x}} {placeholder_text}|{placeholder_text}",
        placeholder_text,
    )
    with pytest.raises(ValueError, match="must contain"):
        chain.render_prompt(df, "no place for it")


def test_null_question_yields_null_reply_and_error(spark):
    replies = chain.generate(make_prompts(spark, None), EchoModel())
    assert collect_sorted_tuples(replies, "messages", "reply", "error") == [
        (None, None, None)
    ]


def test_custom_model_receives_prompt_and_settings(spark, chunks, tmp_path, any_size):
    bodies = [body("old", "stock"), "{", body("fail"), *[body("stock")] * 3]
    index_path = str(tmp_path / "index")
    output_path = str(tmp_path / "answers")
    create_index(chunks, index_path, HashEmbedder())
    requests = make_df(spark, REQUEST_SCHEMA, enumerate(bodies))
    answers = answering.answer_requests(
        requests,
        index_path,
        HashEmbedder(),
        EchoModel(),
        output_path,
        template="Use: {context}",
        k=2,
    )
    valid, malformed, failed, *duplicates = answers.orderBy("request_id").collect()
    system_prompt = "Use: Passage: stock levels\nPassage: orders join items\n"
    messages = [
        {"role": "system", "content": system_prompt},
        {"role": "user", "content": "stock"},
    ]
    assert json.loads(valid.answer) == [messages, 0.01, 500]
    assert [(p.id, p.doc_uri) for p in valid.passages] == [
        (1, "/ws/orders"),
        (0, "/ws/orders"),
    ]
    assert (malformed.passages, malformed.answer, malformed.error) == (
        None,
        None,
        "malformed",
    )
    assert (failed.answer, failed.error) == (None, "TimeoutError")
    assert [row.answer for row in duplicates] == [valid.answer] * 3


def test_task_retries_do_not_change_answers(spark, chunks, any_size):
    class FailOnceEmbedder(HashEmbedder):
        def embed(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")
            return super().embed(texts)

    def run_chain(embedder):
        requests = make_df(
            spark,
            REQUEST_SCHEMA,
            enumerate([body("stock"), *[body("items")] * 4, None]),
        )
        retriever = exact_retriever(build_transient_index(chunks, embedder))
        return chain.answer(requests, retriever, ExtractiveModel())

    assert_same_rows(run_chain(FailOnceEmbedder()), run_chain(HashEmbedder()))


def test_tracing_calls_model_once_per_distinct_question(spark, chunks, location):
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        enumerate([body("stock"), body("stock"), body("x"), None]),
    )
    retriever = exact_retriever(build_transient_index(chunks, HashEmbedder()))
    model = CountingModel(spark)
    trace = answering.trace_requests(requests, retriever, model, location)
    assert trace.count() == 3 * 5 + 1 and model.calls.value == 2


def test_empty_index_yields_empty_context(spark, chunks):
    retriever = exact_retriever(build_transient_index(chunks.limit(0), HashEmbedder()))
    answers = chain.answer(
        make_df(spark, REQUEST_SCHEMA, [(1, body("a"))]), retriever, ExtractiveModel()
    )
    assert collect_sorted_tuples(answers, "passages", "context", "answer") == [
        ([], "", "No passage found.")
    ]


def test_resumed_generation_skips_cached_prompts(spark, location):
    model = CountingModel(spark)
    generate_resumably(make_prompts(spark, "a", "b", "b"), model, location=location)
    replies = generate_resumably(
        make_prompts(spark, "a", "b", "c", "c"), model, location=location
    )
    assert replies.where("reply is not null").count() == 4 and model.calls.value == 3
    with pytest.raises(ValueError, match="holds results of extractive"):
        generate_resumably(make_prompts(spark, "a"), EchoModel(), location=location)


def test_cached_failures_are_retried_only_with_retry_failed(spark, location):
    prompts = make_prompts(spark, "a", "fail")
    recovered_model = CountingModel(spark)
    recovered_model.model_id = EchoModel.model_id
    generate_resumably(prompts, EchoModel(), location=location)
    cached = generate_resumably(prompts, recovered_model, location=location)
    assert collect_sorted_tuples(cached, "n", "error") == [
        (0, None),
        (1, "TimeoutError"),
    ]
    retried = generate_resumably(
        prompts, recovered_model, location=location, retry_failed=True
    )
    assert (
        collect_sorted_tuples(retried, "n", "error") == [(0, None), (1, None)]
        and recovered_model.calls.value == 1
    )


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, table):
    workspace_paths = write_workspace(
        spark, tmp_path, {"a": payload("orders"), "b": payload("stock levels")}
    )
    data_paths = [str(tmp_path / name) for name in ("questions", "index", "answers")]
    make_df(spark, "question_id long, question string", [(1, "stock")]).write.parquet(
        data_paths[0]
    )
    embedder = CountingEmbedder(spark)
    model = CountingModel(spark)
    settings = AssistantSettings(
        *workspace_paths, data_paths[0], table, *data_paths[1:], embedder, model
    )

    failing_settings = replace(
        settings, embedder=CountingEmbedder(spark, poison="orders")
    )
    with pytest.raises(Exception, match="embedder is down"):
        run_assistant(spark, failing_settings, "monday")
    ingested_files = spark.table(table).inputFiles()
    for _ in range(2):
        assert collect_sorted_tuples(
            run_assistant(spark, settings, "monday"), "answer"
        ) == [("stock levels",)]
    assert spark.table(table).inputFiles() == ingested_files
    assert (embedder.texts.value, model.calls.value) == (3, 1)

    run_assistant(spark, settings, "tuesday")
    assert spark.table(table).inputFiles() != ingested_files


def test_grounded_answer_scores_higher_than_hallucinated_answer(
    spark, chunks, location
):
    answer_texts = ["stock levels", "something else", " "]
    requests = make_df(spark, REQUEST_SCHEMA, [(n, body("stock ?")) for n in range(3)])
    log = [(n, json.dumps({"content": text})) for n, text in enumerate(answer_texts)]
    served_passages = make_df(
        spark, "served_passages", [(n, 1, 1, None, 0.5, at(0)) for n in range(3)]
    )
    grades = answering.judge_answers(
        requests,
        make_df(spark, "request_id long, reply string", log),
        served_passages,
        chunks,
        OverlapJudge(),
        location,
    )
    assert collect_sorted_tuples(
        grades, "request_id", "judge_id", "correctness", "passage_use", "error"
    ) == [
        (0, "word-overlap", 5, 5, None),
        (1, "word-overlap", 1, 1, None),
    ]


def test_parse_grades_requires_both_grades_in_range(spark):
    texts = [
        'Sure:\n```{"correctness": 2,\n"passage_use": 5}```',
        '{"correctness": 6, "passage_use": 5}',
        '{"correctness": "2", "passage_use": 5}',
        "no idea",
    ]
    rows = [(n, {"content": text}, None) for n, text in enumerate(texts)] + [
        (9, None, "timed out")
    ]
    grades = parse_grades(
        make_df(spark, "n int, reply struct<content string>, error string", rows)
    )
    assert collect_sorted_tuples(grades, "n", "correctness", "error") == [
        (0, 2, None),
        *((n, None, "bad_verdict") for n in (1, 2, 3)),
        (9, None, "timed out"),
    ]


def test_grades_are_calibrated_against_human_ratings(spark):
    # Each tuple is (chain version, correctness, passage use, optional human rating).
    answers = [(1, 5, 5, True), (1, 5, 5, False), (1, 3, 5, False), (1, 5, 1, True)]
    answers += [(None, 5, 5, True), (None, 2, 2, None)]
    schema = "request_id long, correctness long, passage_use long, error string"
    grades = [(n, *answer[1:3], None) for n, answer in enumerate(answers)] + [
        (9, None, None, "x")
    ]
    log = [(n, answer[0]) for n, answer in enumerate(answers)] * 2 + [(9, 2)]
    ratings = [(n, n, 1, at(0), answer[3]) for n, answer in enumerate(answers)]
    input_dfs = make_df(spark, schema, grades), make_df(
        spark, "request_id long, chain_version int", log
    )
    assert collect_sorted_tuples(
        calibrate_grades(*input_dfs, make_df(spark, "review_feedback", ratings))
    ) == [
        (0, 2, 1, 0, pytest.approx((2 / 3 + 3 / 5) / 2), None, None),
        (1, 4, 2, 2, pytest.approx((2 / 3 + 2 / 3 + 0 + 1) / 4), 0.75, 0.25),
    ]
    unrated = calibrate_grades(*input_dfs, make_df(spark, "review_feedback", []))
    assert collect_sorted_tuples(unrated, "graded", "expected_approval") == [
        (2, None),
        (4, None),
    ]
