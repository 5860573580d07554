"""Tests for the hosted model clients, using an in-process fake service.

The URL, token and chat messages are synthetic.
"""

import io
import json
from functools import partial
from urllib.error import HTTPError

import pytest

from codelore.models import (
    Endpoint,
    HashEmbedder,
    HostedChatModel,
    HostedEmbedder,
    Prompt,
    configured,
)
from codelore.plans.indexing import create_index, list_refused_chunks
from codelore.queries import (
    answering,
    answering_sql,
    common_sql,
    evaluation,
    indexing,
    indexing_sql,
)
from tests.building import make_chunk, make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, data_dir, run_sql

URL = "https://models.invalid/v1"
PROMPT = Prompt([{"role": "user", "content": "hello"}], [])
VERDICT = '{"correctness": 4, "passage_use": 2, "reason": "fine"}'
REFUSED_TEXT = "a text that the service refuses"


class FakeService:
    """Fake model service that fails once with each given HTTP status, then responds normally."""

    def __init__(self, *statuses: int, headers: dict | None = None):
        self.statuses = list(statuses)
        self.headers = headers
        self.requests = []

    def __call__(self, request, timeout):
        self.requests.append(request)
        if self.statuses:
            raise HTTPError(
                request.full_url, self.statuses.pop(0), "failed", self.headers, None
            )
        if request.full_url == f"{URL}/embeddings":
            if REFUSED_TEXT in json.loads(request.data)["input"]:
                raise HTTPError(request.full_url, 400, "too long", None, None)
            vectors = HashEmbedder().embed(json.loads(request.data)["input"]).tolist()
            response = {
                "data": [{"index": n, "embedding": v} for n, v in enumerate(vectors)][
                    ::-1
                ]
            }
        else:
            response = {
                "choices": [{"message": {"role": "assistant", "content": VERDICT}}]
            }
        return io.BytesIO(json.dumps(response).encode())


def endpoint(service: FakeService, **options) -> Endpoint:
    return Endpoint(URL, first_wait_seconds=0, opener=service, **options)


@pytest.fixture
def hosted(configure, monkeypatch):
    model_conf = {
        f"spark.codelore.{role}.name": "far"
        for role in ("embedder", "chatModel", "judge")
    }
    configure(
        {
            **model_conf,
            "spark.codelore.embedder.width": 256,
            "spark.codelore.endpoint.url": URL,
        }
    )
    monkeypatch.setattr(configured, "Endpoint", partial(Endpoint, opener=FakeService()))


@pytest.fixture(params=["usual", "odd"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else data_dir("sf0.001")


def test_chat_request_includes_settings_and_bearer_token(monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    service = FakeService()
    model = HostedChatModel(endpoint(service, token_variable="MODEL_TOKEN"), "far")
    assert model.reply(PROMPT, 0.01, 500) == VERDICT
    (request,) = service.requests
    assert request.full_url == f"{URL}/chat/completions"
    assert request.get_header("Authorization") == "Bearer made-up"
    expected_body = {
        "model": "far",
        "messages": PROMPT.messages,
        "temperature": 0.01,
        "max_tokens": 500,
    }
    assert json.loads(request.data) == expected_body


def test_transient_errors_are_retried():
    assert (
        HostedChatModel(endpoint(FakeService(429, 503)), "far").reply(PROMPT, 0, 1)
        == VERDICT
    )


@pytest.mark.parametrize("statuses, calls", [([400], 1), ([503] * 9, 3)])
def test_raises_on_non_retryable_error_or_exhausted_retries(statuses, calls):
    service = FakeService(*statuses)
    with pytest.raises(HTTPError):
        endpoint(service, attempts=3).post("embeddings", {})
    assert len(service.requests) == calls


def test_embedder_batches_requests_and_preserves_order():
    service = FakeService()
    texts = ["a", " ", "b", "c"]
    vectors = HostedEmbedder(endpoint(service), "far", 256, texts_per_call=2).embed(
        texts
    )
    assert (vectors == HashEmbedder().embed(texts)).all() and len(service.requests) == 2


def test_respects_retry_after_header(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    endpoint(FakeService(429, headers={"Retry-After": "7"})).post(
        "chat/completions", {}
    )
    assert delays == [7]


def test_single_rejected_text_does_not_fail_index_build(spark, location):
    embedder = HostedEmbedder(endpoint(FakeService()), "far", 256)
    chunks = make_df(
        spark,
        "code_chunks",
        [make_chunk(*row) for row in enumerate([*"abcdefgh", REFUSED_TEXT])],
    )
    index = create_index(chunks, location, embedder)
    assert [
        any(vector)
        for _, vector in collect_sorted_tuples(index.rows, "row_no", "embedding")
    ] == [1] * 8 + [0]
    assert collect_sorted_tuples(list_refused_chunks(spark, location, embedder)) == [
        (8, "HTTP Error 400: too long")
    ]


def test_embedder_raises_when_all_texts_are_rejected():
    with pytest.raises(HTTPError):
        HostedEmbedder(endpoint(FakeService(*[400] * 9)), "far", 256).embed(["a", "b"])


def test_configured_embedder_builds_index(spark, hosted, folder):
    index = indexing.index_with_hosted_embedder(spark, folder)
    assert collect_sorted_tuples(index.select("embedder_id").distinct()) == [("far",)]
    expected = run_sql(indexing_sql.BUILT_INDEX_SQL, folder).drop_columns("embedder_id")
    assert_same_rows(index.drop("embedder_id"), expected)


def test_configured_models_answer_all_requests(spark, hosted, folder):
    expected_sql = f"""SELECT request_id, question, row_nos, 'far' AS model_id, error,
                          if(error IS NULL, '{VERDICT}', NULL) AS answer
                   FROM ({answering_sql.REQUEST_ANSWERS_SQL})"""
    assert_same_rows(
        answering.answer_with_hosted_model(spark, folder), run_sql(expected_sql, folder)
    )


def test_configured_judge_grades_all_answers_to_valid_requests(spark, hosted, folder):
    expected_sql = f"""SELECT request_id, 'far' AS judge_id, 4 AS correctness, 2 AS passage_use,
                          'fine' AS reason, NULL AS error
                   FROM ({common_sql.VALIDATED_REQUESTS})
                   JOIN ({common_sql.PARSED_LOG}) USING (request_id)
                   WHERE question IS NOT NULL AND len({common_sql.words("answer")}) > 0"""
    assert_same_rows(
        evaluation.judge_answers(spark, folder), run_sql(expected_sql, folder)
    )


def test_offline_embedder_fallback_is_logged(spark, caplog):
    assert configured.get_embedder(spark) == HashEmbedder()
    assert "offline stand-in" in caplog.text
