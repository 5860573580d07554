"""Tests for per-task model loading and for how the chain records model failures.

All chat messages are synthetic.
"""

import threading

import pytest
from pyspark.sql.functions import col

from codelore.models import (
    ChatModelFactory,
    EmbedderFactory,
    ExtractiveModel,
    HashEmbedder,
)
from codelore.operators import chain
from codelore.operators.index import embed_text
from codelore.operators.retrieval import retrieve, similarity_search
from codelore.plans import answering
from codelore.plans.indexing import create_index, open_index
from tests.building import (
    CountingModel,
    RefusingEmbedder,
    make_chunk,
    make_df,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows

TYPED_REQUEST_SCHEMA = (
    "request_id long, messages array<struct<role string, content string>>"
)
QUESTIONS = ["stock", "refused", "far too many words", None]


class UnpicklableModel:
    """Embedder and chat model stub that cannot be pickled because it holds a lock."""

    def __init__(self, load_counter, close_counter):
        self.lock = threading.Lock()
        self.closings = close_counter
        self.embed = HashEmbedder().embed
        self.reply = ExtractiveModel().reply
        load_counter.add(1)

    def close(self):
        self.closings.add(1)


@pytest.fixture(scope="module")
def index_location(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("index"))
    chunks = make_df(
        spark, "code_chunks", [make_chunk(0, "orders"), make_chunk(1, "stock levels")]
    )
    create_index(chunks, location, HashEmbedder(), approximate=True)
    return location


@pytest.fixture
def requests(spark):
    return make_df(
        spark,
        TYPED_REQUEST_SCHEMA,
        [(n, [("user", text)]) for n, text in enumerate(QUESTIONS)],
    )


def test_unpicklable_model_is_loaded_and_closed_once_per_task(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    counters = [spark.sparkContext.accumulator(0) for _ in range(2)]
    df = spark.range(0, 60, numPartitions=3).selectExpr(
        "string(id) as question", "'' as context"
    )

    embedder = EmbedderFactory("hash-256", 256, lambda: UnpicklableModel(*counters))
    assert_same_rows(
        *(embed_text(df, "question", impl) for impl in (embedder, HashEmbedder()))
    )
    assert [counter.value for counter in counters] == [3, 3]

    model = ChatModelFactory("locked", lambda: UnpicklableModel(*counters))
    replies = chain.generate(chain.render_prompt(df), model).collect()
    assert {row.reply.content for row in replies} == {"No passage found."} and len(
        replies
    ) == 60
    assert [counter.value for counter in counters] == [6, 6]


@pytest.mark.parametrize("approximate", [False, True])
def test_question_rejected_by_embedder_returns_error_and_no_answer(
    spark, requests, index_location, location, approximate
):
    embedder = RefusingEmbedder(spark)
    model = CountingModel(spark)
    embedder_factory = EmbedderFactory("hash-256", 256, lambda: embedder)
    answers = answering.answer_requests(
        requests,
        index_location,
        embedder_factory,
        model,
        location,
        k=1,
        approximate=approximate,
    )
    outcomes = answers.select("request_id", col("passages.id"), "answer", "error")
    assert collect_sorted_tuples(outcomes)[:2] == [
        (0, [1], "stock levels", None),
        (1, None, None, "too long"),
    ]
    assert (embedder.texts.value, model.calls.value) == (3, 2)


def test_text_rejected_by_embedder_has_no_hits(spark, index_location):
    index = open_index(spark, index_location, RefusingEmbedder(spark))
    questions = make_df(spark, "question string", zip(QUESTIONS[:2]))
    assert collect_sorted_tuples(retrieve(questions, index, k=1), "question") == [
        ("stock",)
    ]
    with pytest.raises(ValueError, match="too long"):
        similarity_search(index, "refused")


def test_step_failure_propagates_to_ancestor_spans(
    spark, requests, index_location, location
):
    models = RefusingEmbedder(spark), ExtractiveModel(max_question_words=3)
    steps = answering.trace_nested_steps(
        requests, index_location, *models, location
    ).collect()

    def summarize_trace(request_id: int) -> tuple[int, dict]:
        trace = [step for step in steps if step.request_id == request_id]
        assert {step.parent_path for step in trace} <= {
            None,
            *(step.step_path for step in trace),
        }
        failed = (
            step
            for step in trace
            if step.span_status == "ERROR" and step.step_output is None
        )
        return len(trace), {
            step.step_path.rpartition("/")[2]: step.failure for step in failed
        }

    assert summarize_trace(0) == (10, {})
    assert summarize_trace(1) == (
        6,
        dict.fromkeys(["chain", "branches", "context", "retrieve"], "too long"),
    )
    assert summarize_trace(2) == (9, dict.fromkeys(["chain", "chat_model"], "too_long"))
    assert summarize_trace(3) == (
        3,
        dict.fromkeys(["chain", "branches", "extract_question"], "no_content"),
    )
    io_by_step = {step.step_path: step[3:5] for step in steps if step.request_id == 0}
    assert io_by_step["chain/branches/context/retrieve"] == ("stock", "1,0")
    assert io_by_step["chain"] == (
        '[{"role":"user","content":"stock"}]',
        "stock levels",
    )


def test_flat_traces_support_typed_requests(spark, requests, index_location, location):
    retriever = answering.open_retriever(spark, index_location, RefusingEmbedder(spark))
    trace = answering.trace_requests(requests, retriever, ExtractiveModel(3), location)
    assert trace.count() == 5 + 2 + 5 + 1
    assert collect_sorted_tuples(
        trace.dropna(subset="error"), "request_id", "step", "error"
    ) == [
        (1, "retrieval", "too long"),
        (2, "answer", "too_long"),
        (3, "question", "no_content"),
    ]
