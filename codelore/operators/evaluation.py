"""Evaluate retrieval and answer quality against a hand-labelled test set.

Test questions have question_id, question, relevant_paths and expert_reply.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    arrays_overlap,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    nvl,
    size,
    struct,
    when,
    zeroifnull,
)

from codelore.functions.text import distinct_words, has_words, words
from codelore.functions.values import evaluate_once, ratio
from codelore.models import ChatModel, Embedder
from codelore.operators import chain
from codelore.operators.chunking import rechunk_documents
from codelore.operators.index import embed_text
from codelore.operators.materialize import materialize
from codelore.operators.neighbours import nearest
from codelore.operators.retrieval import (
    DEFAULT_K,
    Retriever,
    collect_passages,
    with_passages,
)
from codelore.operators.skew import skew_lookup_join, spread


def filter_labelled(questions: DataFrame) -> DataFrame:
    """Return the test questions labelled with at least one relevant document."""
    return questions.where(array_size(array_compact("relevant_paths")) > 0)


def evaluate_retrieval(questions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute retrieval metrics over the distinct documents in each labelled question's `passages`."""
    labelled = filter_labelled(questions).withColumns(
        {
            "gold": array_distinct(array_compact("relevant_paths")),
            "found": array_distinct("passages.doc_uri"),
        }
    )
    matches = array_intersect("found", "gold")
    first_match_rank = array_position("found", get(matches, 0))
    return labelled.select(
        "question_id",
        *passthrough_cols,
        size("gold").cast("long").alias("gold_docs"),
        size("found").cast("long").alias("found_docs"),
        size(matches).cast("long").alias("matched"),
        (size(matches) > 0).alias("hit"),
        zeroifnull(ratio(size(matches), size("found"))).alias("doc_precision"),
        ratio(size(matches), size("gold")).alias("doc_recall"),
        zeroifnull(ratio(lit(1), first_match_rank)).alias("reciprocal_rank"),
    )


def evaluate_usage_search(usage: DataFrame, retriever: Retriever) -> DataFrame:
    """Search for the notebooks that use each table and score against `lineage.summarize_table_usage`.

    This needs no labels, so it covers the whole code base and not just the test set. Returns
    table_name, its number of `notebooks`, how many of them were `matched`, and first_hit_rank.
    """
    question = concat(lit("Which notebooks use "), "table_name", lit(" ?"))
    usage = materialize(usage.select("table_name", "file_path"))
    tables = usage.groupBy("table_name").agg(count("*").alias("notebooks"))
    retrieved = with_passages(tables.withColumn("question", question), retriever)
    hits = retrieved.select("table_name", "notebooks", inline_outer("passages"))
    ground_truth = usage.select(
        "table_name", col("file_path").alias("doc_uri"), "file_path"
    )
    labelled_hits = hits.join(ground_truth, ["table_name", "doc_uri"], "left")
    return labelled_hits.groupBy("table_name", "notebooks").agg(
        count_distinct("file_path").alias("matched"),
        F.min(when(isnotnull("file_path"), col("hit_rank"))).alias("first_hit_rank"),
    )


def summarize_quality(
    questions: DataFrame, param_col: str, param_values: Sequence[int]
) -> DataFrame:
    """Average the retrieval metrics of questions with passages for each given value of `param_col`."""
    mean_metrics = (
        evaluate_retrieval(questions, param_col)
        .groupBy(param_col)
        .agg(
            count("*").alias("questions"),
            avg(col("hit").cast("double")).alias("hit_rate"),
            avg("doc_precision").alias("mean_precision"),
            avg("doc_recall").alias("mean_recall"),
            avg("reciprocal_rank").alias("mean_reciprocal_rank"),
        )
    )
    param_grid = questions.sparkSession.range(1, numPartitions=1).select(
        _explode_distinct(param_values).alias(param_col)
    )
    return param_grid.join(mean_metrics, param_col, "left").fillna(0, ["questions"])


def evaluate_quality_by_k(questions: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Report top-k retrieval quality for each k, given questions with at least k passages."""
    top_k = questions.withColumn("k", _explode_distinct(k_values))
    top_k = top_k.withColumn("passages", F.slice("passages", 1, col("k").cast("int")))
    return summarize_quality(top_k, "k", k_values)


def compare_chunk_sizes(
    questions: DataFrame,
    chunks: DataFrame,
    embedder: Embedder,
    sizes: Sequence[int],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Report the number of chunks and the retrieval quality at each chunk size (max_words)."""
    rechunked = materialize(rechunk_documents(chunks, sizes))
    items = embed_text(rechunked, "chunk_text", embedder).withColumnRenamed(
        "max_words", "space"
    )
    queries = embed_text(filter_labelled(questions), "question", embedder).withColumn(
        "space", _explode_distinct(sizes)
    )
    metrics = _run_trials(queries, items, ["file_path", "chunk_no"], sizes, k)
    chunk_counts = rechunked.groupBy("max_words").agg(count("*").alias("chunks"))
    metrics = metrics.withColumnRenamed("space", "max_words")
    return chunk_counts.join(metrics, "max_words", "right").fillna(0, ["chunks"])


def compare_embedders(
    questions: DataFrame,
    chunks: DataFrame,
    embedders: Sequence[Embedder],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Report the embedder_id, width and retrieval quality of each embedder on the same chunks."""

    def embed_with_each_model(df: DataFrame, text_col: str) -> DataFrame:
        embedded_dfs = (
            embed_text(df, text_col, embedder).withColumn(
                "space", lit(embedder_index).cast("long")
            )
            for embedder_index, embedder in enumerate(embedders)
        )
        return reduce(DataFrame.unionByName, embedded_dfs)

    queries = embed_with_each_model(filter_labelled(questions), "question")
    items = embed_with_each_model(chunks, "chunk_text")
    metrics = _run_trials(
        queries, items, ["row_no", "file_path"], range(len(embedders)), k
    )
    embedder_index = col("space").cast("int")
    return metrics.select(
        lit([embedder.embedder_id for embedder in embedders])[embedder_index].alias(
            "embedder_id"
        ),
        lit([embedder.width for embedder in embedders])[embedder_index]
        .cast("long")
        .alias("width"),
        *metrics.columns[1:],
    )


def compare_index_versions(
    questions: DataFrame, old: Retriever, new: Retriever
) -> DataFrame:
    """Compare each question's hits across two versions of the index.

    The outcome is "unlabelled", or indicates which versions retrieved a relevant document: both
    ("kept"), only the old ("lost"), only the new ("gained") or neither ("missed").
    """
    old_results = with_passages(questions, old).withColumnRenamed("passages", "old")
    new_results = with_passages(questions, new).select(
        "question_id", col("passages").alias("new")
    )
    gold = array_compact(nvl("relevant_paths", array()))
    found_before, found_after = (
        arrays_overlap(f"{version}.doc_uri", gold) for version in ("old", "new")
    )
    outcome = (
        when(size(gold) == 0, "unlabelled")
        .when(found_before & found_after, "kept")
        .when(found_before, "lost")
        .when(found_after, "gained")
        .otherwise("missed")
    )
    return old_results.join(new_results, "question_id").select(
        "question_id",
        col("old.id").alias("old_row_nos"),
        col("new.id").alias("new_row_nos"),
        (col("old.text") == col("new.text")).alias("same_context"),
        outcome.alias("outcome"),
    )


def evaluate_answers(
    questions: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    template: str = chain.TEMPLATE,
) -> DataFrame:
    """Score generated answers against the expert replies by distinct-word overlap.

    answer_f1 scores the chain and baseline_f1 scores the same model without context. context_recall
    is the fraction of the expert's words that appear in the retrieved passages.
    """
    with_reference = questions.where(has_words("expert_reply"))
    answers = chain.answer_questions(with_reference, retriever, model, template)
    baseline_prompts = chain.render_prompt(
        with_reference.withColumn("context", lit("")), template
    )
    baseline = chain.parse_answer(chain.generate(baseline_prompts, model))
    baseline = baseline.select("question_id", col("answer").alias("baseline"))

    def count_overlap(text_col: Column | str) -> Column:
        return size(array_intersect("expected", distinct_words(text_col)))

    def f1_score(text_col: str) -> Column:
        return (
            2
            * count_overlap(text_col)
            / (size(distinct_words(text_col)) + size("expected"))
        )

    joined = answers.join(baseline, "question_id")
    return joined.withColumn("expected", distinct_words("expert_reply")).select(
        "question_id",
        "answer",
        f1_score("answer").alias("answer_f1"),
        f1_score("baseline").alias("baseline_f1"),
        (count_overlap(array_join("passages.text", " ")) / size("expected")).alias(
            "context_recall"
        ),
    )


def answer_grounding(
    answers: DataFrame, served: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count the distinct words of each logged answer that appear in its served passages.

    best_hit_rank is the rank of the first passage with the largest overlap, or null if none overlaps.
    """
    answer_words = evaluate_once(distinct_words("answer")).alias("said")
    tokenized_answers = materialize(
        answers.select("request_id", answer_words).where(size("said") > 0)
    )
    hits = spread(
        served.select("request_id", "hit_rank", "row_no"), "request_id", "hit_rank"
    )
    passages = skew_lookup_join(
        hits, chunks.select("row_no", "chunk_text"), ["row_no"], "left"
    )
    grounding = (
        skew_lookup_join(passages, tokenized_answers, ["request_id"], keys_like=hits)
        .withColumn(
            "backed", evaluate_once(array_intersect(words("chunk_text"), "said"))
        )
        .select(
            "request_id", "hit_rank", size("backed").alias("count"), explode("backed")
        )
        .groupBy("request_id")
        .agg(
            # The collected set is bounded by the answer length, regardless of the passage count.
            size(collect_set("col")).cast("long").alias("backed_words"),
            min_by("hit_rank", struct(-col("count"), "hit_rank")).alias(
                "best_hit_rank"
            ),
        )
    )
    return (
        tokenized_answers.join(grounding, "request_id", "left")
        .fillna(0, ["backed_words"])
        .select(
            "request_id",
            size("said").cast("long").alias("answer_words"),
            "backed_words",
            (col("backed_words") / size("said")).alias("backed_share"),
            "best_hit_rank",
        )
    )


def _run_trials(
    questions: DataFrame,
    items: DataFrame,
    item_key: Sequence[str],
    spaces: Sequence[int],
    k: int,
) -> DataFrame:
    """Search and score several configurations at once, identified by `space` in both inputs."""
    trials = questions.withColumns(
        {"trial": struct("space", "question_id"), "spaces": array("space")}
    )
    hits = nearest(trials, items, "trial", item_key, k=k, by_space=True)
    hits = hits.withColumn("passage", struct(col("file_path").alias("doc_uri")))
    return summarize_quality(collect_passages(trials, hits, "trial"), "space", spaces)


def _explode_distinct(values: Sequence[int]) -> Column:
    return explode(lit(sorted(set(values))).cast("array<long>"))
