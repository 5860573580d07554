"""Tune approximate search effort by measuring recall on a team's own questions."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from codelore.functions.values import ratio
from codelore.models import Embedder
from codelore.operators.materialize import materialize
from codelore.operators.retrieval import DEFAULT_K, retrieve
from codelore.plans.indexing import open_index_table, open_index

EFFORTS = tuple(2.0**power for power in range(-2, 11))


def tune_search_effort(
    questions: DataFrame,
    location: str,
    embedder: Embedder,
    target_recall: float = 0.9,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Find the lowest value in `EFFORTS` that reaches `target_recall` and save it on the index.

    The required effort depends on the embedder, the questions and the index size, so retune when
    any of them changes significantly. Tuning costs one exact search over all `questions`.

    Returns one row per effort tried, with the last marked `chosen`. Its recall is the fraction of
    hits scoring at least as high as the lowest exact hit, and score_share is the ratio of
    approximate to exact scores. Raises `ValueError` if no effort reaches the target. If the exact
    search returns no hits, the effort is left unchanged.
    """
    index = open_index(questions.sparkSession, location, embedder)
    queries = materialize(questions.select("question").dropna().distinct())
    exact = retrieve(queries, index, k=k, columns=()).groupBy("question")
    exact = materialize(
        exact.agg(F.min("score").alias("least"), avg("score").alias("mean"))
    )
    trials = []
    for effort in [index.effort] if exact.isEmpty() else EFFORTS:
        hits = retrieve(
            queries, replace(index, effort=effort), k=k, columns=(), approximate=True
        )
        recall = avg((col("score") >= col("least")).cast("double"))
        trial = hits.join(exact, "question").agg(
            lit(effort).alias("effort"),
            recall.alias("recall"),
            ratio(F.sum("score"), F.sum("mean")).alias("score_share"),
            coalesce(recall >= target_recall, lit(True)).alias("chosen"),
        )
        trials.append(materialize(trial))
        if trials[-1].first().chosen:
            open_index_table(questions.sparkSession, location, embedder).annotate(
                effort=effort
            )
            return reduce(DataFrame.union, trials)
    raise ValueError(
        f"no effort up to {EFFORTS[-1]} reaches a recall of {target_recall}"
    )
