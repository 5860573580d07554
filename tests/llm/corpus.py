"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï Çödé 漢字 😀",
    "a\x00b\x1cc\xa0d\u2003e",
    "12 !?",
]
INVALID_VECTORS = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
INVALID_VECTORS += [[1.0] * 15 + [float("-inf")]]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "row",
    "id",
    "key",
    "count",
    "size",
    "score",
    "label",
    "features",
    "digest",
    "group",
    "rank",
    "host",
    "path",
    "rule",
    "verdict",
    "copies",
    "length",
    "component_id",
    "edits",
    "a.b",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in _CLASHING_COLUMNS))


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, schema, rows).coalesce(2))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def prose(
    rng: random.Random, n_words: int, syllables: str = "ta ko mi ru ne sol vi da"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's smallest reachable id and degree, given an edge test on row indices."""
    rows = [row for row, node_id in enumerate(ids) if node_id is not None]
    adjacency = {a: [b for b in rows if a != b and has_edge(a, b)] for a in rows}
    labels = {ids[row]: ids[row] for row in rows}
    while updates := [
        (a, b) for a in rows for b in adjacency[a] if labels[ids[b]] < labels[ids[a]]
    ]:
        for a, b in updates:
            labels[ids[a]] = min(labels[ids[a]], labels[ids[b]])
    return [
        (labels.get(node_id), len(adjacency.get(row, ())))
        for row, node_id in enumerate(ids)
    ]


def assert_same_tuples(df: DataFrame, expected) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
