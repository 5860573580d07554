"""Test data builders and fake models. All chat turns, names and texts are synthetic."""

import base64
import json
import zlib
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from codelore.models import ExtractiveModel, HashEmbedder
from codelore.schemas import TABLE_SCHEMAS, to_ddl

START_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or a standard table name."""
    schema = to_ddl(TABLE_SCHEMAS[schema]) if schema in TABLE_SCHEMAS else schema
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def make_chunk(
    row_no: int, text: str, name: str = "orders", chunk_no: int = 1
) -> tuple:
    return row_no, 0, name, f"/ws/{name}", chunk_no, text


def change(
    version: int, change_type: str, row_no: int, text: str = "", **kwargs
) -> tuple:
    return *make_chunk(row_no, text, **kwargs), change_type, version, at(version)


def body(*contents) -> str:
    return json.dumps(
        {"messages": [{"role": "user", "content": text} for text in contents]}
    )


def payload(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def write_workspace(spark: SparkSession, folder, contents: dict) -> tuple[str, str]:
    """Write a workspace listing, plus one export for each name whose content is not None."""
    entries = [(f"file:/ws/{name}/", f"{name}/", 0) for name in contents]
    exports = [
        (i, f"/ws/{name}/tables/{name}", at(0), "py", content)
        for i, (name, content) in enumerate(contents.items())
        if content is not None
    ]
    paths = f"{folder}/entries", f"{folder}/exports"
    make_df(spark, "workspace_entries", entries).coalesce(1).write.parquet(paths[0])
    make_df(spark, "notebook_exports", exports).coalesce(1).write.parquet(paths[1])
    return paths


class CountingEmbedder:
    """HashEmbedder wrapper that counts embedded texts and raises on the `poison` text."""

    embedder_id, width = "hash-256", 256

    def __init__(self, spark: SparkSession, poison: str | None = None):
        self.texts = spark.sparkContext.accumulator(0)
        self.poison = poison

    def embed(self, texts):
        if self.poison in texts:
            raise ConnectionError("the embedder is down")
        self.texts.add(len(texts))
        return HashEmbedder().embed(texts)


class CountingModel:
    """ExtractiveModel wrapper that counts calls."""

    model_id = "extractive"

    def __init__(self, spark: SparkSession):
        self.calls = spark.sparkContext.accumulator(0)

    def reply(self, prompt, temperature, max_tokens):
        self.calls.add(1)
        return ExtractiveModel().reply(prompt, temperature, max_tokens)


class RefusingEmbedder(CountingEmbedder):
    """Embedder that rejects the text "refused", as a hosted model rejects oversized input."""

    def embed_or_refuse(self, texts):
        vectors = self.embed(["" if text == "refused" else text for text in texts])
        return vectors, ["too long" if text == "refused" else None for text in texts]


class TopicEmbedder:
    """Embedder whose dense vectors cluster by the first word of the text."""

    embedder_id, width = "topics", 32

    def embed(self, texts):
        def sample_vector(seed: str) -> np.ndarray:
            return np.random.default_rng(zlib.crc32(seed.encode())).normal(
                size=self.width
            )

        return np.array(
            [
                sample_vector(text.partition(" ")[0]) + 0.3 * sample_vector(text)
                for text in texts
            ]
        )
