"""The models that the Spark settings name, or the offline stand-ins where they name none.

spark.codelore.endpoint.url            base address of the model service
spark.codelore.endpoint.tokenVariable  executor environment variable with its token, if any
spark.codelore.embedder.name           the hosted embedding model
spark.codelore.embedder.width          the length of its vectors
spark.codelore.chatModel.name          the hosted chat model
spark.codelore.judge.name              the hosted chat model that grades answers
"""

import logging

from pyspark.sql import SparkSession

from codelore.models.chat import ChatModel, ExtractiveModel, OverlapJudge
from codelore.models.embedders import Embedder, HashEmbedder
from codelore.models.hosted import Endpoint, HostedChatModel, HostedEmbedder

_log = logging.getLogger(__name__)


def get_embedder(spark: SparkSession) -> Embedder:
    """Return the configured hosted embedder, falling back to `HashEmbedder`."""
    name = _get_model_name(spark, "embedder")
    if name is None:
        return HashEmbedder()
    width = int(spark.conf.get("spark.codelore.embedder.width"))
    return HostedEmbedder(_get_endpoint(spark), name, width)


def get_chat_model(spark: SparkSession) -> ChatModel:
    """Return the configured hosted chat model, falling back to `ExtractiveModel`."""
    name = _get_model_name(spark, "chatModel")
    return (
        ExtractiveModel()
        if name is None
        else HostedChatModel(_get_endpoint(spark), name)
    )


def get_judge(spark: SparkSession) -> ChatModel:
    """Return the configured hosted judge, falling back to `OverlapJudge`."""
    name = _get_model_name(spark, "judge")
    return (
        OverlapJudge() if name is None else HostedChatModel(_get_endpoint(spark), name)
    )


def _get_model_name(spark: SparkSession, role: str) -> str | None:
    name = spark.conf.get(f"spark.codelore.{role}.name", None)
    if name is None:
        _log.warning(
            "spark.codelore.%s.name is not set; using the offline stand-in", role
        )
    return name


def _get_endpoint(spark: SparkSession) -> Endpoint:
    return Endpoint(
        spark.conf.get("spark.codelore.endpoint.url"),
        spark.conf.get("spark.codelore.endpoint.tokenVariable", None),
    )
