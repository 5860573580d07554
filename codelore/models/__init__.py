"""Embedding and chat models: their interfaces, offline stand-ins and clients of hosted ones."""

from codelore.models.chat import ChatModel, ExtractiveModel, OverlapJudge, Prompt
from codelore.models.embedders import Embedder, HashEmbedder, TermEmbedder
from codelore.models.factories import ChatModelFactory, EmbedderFactory
from codelore.models.hosted import Endpoint, HostedChatModel, HostedEmbedder

__all__ = [
    "ChatModel",
    "ChatModelFactory",
    "Embedder",
    "EmbedderFactory",
    "Endpoint",
    "ExtractiveModel",
    "HashEmbedder",
    "HostedChatModel",
    "HostedEmbedder",
    "OverlapJudge",
    "Prompt",
    "TermEmbedder",
]
