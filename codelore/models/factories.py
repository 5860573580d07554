"""Factories that load models on executors, as weights, devices and connections cannot be pickled.

Tasks receive only the factory's `load` function. Each task calls it before its first batch, reuses
the model for all batches, and then calls the model's `close` method if it has one.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class EmbedderFactory:
    """Accepted in place of an `Embedder`; `load` returns an object implementing its methods."""

    embedder_id: str
    width: int
    load: Callable[[], Any]
    sparse: bool = False


@dataclass(frozen=True)
class ChatModelFactory:
    """Accepted in place of a `ChatModel`; `load` returns an object implementing its methods."""

    model_id: str
    load: Callable[[], Any]
    concurrency: int | None = None


def may_reject_texts(embedder: Any) -> bool:
    """Return whether an embedder might reject individual texts, without loading it."""
    return isinstance(embedder, EmbedderFactory) or hasattr(embedder, "embed_or_refuse")


def with_loaded_model(model: Any, batches: Iterable[Any]) -> Iterator[tuple[Any, Any]]:
    """Yield (model, batch) for each batch in a task, loading the model once if it is a factory."""
    with ExitStack() as stack:
        for batch in batches:
            if isinstance(model, (EmbedderFactory, ChatModelFactory)):
                model = model.load()
                stack.callback(getattr(model, "close", lambda: None))
            yield model, batch
