"""Clients for models behind the common `/embeddings` and `/chat/completions` JSON interface."""

import json
import os
import random
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched, chain
from typing import Any
from urllib.error import HTTPError

import numpy as np

from codelore.models.chat import Prompt

# Timeouts, rate limits and transient server errors.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
# Bad request, content too large and unprocessable content: errors that a single text can cause.
_REJECTED_INPUT_STATUSES = (400, 413, 422)
# A service that rejects even this text is misconfigured.
_PROBE_TEXT = "hello"


@dataclass(frozen=True)
class Endpoint:
    """A model service at the base URL `url`.

    `token_variable` names the executor environment variable that holds the bearer token, so the
    token never appears in a query plan or a log.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 120.0
    attempts: int = 5
    first_wait_seconds: float = 1.0
    opener: Callable = urllib.request.urlopen

    def post(self, route: str, body: dict[str, Any]) -> dict[str, Any]:
        """Send a JSON request, retrying on transient errors.

        Uses exponential backoff with jitter, waiting at least the Retry-After seconds if given.
        """
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{route}",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if self.token_variable:
            token = os.environ[self.token_variable]
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    raise
                backoff = (
                    self.first_wait_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
                retry_after = (getattr(error, "headers", None) or {}).get(
                    "Retry-After", ""
                )
                time.sleep(
                    max(backoff, int(retry_after) if retry_after.isdecimal() else 0)
                )
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict[str, Any]:
        with self.opener(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class HostedEmbedder:
    """Client for the embedding model that `endpoint` serves as `embedder_id`."""

    endpoint: Endpoint
    embedder_id: str
    width: int
    texts_per_call: int = 64
    concurrency: int = 4

    def embed(self, texts: list[str]) -> np.ndarray:
        """Embed the texts in small batches. Blank and rejected texts get zero vectors."""
        return self.embed_or_refuse(texts)[0]

    def embed_or_refuse(self, texts: list[str]) -> tuple[np.ndarray, list[str | None]]:
        """Like `embed`, but also return a rejection reason or None for each text."""
        vectors = np.zeros((len(texts), self.width), np.float32)
        errors = [None] * len(texts)
        nonblank = [row for row, text in enumerate(texts) if text.strip()]
        batches = batched((texts[row] for row in nonblank), self.texts_per_call)
        with ThreadPoolExecutor(self.concurrency) as pool:
            for row, result in zip(
                nonblank, chain.from_iterable(pool.map(self._outcomes, batches))
            ):
                vectors[row], errors[row] = result
        if any(errors):
            self._call((_PROBE_TEXT,))
        return vectors, errors

    def _outcomes(self, texts: tuple[str, ...]) -> list[tuple[np.ndarray, str | None]]:
        """Return (vector, error) per text, bisecting rejected batches to isolate the bad texts."""
        try:
            return [(vector, None) for vector in self._call(texts)]
        except HTTPError as error:
            if error.code not in _REJECTED_INPUT_STATUSES:
                raise
            if len(texts) == 1:
                return [(np.zeros(self.width), str(error))]
        mid = len(texts) // 2
        return self._outcomes(texts[:mid]) + self._outcomes(texts[mid:])

    def _call(self, texts: tuple[str, ...]) -> np.ndarray:
        body = {"model": self.embedder_id, "input": texts}
        items = sorted(
            self.endpoint.post("embeddings", body)["data"], key=lambda x: x["index"]
        )
        vectors = np.array([item["embedding"] for item in items], np.float32)
        if vectors.shape != (len(texts), self.width):
            raise ValueError(
                f"{self.embedder_id} returned vectors of shape {vectors.shape}"
            )
        return vectors


@dataclass(frozen=True)
class HostedChatModel:
    """Client for the chat model that `endpoint` serves as `model_id`."""

    endpoint: Endpoint
    model_id: str
    concurrency: int = 4

    def reply(self, prompt: Prompt, temperature: float, max_tokens: int) -> str:
        """Request a single chat completion and return its text."""
        body = {
            "model": self.model_id,
            "messages": prompt.messages,
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        return self.endpoint.post("chat/completions", body)["choices"][0]["message"][
            "content"
        ]
