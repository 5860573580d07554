"""Chat models that reply to prompts inside Spark tasks."""

import json
from dataclasses import dataclass
from typing import NamedTuple, Protocol

NO_PASSAGE_ANSWER = "No passage found."


class Prompt(NamedTuple):
    """Chat messages, plus the passages they quote for models that need them separately.

    Each message is a dict with the keys "role" and "content".
    """

    messages: list[dict[str, str]]
    passages: list[str]


class ChatModel(Protocol):
    """Interface for picklable chat models. For heavyweight models, see `ChatModelFactory`.

    A slow model should also define `concurrency`. Its prompts are then distributed across all
    cores, and each core makes that many concurrent calls. A model that supports batching should
    define `prompts_per_call` and `replies`, the batch version of `reply`. If a batch fails, its
    prompts are retried individually.
    """

    model_id: str

    def reply(self, prompt: Prompt, temperature: float, max_tokens: int) -> str:
        """Return the reply text. If this raises, the exception message becomes the row's error."""


@dataclass(frozen=True)
class ExtractiveModel:
    """An offline fallback for a language model that quotes the passage closest to the question.

    If `max_question_words` is set, longer questions are rejected to simulate a context limit.
    """

    max_question_words: int | None = None

    @property
    def model_id(self) -> str:
        """The model identifier stored with the replies."""
        suffix = (
            "" if self.max_question_words is None else f"-{self.max_question_words}"
        )
        return f"extractive{suffix}"

    def reply(self, prompt: Prompt, temperature: float, max_tokens: int) -> str:
        """Quote the passage sharing the most distinct words with the question (first on ties)."""
        question_words = prompt.messages[-1]["content"].split()
        if (
            self.max_question_words is not None
            and len(question_words) > self.max_question_words
        ):
            raise ValueError("too_long")
        if not prompt.passages:
            return NO_PASSAGE_ANSWER
        terms = set(question_words)
        best = max(
            map(str.split, prompt.passages),
            key=lambda words: len(terms.intersection(words)),
        )
        return " ".join(best[:max_tokens])


@dataclass(frozen=True)
class OverlapJudge:
    """An offline fallback for an LLM judge that scores word overlap. It cannot verify facts."""

    model_id: str = "word-overlap"

    def reply(self, prompt: Prompt, temperature: float, max_tokens: int) -> str:
        """Grade the answer in an `operators.grading` prompt from 1 to 5 and return JSON."""
        question, answer = (
            set(message["content"].split()) for message in prompt.messages[1:3]
        )
        passage_words = set(" ".join(prompt.passages).split())
        relevant_words = question & passage_words
        n_covered = len(relevant_words & answer)
        n_supported = len(answer & passage_words)
        return json.dumps(
            {
                "correctness": 1 + round(4 * n_covered / max(len(relevant_words), 1)),
                "passage_use": 1 + round(4 * n_supported / max(len(answer), 1)),
                "reason": f"{n_supported} of the answer's {len(answer)} words occur in its passages",
            }
        )
