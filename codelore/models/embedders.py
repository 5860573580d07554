"""Embedders that convert a batch of texts to an embedding matrix inside Spark tasks."""

import hashlib
import re
import zlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

# A term is a run of ASCII letters, digits, underscores or letters from other scripts. The pattern
# behaves the same in Java and Python, so Spark and its Python workers extract the same terms.
TERM_PATTERN = r"[A-Za-z0-9_\u00C0-\u1FFF\u3040-\uD7FF]+"


class Embedder(Protocol):
    """Interface for picklable embedders. For heavyweight models, see `EmbedderFactory`.

    An embedder that may reject individual texts should also define `embed_or_refuse`, which returns
    the matrix (with zero vectors for rejected texts) and a rejection reason or None for each text.
    Sparse embedders should set `sparse = True`, which makes approximate search use posting lists.
    """

    embedder_id: str
    width: int

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return one row of `width` finite values for each text."""


@dataclass(frozen=True)
class HashEmbedder:
    """Signed feature hashing of words (Weinberger et al., ICML 2009).

    An offline fallback for a language model: it captures exact word matches, not semantics.
    """

    width: int = 256
    sparse = True

    @property
    def embedder_id(self) -> str:
        """The embedder identifier stored with the vectors."""
        return f"hash-{self.width}"

    def embed(self, texts: list[str]) -> np.ndarray:
        """Add 1 or -1 to a bucket for each word; the word's MD5 determines the bucket and sign."""
        # Arrow's splitter reads past a trailing separator and sometimes fails to split on it.
        rows, token_ids, vocabulary = _index_tokens([text.split() for text in texts])
        digests = b"".join(hashlib.md5(word).digest()[:4] for word in vocabulary)
        quotients, buckets = np.divmod(
            np.frombuffer(digests, ">u4").astype(np.int64), self.width
        )
        signs = 1.0 - 2.0 * (quotients % 2)
        return _add_up(
            rows, buckets[token_ids], signs[token_ids], len(texts), self.width
        )


@dataclass(frozen=True, eq=False)
class TermEmbedder:
    """Hashes weighted terms into `width` buckets; see `plans.learning.fit_embedder`.

    `weights` holds the learned term weights, indexed by the term's CRC-32 modulo `len(weights)`.
    """

    embedder_id: str
    width: int
    weights: np.ndarray
    sparse = True

    def embed(self, texts: list[str]) -> np.ndarray:
        """Add each distinct term's weight, with sublinear TF scaling, to four signed buckets.

        With multiple buckets, a hash collision between two rare terms is only a partial match.
        """
        rows, token_ids, vocabulary = _index_tokens(
            [re.findall(TERM_PATTERN, text) for text in texts]
        )
        pairs, term_counts = np.unique(
            rows * len(vocabulary) + token_ids, return_counts=True
        )
        rows, token_ids = np.divmod(pairs, max(len(vocabulary), 1))
        slots = np.array([zlib.crc32(term) for term in vocabulary], np.int64) % len(
            self.weights
        )
        weights = self.weights[slots][token_ids] * (1 + np.log(term_counts))
        digests = b"".join(hashlib.md5(term).digest() for term in vocabulary)
        hashes = np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)
        quotients, buckets = np.divmod(hashes, self.width)
        values = (1.0 - 2.0 * (quotients % 2))[token_ids] * weights[:, None]
        return _add_up(
            rows[:, None], buckets[token_ids], values, len(texts), self.width
        )


def _index_tokens(
    tokens: list[list[str]],
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return each token's row index and vocabulary index, plus the vocabulary as UTF-8 bytes."""
    token_lists = pa.array(tokens, pa.large_list(pa.large_binary()))
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return (
        token_lists.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
        vocabulary,
    )


def _add_up(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, n_rows: int, width: int
) -> np.ndarray:
    sums = np.bincount((rows * width + buckets).ravel(), values.ravel(), n_rows * width)
    return sums.reshape(n_rows, width)
