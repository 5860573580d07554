"""Public tokenizers, read from their files once and then sent to the tasks."""

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from tokenizers import Tokenizer

from codelore.llm.batches import Ragged, offsets

# How byte-level BPE in the manner of GPT-2 cuts a text into pre-tokens.
_PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The matcher inside tiktoken gives up on runs of white space some times longer than this.
_MAX_MATCHED_CHARS = 100_000

_MAX_REMEMBERED_WORDS = 1 << 19
# Latin-1 letters, which Unicode normalization leaves alone, and perhaps a full stop or a comma.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Comes out the same whole and word by word only if a tokenizer drops white space, puts letters in
# lower case and parts them from punctuation.
_PROBE_TEXT = " It's 42,  of\tthe\n\nÉtude, Words. "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in `folder`, by default in the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TokenCounter:
    """Counts tokens by a byte-level BPE file with a token in base64 and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = map(bytes.split, lines)
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __call__(self, text: str) -> int:
        if len(text) <= _MAX_MATCHED_CHARS:
            return len(self._encoding(_PRE_TOKEN).encode_ordinary(text))
        uncut = self._encoding("(?s).+")
        return sum(
            len(uncut.encode_ordinary(piece))
            for piece in regex.findall(_PRE_TOKEN, text)
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


class TextEncoder:
    """Turns texts into the ids that a file of the `tokenizers` library gives, without added ones.

    If the tokenizer drops white space and case, a word's ids do not depend on its neighbours. Each
    distinct word is then encoded once and remembered, which is several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The remembered words and their ids, and their hashes in order with each one's number.
        self._words = pa.array([""])
        self._word_ids = pa.array([[]], pa.list_(pa.uint32()))
        self._hashes = np.zeros(1, np.uint64)
        self._numbers = np.zeros(1, np.int32)
        probes = [
            _PROBE_TEXT,
            *map(str, self._tokenizer.get_added_tokens_decoder().values()),
        ]
        whole = self._encode_texts(probes)
        by_words = self._encode_by_words(pa.array(probes))
        self._goes_by_words = np.array_equal(whole.values, by_words.values)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._goes_by_words:
            return self._encode_by_words(texts)
        return self._encode_texts(texts.to_pylist())

    def _encode_by_words(self, texts: pa.Array) -> Ragged:
        """Encode each distinct word as two parts, so that "Word" and "word," share their work."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD)
        heads = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, ".,")), distinct
        )
        last = pc.utf8_slice_codeunits(distinct, -1)
        tails = pc.if_else(
            pc.and_(is_plain, pc.is_in(last, pa.array([".", ","]))), last, ""
        )
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        in_pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = Ragged.from_arrow(self._recall(parts.dictionary).take(in_pairs))
        by_word = Ragged(ids.values, ids.counts.reshape(-1, 2).sum(axis=1)).to_arrow()
        ids = Ragged.from_arrow(by_word.take(coded.indices))
        return Ragged(
            ids.values, np.diff(offsets(ids.counts)[words.offsets.to_numpy()])
        )

    def _recall(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word. The words met first, mostly the frequent ones, stay in memory."""
        words = distinct.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        numbers = self._numbers[np.searchsorted(self._hashes, hashes, "right") - 1]
        is_new = pc.not_equal(self._words.take(numbers), distinct).to_numpy(
            zero_copy_only=False
        )
        new_ids = self._encode_words(words[is_new].tolist()).to_arrow()
        ids = pa.concat_arrays([self._word_ids.take(numbers), new_ids])
        if len(self._words) < _MAX_REMEMBERED_WORDS:
            self._remember(distinct.filter(is_new), hashes[is_new], new_ids)
        return ids.take(
            np.where(is_new, len(words) + offsets(is_new)[:-1], np.arange(len(words)))
        )

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order], "right")
        self._hashes = np.insert(self._hashes, places, hashes[order])
        self._numbers = np.insert(self._numbers, places, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, ids])

    def _encode_words(self, words: list[str]) -> Ragged:
        ids = []
        counts = []
        merge = self._tokenizer.model.tokenize
        for word in words:
            if word.isascii() and word.isalpha():
                # It is in lower case by now, and so a finished pre-token.
                own = [token.id for token in merge(word)]
            else:
                own = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids += own
            counts.append(len(own))
        return Ragged(np.array(ids, np.uint32), np.array(counts, np.int64))

    def _encode_texts(self, texts: list[str]) -> Ragged:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return Ragged.from_arrow(
            pa.array([one.ids for one in encoded], pa.list_(pa.uint32()))
        )
