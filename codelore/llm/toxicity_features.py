"""Dense features for toxicity classification, computed on Arrow columns.

Texts are tokenized on whitespace, and each distinct token in a batch is processed once. A token
produces terms: its lowercased, deobfuscated words and their stems, which end in "*".
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from codelore.llm.batches import Ragged, offsets, concat_ranges
from codelore.llm.hashing import text_bytes

# Trees break ties by feature order, so features that are not diluted by text length come first.
FEATURES = (
    "top_strength",
    "second_strength",
    "third_strength",
    "strong_words",
    "listed_density",
    "weak_density",
    "strong_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

# Seed list of common English insults and profanity, assumed toxic unless the labels say otherwise.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "fuck",
    "fucker",
    "fucking",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "shit",
    "stupid",
    "vermin",
    "worthless",
)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "yourselves",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_STEM_LENGTHS = range(3, 8)
# Minimum strengths for a term to count as a weak or a strong toxicity signal.
_WEAK, _STRONG = 0.2, 0.5

_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_REPEATED_LETTERS = regex.compile(r"(\p{L})\1{2,}")
_OBFUSCATED_WORD = regex.compile(r"[013457]?\p{L}+(?:[013457@$!]{1,2}\p{L}+)*[013457]?")


class Lexicon(NamedTuple):
    """Terms, each with a seed insult flag and a strength in [0, 1] per lexicon variant."""

    terms: pa.Array
    listed: np.ndarray
    strengths: np.ndarray


class _TokenizedTexts(NamedTuple):
    """Texts as indices into the distinct `tokens`; `givers` maps each term to its source token."""

    texts: Ragged
    tokens: pa.Array
    obfuscated: np.ndarray
    terms: pa.Array
    givers: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return parallel arrays of text indices and terms, covering each text's distinct tokens.

    A stem shared by several words in a text therefore appears several times.
    """
    tokenized = _read(texts)
    terms = tokenized.terms.dictionary_encode()
    codes = terms.indices.to_numpy()[np.argsort(tokenized.givers, kind="stable")]
    n_terms = np.bincount(tokenized.givers, minlength=len(tokenized.tokens))
    text_indices, tokens = _distinct_pairs(
        tokenized.texts.owners(), tokenized.texts.values
    )
    codes = codes[concat_ranges(offsets(n_terms)[tokens], n_terms[tokens])]
    return text_indices.repeat(n_terms[tokens]), pa.DictionaryArray.from_arrays(
        codes, terms.dictionary
    )


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Return the `FEATURES` of each text, using its lexicon variant from `variants`."""
    tokenized = _read(texts)
    tokens = tokenized.texts.values
    text_indices = tokenized.texts.owners()
    n_texts = len(texts)
    entries = pc.index_in(tokenized.terms, lexicon.terms).fill_null(-1).to_numpy()
    source_tokens = tokenized.givers[entries >= 0]
    entries = entries[entries >= 0]
    token_strengths = np.zeros((len(tokenized.tokens), lexicon.strengths.shape[1]))
    np.maximum.at(token_strengths, source_tokens, lexicon.strengths[entries])
    strengths = token_strengths[tokens, variants[text_indices]]
    is_weak = strengths >= _WEAK
    is_strong = strengths >= _STRONG

    def match_tokens(token_ids: np.ndarray) -> np.ndarray:
        return (np.bincount(token_ids, minlength=len(tokenized.tokens)) > 0)[tokens]

    def expand_mask(token_mask: pa.Array) -> np.ndarray:
        return token_mask.to_numpy(zero_copy_only=False)[tokens]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=n_texts)

    def rate(mask: np.ndarray) -> np.ndarray:
        return count(mask) / np.maximum(tokenized.texts.counts, 1)

    is_pronoun_term = pc.is_in(tokenized.terms, pa.array(_SECOND_PERSON)).to_numpy(
        zero_copy_only=False
    )
    is_pronoun = match_tokens(tokenized.givers[is_pronoun_term])
    is_obfuscated = tokenized.obfuscated[tokens]
    trimmed_lengths = pc.binary_length(
        pc.ascii_trim(tokenized.tokens, string.punctuation)
    )
    punctuation_counts = pc.subtract(
        pc.binary_length(tokenized.tokens), trimmed_lengths
    )
    hit_text_indices, hit_tokens = _distinct_pairs(
        text_indices[strengths > 0], tokens[strengths > 0]
    )
    hit_strengths = token_strengths[hit_tokens, variants[hit_text_indices]]
    return np.column_stack(
        [
            _top_three_per_text(hit_text_indices, hit_strengths, n_texts),
            np.bincount(hit_text_indices[hit_strengths >= _STRONG], minlength=n_texts),
            rate(match_tokens(source_tokens[lexicon.listed[entries]])),
            rate(is_weak),
            rate(is_strong),
            rate(is_pronoun),
            _pronoun_proximity(text_indices, is_weak, is_pronoun, n_texts),
            rate(
                expand_mask(
                    pc.and_(
                        pc.utf8_is_upper(tokenized.tokens),
                        pc.greater(trimmed_lengths, 1),
                    )
                )
            ),
            rate(expand_mask(pc.ends_with(tokenized.tokens, "!"))),
            rate(expand_mask(pc.greater(punctuation_counts, 1))),
            rate(is_obfuscated),
            count(is_obfuscated & is_weak),
        ]
    )


def _read(texts: pa.Array) -> _TokenizedTexts:
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(texts.cast(pa.string()).fill_null(""))
    )
    encoded = token_lists.flatten().dictionary_encode()
    tokens = encoded.dictionary
    normalized = pc.utf8_trim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION)
    is_plain = pc.utf8_is_alpha(normalized).to_numpy(
        zero_copy_only=False
    ) & ~_has_triple_byte(normalized)

    is_obfuscated = np.zeros(len(tokens), bool)
    decoded_words = []
    decoded_sources = []
    for token_id, token in zip(
        np.flatnonzero(~is_plain), normalized.filter(~is_plain).to_pylist()
    ):
        token_words, is_obfuscated[token_id] = _deobfuscate(token)
        decoded_words += token_words
        decoded_sources += [token_id] * len(token_words)
    words = pa.concat_arrays(
        [normalized.filter(is_plain), pa.array(decoded_words, pa.string())]
    )
    terms = [words]
    source_tokens = [
        np.r_[np.flatnonzero(is_plain), np.array(decoded_sources, np.int64)]
    ]

    lengths = pc.utf8_length(words).to_numpy()
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths > length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        source_tokens.append(source_tokens[0][lengths > length])
    tokens_by_text = Ragged(
        encoded.indices.to_numpy(), pc.list_value_length(token_lists).to_numpy()
    )
    return _TokenizedTexts(
        tokens_by_text,
        tokens,
        is_obfuscated,
        pa.concat_arrays(terms),
        np.concatenate(source_tokens),
    )


def _has_triple_byte(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that contain three consecutive identical bytes."""
    data, bounds = text_bytes(words)
    starts = np.flatnonzero((data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]))
    word_indices = np.searchsorted(bounds, starts, "right") - 1
    return (
        np.bincount(
            word_indices[starts + 2 < bounds[word_indices + 1]], minlength=len(words)
        )
        > 0
    )


def _deobfuscate(token: str) -> tuple[list[str], bool]:
    """Return a token's words and whether it is obfuscated, as in "1d1ot", "i.d.i.o.t", "idiooot"."""
    decoded = (
        token.translate(_LEETSPEAK_MAP) if _OBFUSCATED_WORD.fullmatch(token) else token
    )
    decoded = _REPEATED_LETTERS.sub(r"\1", decoded)
    words = [word for word in _NOT_LETTERS.split(decoded) if word]
    if len(words) > 2 and all(len(word) == 1 for word in words):
        return ["".join(words)], True
    return words, decoded != token or "*" in token


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _top_three_per_text(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    order = np.lexsort([-values, text_indices])
    ranks = concat_ranges(0, np.bincount(text_indices, minlength=n_texts))
    top_values = np.zeros((n_texts, 3))
    in_top_three = ranks < 3
    top_values[text_indices[order][in_top_three], ranks[in_top_three]] = values[order][
        in_top_three
    ]
    return top_values


def _pronoun_proximity(
    text_indices: np.ndarray, is_hit: np.ndarray, is_pronoun: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return 1 / minimum token distance from a pronoun to a lexicon hit; 0 if either is absent."""
    positions = np.flatnonzero(is_hit | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_pair = (text_indices[left] == text_indices[right]) & (
        is_pronoun[left] != is_pronoun[right]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(proximity, text_indices[right[is_pair]], 1 / (right - left)[is_pair])
    return proximity
