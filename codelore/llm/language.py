"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
(binding) of its letter vectors, each permuted by position. A text profile is the sum (bundling) of
its trigram vectors, and a language prototype is the sum of its text profiles. A text is assigned to
the prototype with the highest cosine similarity. Because bundling is a sum, training uses partial
aggregation and never shuffles text.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode

from codelore.llm.batches import factorize, offsets, slice_texts_by_bytes
from codelore.llm.hashing import mix64
from codelore.operators.matrices import to_lists, unit_rows

UNDETERMINED = "und"
DIMENSIONS = 2048
# Three standard deviations of the cosine similarity between unrelated profiles of the default size.
MIN_SCORE = 3 / DIMENSIONS**0.5

# Prototypes are sent to every task. Exceeding this many values suggests a wrong label column.
_MAX_PROTOTYPE_NUMBERS = 1 << 22
_GRAM_LETTERS = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Process a few dozen texts at a time to bound the size of their text-by-trigram matrix.
_SLICE_BYTES, _ROW_BYTES = 1 << 18, 1 << 11
_GRAMS_PER_PRODUCT = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages in ascending order and their L2-normalized prototypes."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the language `lang_pred` and its cosine `score`, clipped to [0, 1].

        Ties resolve to the first language. Null texts and texts without letters are `UNDETERMINED`
        with score 0, as are all texts if no language was fitted.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for span in (
                slice_texts_by_bytes(texts, _SLICE_BYTES, _ROW_BYTES)
                if self.languages
                else ()
            ):
                weights, trigrams = _trigram_weights(texts[span])
                profiles = unit_rows(
                    _bundle(weights, trigrams, self.prototypes.shape[1])
                )
                similarities = profiles @ self.prototypes.T
                best_languages = np.array(self.languages, object)[
                    similarities.argmax(axis=1)
                ]
                predictions[span] = np.where(
                    weights.any(axis=1), best_languages, UNDETERMINED
                )
                scores[span] = similarities.max(axis=1).clip(0, 1)
            fields = [pa.array(predictions, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict_language(text)


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per `lang`, weighting texts equally regardless of length.

    Rows with a null `lang` or no letters are ignored. Rows are not deduplicated.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch["lang"].dictionary_encode()
            sums = np.zeros((len(labels.dictionary), dimensions))
            for span in slice_texts_by_bytes(batch["text"], _SLICE_BYTES, _ROW_BYTES):
                weights, trigrams = _trigram_weights(batch["text"][span])
                label_ids = labels.indices[span].to_numpy()
                unique_ids = np.unique(label_ids)
                lang_weights = (unique_ids[:, None] == label_ids) @ unit_rows(weights)
                sums[unique_ids] += _bundle(
                    lang_weights.astype(np.float32), trigrams, dimensions
                )
            yield pa.record_batch({"lang": labels.dictionary, "sums": to_lists(sums)})

    totals = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(bundle_by_language, "lang string, sums array<double>")
        .select("lang", posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(_MAX_PROTOTYPE_NUMBERS + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(totals) > _MAX_PROTOTYPE_NUMBERS:
        raise ValueError(
            f"lang has over {_MAX_PROTOTYPE_NUMBERS // dimensions} distinct values"
        )
    sums = totals["total"].to_numpy().reshape(-1, dimensions)
    nonzero_indices = np.flatnonzero(sums.any(axis=1))
    languages = totals["lang"].take(nonzero_indices * dimensions).to_pylist()
    return LanguageProfiles(tuple(languages), unit_rows(sums[nonzero_indices]))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in `allowed_languages` (default: all fitted languages).

    Rows scoring below `min_score` are treated as chance matches and dropped.
    """
    prediction = profiles.identify("text")
    languages = set(
        profiles.languages if allowed_languages is None else allowed_languages
    ) - {UNDETERMINED}
    return docs.where(
        prediction["lang_pred"].isin(sorted(languages))
        & (prediction["score"] >= min_score)
    )


def _trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-trigram weight matrix and the packed code points of the distinct trigrams.

    Letters are lowercased, and each run of other characters collapses to one space. Weights scale
    with the square root of the count so that a repeated word cannot dominate. They are rounded to
    integers so that a profile does not depend on the other texts in its batch.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    char_map = np.bincount(code_points)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
        )
    letters = char_map[code_points]
    is_letter = letters != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets(lengths)[:-1]] = True
    letters = letters[keep_mask]
    text_indices = np.repeat(np.arange(len(texts)), lengths)[keep_mask]

    packed = (
        letters[:-2] << 2 * _CODE_POINT_BITS
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:]
    )
    in_same_text = text_indices[:-2] == text_indices[2:]
    codes, trigrams = factorize(packed[in_same_text])
    flat_indices = text_indices[2:][in_same_text] * len(trigrams) + codes
    counts = np.bincount(flat_indices, minlength=len(texts) * len(trigrams)).astype(
        np.float32
    )
    return np.rint(4 * np.sqrt(counts)).reshape(len(texts), len(trigrams)), trigrams


def _bundle(weights: np.ndarray, trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each row of `weights`.

    Vectors are bit-packed, with a set bit representing -1, so binding reduces to XOR.
    """
    shifts = _CODE_POINT_BITS * np.arange(_GRAM_LETTERS)[:, None]
    code_points = (trigrams >> shifts) % (1 << _CODE_POINT_BITS)
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    n_words = dimensions // 64
    letter_bits = mix64(alphabet[:, None] * n_words + np.arange(n_words)).view(np.uint8)
    permuted = [
        np.roll(letter_bits, position, axis=1) for position in range(_GRAM_LETTERS)
    ]
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _GRAMS_PER_PRODUCT):
        chunk = slice(start, start + _GRAMS_PER_PRODUCT)
        last, middle, first = (
            bits[row[chunk]] for bits, row in zip(permuted, letter_indices)
        )
        trigram_bits = np.unpackbits(first ^ middle ^ last, axis=1).astype(np.float32)
        negative_sums += weights[:, chunk] @ trigram_bits
    return weights.sum(axis=1, dtype=np.float64, keepdims=True) - 2 * negative_sums
