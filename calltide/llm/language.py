"""Language identification using hyperdimensional n-gram profiles.

Each letter maps to a random vector of +1 and -1. An n-gram is the element-wise product of its
letter vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors.
See Joshi, Halseth and Kanerva, "Language geometry using random indexing" (Quantum Interaction 2016).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import unicode_text
from calltide.llm.rows import unwrap_rows, wrap_rows
from calltide.llm.tasks import batch_by_length

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_END_MARKER = np.uint32(0)

# Batch sizes for characters, texts and distinct n-grams, respectively.
_SLICE_LENGTH = 2**19
_TEXT_BATCH_SIZE = 128
_GRAMS_AT_ONCE = 256


def _letter_code_points(text: str) -> np.ndarray:
    """Return the code points of space-delimited lowercase letter runs, plus an end marker."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    return np.append(
        np.where(is_letter, characters.view("<u4"), _SPACE)[keep_mask], _END_MARKER
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as n-gram profiles.

    Letter vectors are hashed from ``seed``, so any script is supported without a lookup table.
    """

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def letter_bits(self, code_points: Sequence[int]) -> np.ndarray:
        """Return one bit vector per letter. A set bit represents -1, so multiplication is XOR."""
        n_bytes = -(-self.dimensions // 8)
        hash_keys = (f"{self.seed} {code_point}".encode() for code_point in code_points)
        digests = b"".join(shake_128(key).digest(n_bytes) for key in hash_keys)
        packed = np.frombuffer(digests, np.uint8).reshape(-1, n_bytes)
        return np.unpackbits(packed, axis=1, count=self.dimensions)

    def _bundle(
        self, letters: np.ndarray, profile_ids: np.ndarray, profiles: np.ndarray
    ) -> None:
        """Add n-gram vectors to their profiles in place, encoding each distinct n-gram once."""
        is_present = np.bincount(letters) > 0
        alphabet = np.flatnonzero(is_present)
        codes = (np.cumsum(is_present) - 1).take(letters)
        offsets = range(self.gram_length)
        shape = [len(alphabet)] * self.gram_length
        n_windows = max(len(letters) - self.gram_length + 1, 0)
        multi_index = [
            *(codes[offset:][:n_windows] for offset in offsets),
            profile_ids[:n_windows],
        ]
        keys = np.ravel_multi_index(multi_index, [*shape, len(profiles)])
        keys, counts = np.unique(keys, return_counts=True)
        grams, gram_idx = np.unique(keys // len(profiles), return_inverse=True)
        profile_idx = keys % len(profiles)
        gram_codes = np.array(np.unravel_index(grams, shape))
        counts *= (alphabet[gram_codes] != _END_MARKER).all(axis=0)[gram_idx]

        bits = self.letter_bits(alphabet)
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in reversed(offsets)
        ]
        negative_counts = np.zeros(profiles.shape, np.float32)
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            batch = gram_codes[:, start : start + _GRAMS_AT_ONCE]
            gram_bits = np.bitwise_xor.reduce(
                [table[code] for table, code in zip(rotated, batch)]
            )
            batch_slice = slice(
                *np.searchsorted(gram_idx, [start, start + len(gram_bits)])
            )
            gram_counts = np.zeros((len(profiles), len(gram_bits)), np.float32)
            gram_counts[profile_idx[batch_slice], gram_idx[batch_slice] - start] = (
                counts[batch_slice]
            )
            negative_counts += gram_counts @ np.unpackbits(
                gram_bits, axis=1, count=self.dimensions
            )
        totals = np.bincount(profile_idx, counts, len(profiles))
        profiles += (totals[:, None] - 2 * negative_counts).astype(np.int64)

    def _sums(self, texts: Sequence[str], output_rows: np.ndarray) -> np.ndarray:
        encoded = list(map(_letter_code_points, texts))
        letters = np.concatenate(encoded)
        profile_ids = np.repeat(output_rows, list(map(len, encoded)))
        profiles = np.zeros((output_rows.max() + 1, self.dimensions), np.int64)
        for start in range(0, len(letters), _SLICE_LENGTH):
            chunk = slice(start, start + _SLICE_LENGTH + self.gram_length - 1)
            self._bundle(letters[chunk], profile_ids[chunk], profiles)
        return profiles

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        """Return one integer profile per text. A text with no n-grams gets a zero vector."""
        return self._sums(texts, np.arange(len(texts), dtype=np.int32))

    def total(self, texts: Sequence[str]) -> np.ndarray:
        """Return the sum of the texts' profiles, far more cheaply than computing each one."""
        return self._sums(texts, np.zeros(len(texts), np.int32))[0]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-prototype classifier with one unit vector per language, sorted by language name."""

    encoder: Encoder
    languages: Sequence[str]
    prototypes: np.ndarray

    def _nearest(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        for profile in self.encoder.profiles(texts).astype(np.float64):
            if self.languages and profile.any():
                cosines = self.prototypes @ profile / np.linalg.norm(profile)
                yield self.languages[cosines.argmax()], min(
                    max(cosines.max(), 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0

    def predict(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add each full text's predicted language (``lang_pred``) and cosine similarity (``score``).

        Negative scores are clipped to 0, and ties resolve to the first language by name. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Rows are scored independently, without a shuffle. Empty input returns no rows.
        """
        result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

        @F.arrow_udf("struct<language: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = []
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                predictions += self._nearest(
                    texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
                )
            return pa.array(predictions, result_type)

        scored = wrap_rows(docs, nearest=predict_language(unicode_text(text_column)))
        return unwrap_rows(
            scored, lang_pred=F.col("nearest.language"), score=F.col("nearest.score")
        )


def fit_languages(
    labelled_docs: DataFrame,
    *,
    encoder: Encoder = Encoder(),
    max_languages: int = MAX_LANGUAGES,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language as the normalized sum of its text profiles.

    Each task pre-aggregates its texts, so a dominant language does not cause skew. Rows with a null
    language or no letters are ignored, and duplicate rows are counted separately. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct languages.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for language, texts in batch.to_pandas().groupby("language")["text"]:
                for text_batch in batch_by_length(texts, _SLICE_LENGTH):
                    sums[language] += encoder.total(text_batch)
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"language": [language], "profile": [profile]})

    language = F.col(language_column).cast("string").alias("language")
    train_docs = labelled_docs.select(language, unicode_text(text_column).alias("text"))
    train_docs = train_docs.where(F.col("language").isNotNull())
    if train_docs.select("language").distinct().count() > max_languages:
        raise ValueError(f"{language_column} names more than {max_languages} languages")
    partial_sums = train_docs.mapInArrow(
        sum_profiles, "language string, profile array<long>"
    )
    grouped = partial_sums.select("language", F.posexplode("profile")).groupBy(
        "language", "pos"
    )
    totals = grouped.agg(F.sum("col").alias("total")).toArrow()
    totals = totals.sort_by([("language", "ascending"), ("pos", "ascending")])
    prototypes = (
        totals["total"].to_numpy().reshape(-1, encoder.dimensions).astype(np.float64)
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(encoder, totals["language"].unique().to_pylist(), prototypes)
