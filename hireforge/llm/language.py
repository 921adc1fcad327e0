"""Language identification using kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct character n-grams (lengths one to four) they share, divided by the
geometric mean of their distinct n-gram counts. The Nystrom approximation represents each text by its kernel values
against a few landmark passages, and a one-vs-rest ridge regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from hireforge.llm.arrays import distinct, find
from hireforge.llm.batches import Columns, map_texts, iter_sub_batches, text_bytes
from hireforge.llm.sums import sum_over_partitions
from hireforge.sources.scratch import ScratchFolder

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHARACTERS_PER_STEP = 1 << 18
_TEXTS_PER_PRODUCT = 64
_LETTER = regex.compile(r"\p{L}")
_NON_LETTER_BYTES = (digits + punctuation + whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class KernelSettings:
    """Limits on the training sample and the model size.

    About `examples_per_language` distinct texts per language are sampled by hash. The `landmarks` are passages of
    `landmark_chars` characters, split evenly across languages. Only the `max_grams` n-grams that occur in the most
    landmarks are kept.
    """

    examples_per_language: int = 4000
    landmarks: int = 256
    landmark_chars: int = 2048
    max_grams: int = 32768
    ridge: float = 0.1


def spectrum(text: bytes) -> np.ndarray:
    """Return the sorted hashes of a text's distinct character n-grams.

    The text is lowercased, and ASCII digits, punctuation and whitespace are replaced with spaces.
    """
    codes = np.frombuffer(
        f" {text.translate(_NON_LETTERS_TO_SPACES).decode().lower()} ".encode(
            "utf-32-le"
        ),
        "<u4",
    )
    hashes = np.empty(0, np.uint32)
    for start in range(0, len(codes), _CHARACTERS_PER_STEP):
        ngrams = [
            chunk := codes[start : start + _CHARACTERS_PER_STEP + _MAX_NGRAM_LENGTH - 1]
        ]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + 1) * _HASH_FACTOR + chunk[length:])
        hashes = distinct(np.concatenate([hashes, *ngrams]))
    return hashes


def presence_product(
    texts: Sequence[bytes], ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by `matrix`, which has one row per entry in `ngrams`."""
    products = np.empty((len(texts), matrix.shape[1]))
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        batch = texts[start : start + _TEXTS_PER_PRODUCT]
        # Out-of-vocabulary n-grams map to an extra last column, which is excluded from the product.
        presence = np.zeros((len(batch), len(ngrams) + 1), np.float32)
        for row, text_ngrams in zip(presence, map(spectrum, batch), strict=True):
            row[find(ngrams, text_ngrams)] = len(text_ngrams) ** -0.5
        products[start : start + len(batch)] = presence[:, :-1] @ matrix
    return products


@dataclass(frozen=True)
class LanguageClassifier:
    """`weights` is the precomputed product of the landmark presence matrix and the regression coefficients."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = presence_product(texts, self.grams, self.weights)
        positive_scores = scores.clip(0)
        has_letter = np.array(
            [_LETTER.search(text.decode()) is not None for text in texts]
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, has_letter * positive_scores.max(
            axis=1
        ) / positive_scores.sum(axis=1).clip(1e-12)


def train_language_classifier(
    docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageClassifier:
    """Train a classifier on the rows with a non-null `lang` and at least one letter in `text`.

    Each language needs at least one landmark. The executors compute the kernel against the landmarks and accumulate the
    normal equations, which are then solved directly on the driver.
    """
    labelled = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(_LETTER.pattern)
    )
    # Count distinct texts, not rows: heavy duplication could otherwise shrink a language's sample to nothing.
    distinct_count = approx_count_distinct("text")
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(distinct_count)
        .limit(settings.landmarks + 1)
        .collect()
    )
    if len(text_counts) > settings.landmarks:
        raise ValueError(
            f"There are more languages than the {settings.landmarks} landmarks"
        )
    languages = sorted(text_counts)
    if not languages:
        return LanguageClassifier(
            [], np.empty(0, np.uint32), np.empty((0, 0), np.float32)
        )

    n_texts = create_map(
        *(lit(value) for entry in text_counts.items() for value in entry)
    )[col("lang")]
    # Hash sampling selects all duplicates of a text or none, and distinct() then keeps one for training.
    sampled_docs = labelled.filter(
        pmod(xxhash64("text"), n_texts) < settings.examples_per_language
    ).distinct()
    with ScratchFolder(docs.sparkSession) as scratch:
        sample = scratch.materialize(sampled_docs)
        ngrams, landmarks = _select_landmarks(
            sample, settings.landmarks // len(languages), settings
        )
        gram_matrix, targets = _normal_equations(sample, languages, ngrams, landmarks)

    normalized = _normalize_landmarks(landmarks)
    penalty = settings.ridge * (normalized.T @ normalized).astype(
        np.float64
    ) + 1e-6 * np.eye(len(targets))
    coefficients = np.linalg.solve(gram_matrix + penalty, targets)
    return LanguageClassifier(
        languages, ngrams, normalized @ coefficients.astype(np.float32)
    )


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, including duplicate rows and null ids.

    The score is the predicted language's share of the positive regression outputs. Ties are broken alphabetically.
    Null texts and texts without letters get `und` with score 0, as do all texts if there was no training data.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)
    return map_texts(
        docs,
        lambda texts: classifier_bc.value.predict(texts),
        "lang_pred string, score double",
    )


def _select_landmarks(
    sample: DataFrame, per_language: int, settings: KernelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select landmark passages and return their n-gram vocabulary and (n-gram, landmark) presence matrix."""
    start = greatest((F.length("text") - settings.landmark_chars) / 2, lit(1)).cast(
        "int"
    )
    passages = sample.withColumn(
        "text", substring("text", start, settings.landmark_chars)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(F.hash("text"), "text"))
    selected = (
        passages.withColumn("turn", rank)
        .filter(col("turn") <= per_language)
        .select(text_bytes())
    )
    spectra = [
        spectrum(text)
        for text in sorted(selected.toArrow()["text"].to_pylist()) or [b""]
    ]
    ngrams, doc_freqs = np.unique(np.concatenate(spectra), return_counts=True)
    ngrams = np.sort(
        ngrams[np.argsort(-doc_freqs, kind="stable")[: settings.max_grams]]
    )
    return ngrams, np.column_stack(
        [find(landmark_ngrams, ngrams) >= 0 for landmark_ngrams in spectra]
    )


def _normalize_landmarks(landmarks: np.ndarray) -> np.ndarray:
    return landmarks / np.sqrt(landmarks.sum(axis=0).clip(1), dtype=np.float32)


def _normal_equations(
    sample: DataFrame, languages: list[str], ngrams: np.ndarray, landmarks: np.ndarray
) -> list[np.ndarray]:
    """Return K^T K and K^T Y, where K is the example-by-landmark kernel matrix and Y is the one-hot language labels."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast((ngrams, landmarks))
    dim = landmarks.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((dim, dim + len(languages)))
        matrix = _normalize_landmarks(landmarks_bc.value[1])
        for batch in batches:
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            for rows, texts in iter_sub_batches(batch["text"]):
                kernel = presence_product(texts, landmarks_bc.value[0], matrix)
                total += kernel.T @ np.hstack([kernel, targets[rows]])
        return total

    total = sum_over_partitions(
        sample.select("lang", text_bytes()),
        sum_partition,
        dim * (dim + len(languages)),
        np.float64,
    )
    return np.hsplit(total.reshape(dim, -1), [dim])
