"""Train a maximum-entropy language model on a full corpus and use it to score texts.

A text is tokenized into its words, with ASCII letters lowercased, plus an end-of-text token. Each frequent token has
its own class; the rest are hashed into shared classes by their first and last byte. `maxent` models the probability of
a class given its context. Within a class, token probabilities use add-one smoothing, with one extra count reserved for
unknown tokens.

Token counts are exact and stay in a DataFrame because the vocabulary grows with the corpus. Only the most frequent
tokens are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hireforge.llm.arrays import (
    to_binary_column,
    sizes_to_bounds,
    to_list_column,
    mix64,
    to_ragged_array,
    segment_sums,
)
from hireforge.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    iter_sub_batches,
    text_bytes,
)
from hireforge.llm.maxent import MaxentModel, ModelShape
from hireforge.llm.sums import sum_over_partitions
from hireforge.llm.words import LOWER_CASE, Words
from hireforge.operators.joins import salted_join
from hireforge.sources.scratch import materialize

_END_HASH = 0
_MAX_VOCAB_TOKEN_LENGTH = 48
# One in four classes is shared by rare tokens.
_CLASSES_PER_SHARED_CLASS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """The corpus is split into `updates` mini-batches, each giving one gradient update with learning rate `step`.

    `penalty` is the strength of a Gaussian prior on the weights. `listed_tokens` caps the broadcast vocabulary size.
    """

    shape: ModelShape = ModelShape()
    updates: int = 4
    step: float = 0.5
    penalty: float = 4.0
    listed_tokens: int = 200_000


class _Vocabulary:
    """The most frequent tokens and their counts, ordered by frequency and looked up by 64-bit hash."""

    def __init__(
        self, tokens: list[bytes], counts: np.ndarray, shape: ModelShape
    ) -> None:
        words = Words(tokens, LOWER_CASE)
        self._hashes = pd.Index(
            np.insert(words.hashes, np.flatnonzero(words.counts == 0), _END_HASH)
        )
        self.counts = np.append(counts, 0)
        self.shared_classes = shape.classes // _CLASSES_PER_SHARED_CLASS
        self.own_classes = min(len(tokens), shape.classes - self.shared_classes)

    def read(
        self, texts: list[bytes]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize `texts` and return the tokens, ranks (-1 if not in this vocabulary), classes and per-text bounds."""
        words = Words(texts, LOWER_CASE)
        tokens = _to_token_array(words)
        ranks = self._hashes.get_indexer(
            np.insert(words.hashes, words.bounds[1:], _END_HASH)
        )
        classes = self.shared_classes + ranks
        rare_idx = np.flatnonzero((ranks < 0) | (ranks >= self.own_classes))
        classes[rare_idx] = _shared_class(tokens.take(rare_idx), self.shared_classes)
        return tokens, ranks, classes, sizes_to_bounds(words.counts + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` has one (token, count) row per distinct token. `train_tokens` and `vocabulary` are the total and distinct
    token counts of the training corpus.
    """

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    lexicon: Broadcast[_Vocabulary]
    class_mass: np.ndarray
    maxent: MaxentModel


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token in the `text` column. Null texts are treated as empty and yield only the end-of-text token.

    For each update the executors compute the exact gradient over their texts, so the model does not depend on how the
    rows are partitioned. Each weight's step size is scaled down by its feature's accumulated counts.
    """
    sc = docs.sparkSession.sparkContext
    shape = config.shape
    texts = docs.select(text_bytes())
    partial_counts = map_batches(
        texts,
        partial(_count_tokens, shape),
        "token binary, shared_class int, count long",
    )
    counts = materialize(
        partial_counts.groupBy("token", "shared_class").agg(
            F.sum("count").alias("count")
        )
    )

    short_tokens = counts.where(length("token") <= _MAX_VOCAB_TOKEN_LENGTH)
    top_tokens = _get_top_tokens(short_tokens, config.listed_tokens)
    vocab = _Vocabulary(
        top_tokens["token"].to_pylist(), top_tokens["count"].to_numpy(), shape
    )
    class_totals = (
        counts.groupBy("shared_class").agg(F.sum("count"), count("*")).toArrow()
    )
    shared_class, n_tokens, n_distinct = (
        column.to_numpy() for column in class_totals.columns
    )

    class_mass = np.ones(shape.classes)
    frequent_mass = vocab.counts[: vocab.own_classes] + 1
    class_mass[shared_class] += n_tokens + n_distinct
    np.subtract.at(
        class_mass,
        top_tokens["shared_class"].to_numpy()[: vocab.own_classes],
        frequent_mass,
    )
    class_mass[vocab.shared_classes : vocab.shared_classes + vocab.own_classes] = (
        frequent_mass
    )

    vocab_bc = sc.broadcast(vocab)
    maxent = MaxentModel(shape, class_mass)
    curvature = np.full_like(maxent.weights, config.penalty)
    # Each task returns a full gradient, so give it about one input partition's worth of text to amortize the cost.
    n_cores = sc.defaultParallelism
    n_tasks = n_cores * max(
        texts.rdd.getNumPartitions() // (config.updates * n_cores), 1
    )
    for i in range(config.updates):
        batch = (
            docs.where(pmod(xxhash64("text"), config.updates) == i)
            .select(text_bytes())
            .coalesce(n_tasks)
        )
        maxent_bc = sc.broadcast(maxent)
        count_fn = partial(_count_features, vocab_bc, maxent_bc)
        observed, expected = sum_over_partitions(
            batch, count_fn, 2 * curvature.size, np.float32
        ).reshape(2, *curvature.shape)
        maxent_bc.destroy()
        curvature += (observed + expected) / 2
        maxent.weights += config.step * (observed - expected) / curvature
    return LanguageModel(
        counts.select("token", "count"),
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        vocab_bc,
        class_mass,
        maxent,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each row, including duplicate rows and null ids.

    `score` is the text's log10 probability. `base_score` is the same under a unigram model with add-one smoothing.
    Null texts are scored as empty. If the model was trained on no rows, every token is unknown.
    """
    vocab_bc = model.lexicon
    log_mass = np.log10(model.class_mass)
    maxent_bc = docs.sparkSession.sparkContext.broadcast(model.maxent)

    def score_batch(texts: list[bytes]) -> Columns:
        tokens, ranks, classes, bounds = vocab_bc.value.read(texts)
        return (
            np.diff(bounds),
            segment_sums(ranks >= 0, bounds),
            segment_sums(np.log10(vocab_bc.value.counts + 1.0)[ranks], bounds),
            segment_sums(
                maxent_bc.value.log_probabilities(classes, bounds) - log_mass[classes],
                bounds,
            ),
            to_list_column(
                tokens.filter(ranks < 0), sizes_to_bounds(ranks < 0)[bounds]
            ),
        )

    schema = "n_tokens long, n_listed long, log_listed double, log_classes double, unlisted array<binary>"
    scores = materialize(
        map_texts(docs, score_batch, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    matched = salted_join(
        scores.select("row", explode("unlisted").alias("token")),
        model.counts,
        ["token"],
        "inner",
    )
    rare_stats = matched.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_listed") + coalesce("log_rare", lit(0.0))
    return scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + coalesce("n_rare", lit(0))).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.train_tokens + model.vocabulary + 1)
        ).alias("base_score"),
        (log_counts + col("log_classes")).alias("score"),
    )


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent tokens.

    Tokens are prefiltered by a minimum count taken from a histogram, so that not every task sends its own top `limit`.
    The histogram is small: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) >= limit
    ]
    frequent_tokens = counts.where(col("count") >= int(thresholds.max(initial=0)))
    return frequent_tokens.orderBy(desc("count"), "token").limit(limit).toArrow()


def _to_token_array(words: Words) -> pa.Array:
    """Return the words with an empty end-of-text token after each text. No word is empty, so it cannot collide."""
    data, offsets = to_ragged_array(words.strings(), np.uint8)
    return to_binary_column(
        data, np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    )


def _shared_class(tokens: pa.Array, n_classes: int) -> np.ndarray:
    data, offsets = to_ragged_array(tokens, np.uint8)
    data = np.append(data, np.uint8(0))
    hash_keys = np.where(
        np.diff(offsets) > 0,
        data[offsets[:-1]].astype(np.int64) << 8 | data[offsets[1:] - 1],
        0,
    )
    return (mix64(hash_keys) % np.uint64(n_classes)).view(np.int64)


def _count_tokens(
    shape: ModelShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        chunks = (
            _to_token_array(Words(texts, LOWER_CASE)).cast(pa.binary())
            for _, texts in iter_sub_batches(batch["text"])
        )
        tokens, counts = pc.value_counts(
            pa.chunked_array(chunks, pa.binary())
        ).flatten()
        yield tokens, _shared_class(
            tokens, shape.classes // _CLASSES_PER_SHARED_CLASS
        ), counts


def _count_features(
    vocab_bc: Broadcast[_Vocabulary],
    maxent_bc: Broadcast[MaxentModel],
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    counts = np.zeros(2 * maxent_bc.value.weights.size)
    for batch in batches:
        for _, texts in iter_sub_batches(batch["text"]):
            *_, classes, bounds = vocab_bc.value.read(texts)
            maxent_bc.value.count_features(classes, bounds, counts)
    return counts
