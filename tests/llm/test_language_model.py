from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from hireforge.llm.arrays import sizes_to_bounds
from hireforge.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from hireforge.llm.maxent import MaxentModel, ModelShape
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

SMALL_MODEL_SHAPE = ModelShape(branching=4, levels=3, row_bits=12)


def _random_model():
    rng = np.random.default_rng(0)
    model = MaxentModel(
        SMALL_MODEL_SHAPE, rng.uniform(1, 50, SMALL_MODEL_SHAPE.classes)
    )
    model.weights[:] = rng.normal(0, 0.5, model.weights.shape)
    return model


def _cyclic_text(seed):
    """Generate words that cycle through a fixed vocabulary, with occasional random jumps."""
    rng = random.Random(seed)
    word_index = seed
    words = []
    for _ in range(60):
        word_index += 1 if rng.random() < 0.9 else rng.randrange(20)
        words.append(f"w{word_index % 20}")
    return words


def test_conditional_probabilities_sum_to_one():
    classes = np.array(
        [[5, 9, next_class] for next_class in range(SMALL_MODEL_SHAPE.classes)]
    ).ravel()
    log_probs = _random_model().log_probabilities(
        classes, sizes_to_bounds([3] * SMALL_MODEL_SHAPE.classes)
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, rel=1e-5)
    assert log_probs[::3] == pytest.approx(log_probs[0])


def test_feature_count_gradient_matches_finite_differences():
    model = _random_model()
    rng = np.random.default_rng(1)
    classes = rng.integers(SMALL_MODEL_SHAPE.classes, size=50)
    bounds = sizes_to_bounds([20, 30])
    counts = np.zeros(2 * model.weights.size)
    model.count_features(classes, bounds, counts)
    gradient = np.subtract(*counts.reshape(2, *model.weights.shape))
    initial_log_probs = model.log_probabilities(classes, bounds)
    model.weights += 1e-3 * gradient
    log_likelihood_gain = (
        model.log_probabilities(classes, bounds) - initial_log_probs
    ).sum() * math.log(10)
    assert log_likelihood_gain == pytest.approx(1e-3 * (gradient**2).sum(), rel=0.02)


def test_counts_and_base_scores_match_reference_on_edge_cases_without_broadcasts(
    spark, unfriendly
):
    train_rows = [
        *edge_case_rows()[:-2],
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(20)),
    ]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    model = train_language_model(
        create_documents_df(spark, train_rows, "count"),
        TrainingConfig(SMALL_MODEL_SHAPE, updates=1, listed_tokens=100),
    )
    assert (model.train_tokens, model.vocabulary) == (counts.total(), len(counts))
    assert (
        model.class_mass.sum()
        == counts.total() + len(counts) + SMALL_MODEL_SHAPE.classes // 4
    )

    def compute_unigram_stats(text):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        total = counts.total() + len(counts) + 1
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(math.log10((count + 1) / total) for count in token_counts),
        )

    rows = [*edge_case_rows(), (300, "NEVER seen ÉÉ th")]
    scores = score_texts(
        create_documents_df(spark, rows, "row", "score"), model
    ).collect()
    expected = sorted(
        (str(doc_id), *compute_unigram_stats(text)) for doc_id, text in rows
    )
    for actual_row, expected_row in zip(
        sorted((str(row.doc_id), *row[1:4]) for row in scores), expected, strict=True
    ):
        assert actual_row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-10),
        )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_learns_word_order_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, ((doc_id, " ".join(_cyclic_text(doc_id))) for doc_id in range(300))
    )
    config = TrainingConfig(SMALL_MODEL_SHAPE, updates=3)
    model = train_language_model(docs_df, config)
    words = _cyclic_text(999)
    held_out_df = create_documents_df(
        spark, enumerate(map(" ".join, (words, reversed(words))))
    )
    forward, backward = score_texts(held_out_df, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 2 * forward.score
    single_partition_model = train_language_model(docs_df.coalesce(1), config)
    assert single_partition_model.maxent.weights == pytest.approx(
        model.maxent.weights, abs=1e-4
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(
        create_documents_df(spark, []), TrainingConfig(SMALL_MODEL_SHAPE, updates=1)
    )
    assert score_texts(create_documents_df(spark, [(1, "a b")]), model).first()[
        1:4
    ] == (3, 0, 0.0)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
