from __future__ import annotations

import numpy as np
import pytest

from hireforge.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from hireforge.llm.quality_classifier import score_quality, train_quality_network
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support.frames import to_multiset, create_df


def _create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


def _text(doc_id):
    """Generate a document with a clean prefix, followed by low-quality text if `doc_id` is odd."""
    words = generate_text(doc_id, 150).split()
    low_quality_text = [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * 150,
    ][doc_id % 3]
    return f"{generate_text(-doc_id, 40)} {low_quality_text if doc_id % 2 else ' '.join(words)}"


@pytest.mark.parametrize("size", [6, CHUNK_BYTES, CHUNK_BYTES + 1, 251, 252, 5000])
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks, bounds = chunk_texts([b"", text])
    assert bounds[1] == 1
    assert all(
        any(text[offset : offset + 6] in chunk.tobytes() for chunk in chunks[1:])
        for offset in range(size - 5)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork()
    labels = np.array([1.0, 0.0])
    chunks, bounds = chunk_texts([rng.bytes(200), rng.bytes(400)])
    network.parameters = {
        name: param + rng.normal(0, 0.1, param.shape)
        for name, param in network.parameters.items()
    }

    def compute_loss(name, delta):
        network.parameters[name] += delta
        probs = network.probabilities(chunks, bounds)
        network.parameters[name] -= delta
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in network.gradients(chunks, bounds, labels).items():
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=0.02)


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    rows = [
        *((doc_id, _text(doc_id)) for doc_id in range(1000, 1500)),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows, "quality", "score")
    edge_case_labels = [(1000, 1), (None, 0), (0, None), (101, 1), (77_777, 0)]
    labels_df = _create_labels_df(
        spark,
        [
            *((doc_id, 1 - doc_id % 2) for doc_id in range(1000, 1400)),
            *edge_case_labels,
        ],
    )
    scores = score_quality(
        docs_df, train_quality_network(docs_df, labels_df, max_documents=300, steps=200)
    ).collect()

    assert to_multiset((doc_id,) for doc_id, _ in scores) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1])
    assert (
        np.mean(
            [
                (dict(scores)[doc_id] >= 0.5) != doc_id % 2
                for doc_id in range(1400, 1500)
            ]
        )
        >= 0.95
    )


def test_scores_default_to_one_half_without_labels(spark):
    network = train_quality_network(
        create_documents_df(spark, []), _create_labels_df(spark, [])
    )
    assert to_multiset(
        score_quality(create_documents_df(spark, [(1, "text"), (2, None)]), network)
    ) == to_multiset([(1, 0.5), (2, 0.5)])
    assert score_quality(create_documents_df(spark, []), network).collect() == []
