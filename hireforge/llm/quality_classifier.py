"""Train a quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from hireforge.llm.arrays import (
    to_binary_column,
    sizes_to_bounds,
    segment_ids,
    segment_positions,
    to_ragged_array,
)
from hireforge.llm.batches import Columns, map_texts
from hireforge.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_chunks: int = 32,
    steps: int = 500,
) -> ByteNetwork:
    """Train the network on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    Samples up to `max_documents` documents by doc_id hash and up to `max_chunks` evenly spaced chunks from each. Only
    the sampled chunks are collected to the driver. Null labels and ids are ignored, and multiple labels for the same
    id are averaged. With no labels, the network scores every text 0.5.
    """

    def sample_chunks(texts: list[bytes]) -> Columns:
        chunks, bounds = chunk_texts(texts)
        sample_bounds = sizes_to_bounds(np.minimum(np.diff(bounds), max_chunks))
        row = segment_ids(sample_bounds)
        chunk_idx = (
            bounds[row]
            + segment_positions(sample_bounds)
            * np.diff(bounds)[row]
            // np.diff(sample_bounds)[row]
        )
        return [
            to_binary_column(chunks[chunk_idx].ravel(), sample_bounds * CHUNK_BYTES)
        ]

    mean_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    matched_df = mean_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    train_labels = (
        matched_df.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .toArrow()
        .sort_by("doc_id")
    )
    ids_df = broadcast(
        docs.sparkSession.createDataFrame(train_labels.select(["doc_id"]))
    )
    chunks_df = map_texts(
        docs.select("doc_id", "text").join(ids_df, "doc_id", "left_semi"),
        sample_chunks,
        "chunks binary",
    )
    train_chunks = (
        chunks_df.groupBy("doc_id")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )

    data, bounds = to_ragged_array(train_chunks["chunks"], np.uint8)
    network = ByteNetwork()
    network.fit(
        data.reshape(-1, CHUNK_BYTES),
        bounds // CHUNK_BYTES,
        train_labels["quality"].to_numpy(),
        steps,
    )
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates and rows with a null doc_id.

    The score is the probability of label 1, computed over the full text. Null text is scored as an empty string.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.probabilities(*chunk_texts(texts))],
        "score double",
    )
