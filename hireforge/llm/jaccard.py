"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets are deduplicated to one representative. `candidate_groups` assigns the
representatives to groups without missing any similar pair, large groups are split into size-bounded blocks, and each
task compares one or two blocks using their signature trees. Shingles are compared by 64-bit hash.

Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the shingle size yields one
shingle; a null or empty text yields none and never matches. Ids are integers, and rows with a null id are skipped.
Rows with the same id are treated as one document, represented by their largest shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hireforge.llm.arrays import to_ragged_array
from hireforge.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    iter_sub_batches,
    text_bytes,
)
from hireforge.llm.candidate_groups import candidate_groups
from hireforge.llm.selection import exclude_ids
from hireforge.llm.set_signatures import build_shingle_sets, compute_signatures
from hireforge.llm.signature_tree import find_similar_pairs, label_components
from hireforge.operators.components import connected_components
from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import materialize_with_size
from hireforge.operators.skew import get_shuffle_partitions
from hireforge.sources.scratch import ScratchFolder, materialize

_SHINGLES_PER_SHARD = 3_000_000
_LINK_SCHEMA = "left_id long, right_id long, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """`percent` is the Jaccard similarity threshold for linking two documents. The block sizes bound task memory."""

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 512
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and the percentage must be from 1 to 100"
            )

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks needed by a group of sets."""
        return ceil(
            greatest(
                count("*") / self.block_sets, F.sum("weight") / self.block_shingles
            )
        )


class JaccardJoin:
    """Finds similar pairs or connected components in a corpus. Set sizes and digests are materialized once for both."""

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._rule = config
        self._docs = docs.select(col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        digests = map_texts(
            self._docs,
            partial(_compute_set_digests, config),
            "n_shingles long, digest binary",
        )
        largest_set = F.max(struct("n_shingles", "digest")).alias("set")
        by_id = digests.groupBy("doc_id").agg(
            largest_set, (F.min("digest") != F.max("digest")).alias("contested")
        )
        self._sets = materialize(by_id.select("doc_id", "set.*", "contested"))
        by_set = self._sets.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        self._representatives = materialize(
            by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )

    def membership(self) -> DataFrame:
        """Return (doc_id, n_shingles, representative_id) for each document.

        The representative is the smallest id with the same non-empty shingle set.
        """
        duplicated_sets = self._representatives.filter("copies > 1")
        return self._labelled(
            duplicated_sets.select("digest", col("doc_id").alias("label")),
            "representative_id",
        )

    def links(self) -> DataFrame:
        """Return (left_id, right_id, similarity) for each similar pair of representatives, with left_id < right_id."""
        return self._find_links(spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) for each document.

        The component id is the smallest id in the document's connected component, which may be its own.
        """
        roots = connected_components(
            self._find_links(spanning=True), "left_id", "right_id"
        ).toDF("doc_id", "root")
        clustered = lookup_join(self._representatives, roots, ["doc_id"]).filter(
            "copies > 1 OR root < doc_id"
        )
        labels = materialize(
            clustered.select("digest", coalesce("root", "doc_id").alias("label"))
        )
        return self._labelled(labels, "component_id")

    def _labelled(self, labels: DataFrame, name: str) -> DataFrame:
        labelled = lookup_join(self._sets, labels, ["digest"])
        return labelled.select(
            "doc_id", "n_shingles", coalesce("label", "doc_id").alias(name)
        )

    def _find_links(self, spanning: bool) -> DataFrame:
        """Return all links or, if `spanning` is set, at most one per set and block, giving the same components.

        Each group's anchor (the set with the smallest id) is replicated to all of its blocks. In spanning mode, sets
        already connected to the anchor within their own block need not be compared with each other, so a huge group of
        near-duplicates takes linear time. Only the remaining unanchored sets are compared with every block.
        """
        with ScratchFolder(self._docs.sparkSession) as scratch:
            assignments = scratch.materialize(self._seats(scratch))
            candidate_texts = self._texts(
                assignments.select("doc_id").distinct(), "left_semi", scratch
            )
            shingles = map_batches(
                candidate_texts,
                partial(_serialize_sets, self._rule),
                "doc_id long, set binary",
            )
            sets = scratch.materialize(shingles.dropDuplicates(["doc_id"]))

            def compare_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
                tile_sets = lookup_join(sets, tiles, ["doc_id"], "inner")
                return materialize(
                    map_groups(
                        tile_sets,
                        keys,
                        partial(_compare_tile, self._rule.percent, spanning),
                        _LINK_SCHEMA,
                    )
                )

            block_links = compare_tiles(
                assignments.select("doc_id", "group_id", "block"), "group_id", "block"
            )
            unanchored = split_members = assignments.filter(
                "blocks > 1 AND doc_id != anchor"
            )
            if spanning:
                anchored = block_links.select(
                    col("left_id").alias("anchor"), col("right_id").alias("doc_id")
                )
                unanchored = scratch.materialize(
                    split_members.join(anchored, ["anchor", "doc_id"], "left_anti")
                )
            if unanchored.isEmpty():
                return block_links
            tiles = scratch.materialize(self._stray_tiles(unanchored, split_members))
            return block_links.unionByName(
                compare_tiles(tiles, "group_id", "block", "stray_block")
            )

    def _texts(self, ids: DataFrame, how: str, scratch: ScratchFolder) -> DataFrame:
        """Return (doc_id, digest, text) for the rows that remain after a semi or anti join with `ids`.

        Texts are not shuffled as long as `ids` can be broadcast, so callers should pick the join type that needs fewer
        ids. The digest is null unless it is needed to choose between conflicting rows with the same id.
        """
        materialized_ids, size = materialize_with_size(
            ids.select("doc_id"), ["doc_id"], scratch
        )
        filtered_docs = lookup_join(self._docs, materialized_ids, ["doc_id"], how, size)
        conflicts = self._sets.filter("contested").select("doc_id", "digest")
        return lookup_join(filtered_docs, conflicts, ["doc_id"]).select(
            "doc_id", "digest", text_bytes()
        )

    def _seats(self, scratch: ScratchFolder) -> DataFrame:
        """Return block assignments (group_id, doc_id, weight, anchor, blocks, block) for groups of two or more sets."""
        n_shingles = self._representatives.agg(F.sum("n_shingles")).first()[0] or 0
        n_shards = max(
            get_shuffle_partitions(self._docs), n_shingles // _SHINGLES_PER_SHARD
        )
        duplicates = self.membership().filter("representative_id < doc_id")
        # Sort so that a retried task packs its signatures exactly as its first attempt did.
        texts = self._texts(duplicates, "left_anti", scratch).sortWithinPartitions(
            "doc_id", "text"
        )
        members = candidate_groups(
            texts, partial(_generate_signatures, self._rule), n_shards, scratch
        )

        stats = members.groupBy("group_id").agg(
            F.min("doc_id"), self._rule.blocks(), count("*").alias("members")
        )
        groups = (
            stats.filter("members > 1")
            .drop("members")
            .toDF("group_id", "anchor", "blocks")
        )
        blocks = when(
            col("doc_id") == col("anchor"), _block_indices("blocks")
        ).otherwise(array(_own("blocks")))
        return lookup_join(members, groups, ["group_id"], "inner").withColumn(
            "block", explode(blocks)
        )

    def _stray_tiles(self, unanchored: DataFrame, members: DataFrame) -> DataFrame:
        block_counts = unanchored.groupBy("group_id").agg(
            self._rule.blocks().alias("stray_blocks")
        )
        combined = unanchored.withColumn("is_stray", lit(True)).unionByName(
            members.withColumn("is_stray", lit(False))
        )
        left_blocks = when(col("is_stray"), _block_indices("blocks")).otherwise(
            array("block")
        )
        right_blocks = when(col("is_stray"), array(_own("stray_blocks"))).otherwise(
            _block_indices("stray_blocks")
        )
        tiles = lookup_join(combined, block_counts, ["group_id"], "inner").withColumn(
            "block", explode(left_blocks)
        )
        return tiles.select(
            "doc_id",
            "group_id",
            "block",
            explode(right_blocks).alias("stray_block"),
            "is_stray",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component and all rows with a null id, preserving all columns."""
    return exclude_ids(
        docs,
        materialize(
            JaccardJoin(docs, config).components().filter("component_id < doc_id")
        ),
    )


def _own(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _block_indices(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _compute_set_digests(config: SimilarityConfig, texts: list[bytes]) -> Columns:
    sets = build_shingle_sets(texts, config.shingle_words)
    return [len(shingles) for shingles in sets], [
        xxh3_128_digest(shingles) for shingles in sets
    ]


def _iter_representative_sets(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the ids and shingle sets of rows whose set is non-empty and was selected to represent their id."""
    for batch in batches:
        for rows, texts in iter_sub_batches(batch["text"]):
            sets, digests = (
                build_shingle_sets(texts, config.shingle_words),
                batch["digest"][rows].to_pylist(),
            )
            selected_idx = [
                i
                for i, s in enumerate(sets)
                if len(s) and digests[i] in (None, xxh3_128_digest(s))
            ]
            yield batch["doc_id"][rows].to_numpy()[selected_idx], [
                sets[i] for i in selected_idx
            ]


def _generate_signatures(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        compute_signatures(sets, ids, config.percent)
        for ids, sets in _iter_representative_sets(config, batches)
    )


def _serialize_sets(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return (
        (ids, [s.tobytes() for s in sets])
        for ids, sets in _iter_representative_sets(config, batches)
    )


def _compare_tile(percent: int, spanning: bool, tile: pa.Table) -> Columns:
    tile = tile.sort_by("doc_id")
    ids, (tokens, bounds) = tile["doc_id"].to_numpy(), to_ragged_array(
        tile["set"], np.uint64
    )
    is_right_side = (
        tile["is_stray"].to_numpy() if "is_stray" in tile.schema.names else None
    )
    links = find_similar_pairs(tokens, bounds, percent, is_right_side)
    if spanning:
        roots = ids[label_components(len(ids), links)]
        return roots[roots != ids], ids[roots != ids], pa.nulls((roots != ids).sum())
    sizes = np.diff(bounds)
    left = ids[links.left]
    right = ids[links.right]
    similarity = links.shared / (sizes[links.left] + sizes[links.right] - links.shared)
    return [
        column[left != right]
        for column in (np.minimum(left, right), np.maximum(left, right), similarity)
    ]
