"""Benchmark contamination detection using spaced seeds, which tolerate a few word substitutions.

A seed is the hash of the words that a fixed mask selects from a window. Documents and benchmark items are joined on
their seeds, and each hit is verified by comparing the surrounding words. A size-bounded Bloom filter drops seeds that
cannot match, so the corpus is scanned once and only candidate hits reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hireforge.functions.once import evaluate_once
from hireforge.llm.arrays import to_list_column
from hireforge.llm.batches import (
    Columns,
    build_keyed_schema,
    map_batches,
    iter_sub_batches,
    text_bytes,
)
from hireforge.llm.selection import exclude_ids
from hireforge.llm.words import UNPUNCTUATED, Words, normalize_unicode
from hireforge.operators.joins import lookup_join
from hireforge.sources.scratch import ScratchFolder, materialize

_SEED_SCHEMA = "seed long, position long, n_words long, context array<long>"
_PASSAGE_COLUMNS = ("seed", "item_context", "needed")
_PADDING_WORD = 0
# Each context word takes one bit of the match bitmask, which is a signed 64-bit integer.
_MAX_CONTEXT_WORDS = 63

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if `window` aligned words match with at most `substitutions` mismatches.

    A 0 in a mask skips that word. The masks are validated to be lossless: for any placement of the substitutions, at
    least one mask fits in the window without selecting a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        if self.reach + self.window > _MAX_CONTEXT_WORDS:
            raise ValueError(
                f"The windows around a seed may span {_MAX_CONTEXT_WORDS} words at most"
            )
        placements = [
            {shift + i for i in mask}
            for mask in self.offsets
            for shift in range(self.window - mask[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placements):
                raise ValueError(
                    f"No mask finds a window in which the words {changed} are changed"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum distance in words from the start of a window to the start of a seed inside it."""
        return self.window - 1 - min(mask[-1] for mask in self.offsets)


@dataclass(frozen=True)
class _SeedBloomFilter:
    bitmap: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        """Build the filter on the executors, collecting at most one row per 64 bits regardless of benchmark size."""
        n_bits = min(
            1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        probes = array(
            *(
                shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        by_word = seeds.select(explode(probes).alias("bit")).groupBy(
            shiftright("bit", 6)
        )
        bitmap_words = by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        ).toArrow()
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(bitmap)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        indices = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds >> shift) & (64 * len(self.bitmap) - 1)
            hits = np.flatnonzero((self.bitmap.take(bit >> 6) >> (bit & 63)) & 1 == 1)
            seeds, indices = seeds[hits], indices[hits]
        return indices


class _Matches:
    """Verified matches between documents and benchmark passages.

    `verified` is a materialized DataFrame of (doc_id, holders, first_word, last_word, agreeing_words). `holders` is a
    digest of the set of items containing a passage. Each passage is verified once for all of them, so a template shared
    by many items does not cause join fan-out.
    """

    def __init__(
        self, docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
    ) -> None:
        min_matches = least("n_words", lit(rule.window - rule.substitutions))
        item_seeds = _extract_seeds(benchmark, "item_id", rule).select(
            "seed", "context", min_matches, "item_id"
        )
        self._held = materialize(
            item_seeds.toDF(*_PASSAGE_COLUMNS, "item_id").distinct()
        )
        self._known = materialize(
            self._held.groupBy(*_PASSAGE_COLUMNS).agg(
                _set_digest("item_id").alias("holders")
            )
        )
        seed_filter = docs.sparkSession.sparkContext.broadcast(
            _SeedBloomFilter.of(self._known)
        )
        with ScratchFolder(docs.sparkSession) as scratch:
            doc_seeds = scratch.materialize(
                _extract_seeds(docs, "doc_id", rule, seed_filter)
            )
            hits = _verify_hits(
                lookup_join(doc_seeds, self._known, ["seed"], "inner"), rule
            )
            self.verified = materialize(_aggregate_extents(hits, "doc_id", "holders"))

    def with_items(self, df: DataFrame) -> DataFrame:
        """Expand each row to one row per `item_id` in its `holders` set."""
        members = lookup_join(
            self._held, self._known, _PASSAGE_COLUMNS, "inner"
        ).select("holders", "item_id")
        return lookup_join(df, materialize(members.distinct()), ["holders"], "inner")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return (doc_id, item_id, first_word, last_word, agreeing_words) for each overlapping document-item pair.

    `benchmark` has the columns `item_id` and `text`. Case, punctuation and typography are ignored in every script.
    `first_word` and `last_word` are the start positions of the document's first and last verified seeds, and
    `agreeing_words` is the number of matching words in the best window.

    An item too short for the rule matches if all its words appear unchanged, but one shorter than every mask never
    matches. A passage shared by several items is reported for each of them. Rows with the same `item_id`, including
    null, are treated as one item. Null and empty texts never match.
    """
    matches = _Matches(docs, benchmark, rule)
    return _aggregate_extents(matches.with_items(matches.verified), "doc_id", "item_id")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, first_item_id) for each row of `docs`.

    Rows with the same id, including null, are treated as one document. The matched items are the same as in
    `find_overlaps`, but counts are computed only once for all documents that match the same item sets.
    """
    matches = _Matches(docs, benchmark, rule)
    key = struct("doc_id").alias("key")
    doc_matches = matches.verified.select(key, "holders")
    profiles = materialize(
        doc_matches.groupBy("key").agg(_set_digest("holders").alias("profile"))
    )
    representatives = doc_matches.join(
        profiles.groupBy("profile").agg(F.min("key").alias("key")), "key"
    )
    agg_exprs = count_distinct(struct("item_id")).alias("n"), F.min("item_id").alias(
        "id"
    )
    profile_counts = materialize(
        matches.with_items(representatives).groupBy("profile").agg(*agg_exprs)
    )
    counts_by_doc = lookup_join(profiles, profile_counts, ["profile"], "inner").drop(
        "profile"
    )
    return lookup_join(docs.select(key), counts_by_doc, ["key"]).select(
        "key.doc_id",
        isnotnull("n").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        col("id").alias("first_item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    return exclude_ids(docs, _Matches(docs, benchmark, rule).verified)


def _set_digest(column: str) -> Column:
    """Return an aggregate expression for an order-independent 64-bit hash. The values must be distinct."""
    return bit_xor(xxhash64(column))


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the hits where at least one surrounding window has enough matching words."""
    pairs = (
        (col("context")[i], col("item_context")[i])
        for i in range(rule.reach + rule.window)
    )
    bits = (
        ((lhs == rhs) & (lhs != _PADDING_WORD)).cast("long") * (1 << i)
        for i, (lhs, rhs) in enumerate(pairs)
    )
    windows = (
        col("agrees").bitwiseAND(((1 << rule.window) - 1) << start)
        for start in range(rule.reach + 1)
    )
    max_matches = greatest(lit(0), *map(bit_count, windows))
    position = col("position")
    scored_hits = hits.withColumn("agrees", evaluate_once(sum(bits))).withColumn(
        "agreeing_words", max_matches
    )
    return scored_hits.filter("agreeing_words >= needed").withColumns(
        {"first_word": position, "last_word": position}
    )


def _aggregate_extents(overlaps: DataFrame, *keys: str) -> DataFrame:
    return overlaps.groupBy(*keys).agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("agreeing_words").alias("agreeing_words"),
    )


def _extract_seeds(
    df: DataFrame,
    key: str,
    rule: OverlapRule,
    seed_filter: Broadcast[_SeedBloomFilter] | None = None,
) -> DataFrame:
    texts = df.select(key, text_bytes())
    return map_batches(
        texts,
        partial(_generate_seed_batches, rule, seed_filter),
        build_keyed_schema(texts, key, _SEED_SCHEMA),
    )


def _generate_seed_batches(
    rule: OverlapRule,
    seed_filter: Broadcast[_SeedBloomFilter] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    context_offsets = np.arange(-rule.reach, rule.window)
    for batch in batches:
        for rows, texts in iter_sub_batches(batch["text"]):
            words = Words(normalize_unicode(texts), UNPUNCTUATED)
            for mask_idx, mask in enumerate(rule.offsets):
                positions, hashes = words.windows(mask)
                seeds = hashes.view(np.int64) + mask_idx
                if seed_filter is not None:
                    candidate_idx = seed_filter.value.passing(seeds)
                    positions = positions[candidate_idx]
                    seeds = seeds[candidate_idx]

                row = np.searchsorted(words.bounds, positions, side="right") - 1
                start = words.bounds[row]
                end = words.bounds[row + 1]
                word_idx = positions[:, None] + context_offsets
                in_bounds = (word_idx >= start[:, None]) & (word_idx < end[:, None])
                context = np.where(
                    in_bounds,
                    words.hashes.view(np.int64).take(word_idx, mode="clip"),
                    _PADDING_WORD,
                )
                contexts = to_list_column(
                    context.ravel(),
                    np.arange(len(positions) + 1) * len(context_offsets),
                )
                yield batch[0][rows].take(
                    row
                ), seeds, positions - start, end - start, contexts
