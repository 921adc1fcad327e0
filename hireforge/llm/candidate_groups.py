"""Assign sets to small candidate groups (blocking), so that every similar pair shares at least one group.

1. Drop signatures that occur only once in the corpus. Nearly all do, so signatures are shuffled in packed form.
2. Drop each set's most frequent signatures, up to its `spare` limit (prefix filtering). A text that shares only a
   header or a passage with other texts has no signatures left, no matter how many texts share it.
3. Group the documents that share a signature, using their smallest id as the group id. Near-duplicates share many
   signatures but few distinct group ids, so each set belongs to few groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, lit

from hireforge.llm.arrays import is_duplicated, mix64, runs
from hireforge.llm.batches import Columns, map_batches
from hireforge.llm.set_signatures import CLASS_MASK, SIGNATURE_DTYPE
from hireforge.operators.joins import salted_join
from hireforge.sources.scratch import ScratchFolder

Signer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]
"""Converts the rows of a partition into arrays of `SIGNATURE_DTYPE` records."""

_RECORDS_PER_PACK = 1 << 19
_PACK_SCHEMA = "shard int, known_shared boolean, records binary"
# Sentinel `spare` value for a marker record, which only notifies its shard that the signature is shared.
_SHARED_MARKER = np.iinfo(np.int32).min


def candidate_groups(
    rows: DataFrame, sign: Signer, shards: int, scratch: ScratchFolder
) -> DataFrame:
    """Return materialized (group_id, doc_id, weight) rows, where `weight` approximates the set size."""
    with ScratchFolder(rows.sparkSession) as staging:
        packs = map_batches(
            rows, partial(_pack_signatures, sign, shards), _PACK_SCHEMA
        ).repartitionById(shards, "shard")
        shared = staging.materialize(
            map_batches(
                packs,
                _filter_shared_signatures,
                "signature long, doc_id long, spare int",
            )
        )
        signature_stats = shared.groupBy("signature").agg(
            count("*").alias("holders"), F.min("doc_id").alias("group_id")
        )

        size_class = col("signature").bitwiseAND(CLASS_MASK)
        frequency_window = Window.partitionBy("doc_id", size_class).orderBy(
            desc("holders"), "signature"
        )
        with_stats = salted_join(
            shared, staging.materialize(signature_stats), ["signature"], "inner"
        ).repartition("doc_id")
        retained = with_stats.withColumn(
            "rank", dense_rank().over(frequency_window)
        ).filter("rank > spare")
        weight = F.pow(lit(2), F.max(size_class)).alias("weight")
        return scratch.materialize(retained.groupBy("group_id", "doc_id").agg(weight))


def _pack_signatures(
    sign: Signer, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for records in sign(batches):
        buffer.append(records)
        if sum(map(len, buffer)) >= _RECORDS_PER_PACK:
            yield from _build_packs(np.concatenate(buffer), shards)
            buffer = []
    if buffer:
        yield from _build_packs(np.concatenate(buffer), shards)


def _build_packs(records: np.ndarray, shards: int) -> Iterator[Columns]:
    """Send one record per signature to that signature's shard. Shard duplicates by document id to avoid skew."""
    is_shared = is_duplicated(np.ascontiguousarray(records["signature"]))
    shared = records[is_shared]
    markers = shared[np.unique(shared["signature"], return_index=True)[1]]
    markers["spare"] = _SHARED_MARKER
    yield _pack_by_shard(shared, "owner", shards, known_shared=True)
    yield _pack_by_shard(
        np.concatenate([records[~is_shared], markers]),
        "signature",
        shards,
        known_shared=False,
    )


def _pack_by_shard(
    records: np.ndarray, key: str, shards: int, known_shared: bool
) -> Columns:
    """Hash-partition records by `key` into one pack per shard, byte-transposed for better compression."""
    shard_ids = (mix64(records[key]) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, record_bytes = shard_ids[order], records.view(np.uint8).reshape(
        -1, SIGNATURE_DTYPE.itemsize
    ).take(order, axis=0)
    packs = {
        int(shard_ids[row_slice.start]): record_bytes[row_slice].T.copy().tobytes()
        for row_slice in runs(shard_ids)
    }
    return list(packs), [known_shared] * len(packs), list(packs.values())


def _unpack_signatures(packs: list[bytes]) -> np.ndarray:
    record_bytes = [
        np.frombuffer(pack, np.uint8).reshape(SIGNATURE_DTYPE.itemsize, -1).T.ravel()
        for pack in (b"", *packs)
    ]
    return np.concatenate(record_bytes).view(SIGNATURE_DTYPE)


def _filter_shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pending_packs = []
    for batch in batches:
        shared_records = _unpack_signatures(
            batch["records"].filter(batch["known_shared"]).to_pylist()
        )
        yield [shared_records[field] for field in SIGNATURE_DTYPE.names]
        pending_packs += (
            batch["records"].filter(pc.invert(batch["known_shared"])).to_pylist()
        )
    records = _unpack_signatures(pending_packs)
    is_shared = is_duplicated(np.ascontiguousarray(records["signature"])) & (
        records["spare"] != _SHARED_MARKER
    )
    yield [records[field][is_shared] for field in SIGNATURE_DTYPE.names]
