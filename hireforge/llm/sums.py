"""Sum one fixed-size array per task, such as a gradient, without collecting every task's array on a single node."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hireforge.llm.arrays import to_binary_column, to_ragged_array
from hireforge.llm.batches import Columns, map_batches

_BLOCK_SIZE = 2048
_BLOCK_SCHEMA = "block long, values binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: np.typing.DTypeLike,
) -> np.ndarray:
    """Return the element-wise sum of the length-`size` arrays that `partition_fn` computes per non-empty partition.

    The arrays are shuffled as `dtype` blocks and summed on the executors, so the driver only ever collects one array.
    """
    block_count = -(-size // _BLOCK_SIZE)

    def encode_blocks(block_ids: np.ndarray, blocks: np.ndarray) -> Columns:
        return block_ids, to_binary_column(
            blocks.astype(dtype).ravel(), np.arange(len(block_ids) + 1) * _BLOCK_SIZE
        )

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            blocks = np.zeros((block_count, _BLOCK_SIZE), dtype)
            blocks.ravel()[:size] = partition_fn(chain([first_batch], batches)).ravel()
            block_ids = np.flatnonzero(blocks.any(axis=1))
            yield encode_blocks(block_ids, blocks[block_ids])

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_pylist(),
                _decode_blocks(batch["values"], dtype),
                strict=True,
            ):
                totals[block_id] = totals.get(block_id, 0.0) + block.astype(np.float64)
        if totals:
            yield encode_blocks(np.array(list(totals)), np.array(list(totals.values())))

    sums = map_batches(
        map_batches(df, compute_blocks, _BLOCK_SCHEMA).repartition("block"),
        sum_blocks,
        _BLOCK_SCHEMA,
    ).toArrow()
    total = np.zeros((block_count, _BLOCK_SIZE), dtype)
    total[sums["block"].to_numpy()] = _decode_blocks(sums["values"], dtype)
    return total.ravel()[:size]


def _decode_blocks(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    return to_ragged_array(column, dtype)[0].reshape(-1, _BLOCK_SIZE)
