"""Write a corpus as raw token IDs with a perfect hash index, and read documents back by key.

See `token_files` for the format. Executors read and write all shards and index partitions, so the directory must be on
shared storage that `pyarrow.fs` can open. Only per-shard counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, substring

from hireforge.llm.arrays import to_binary_column, sizes_to_bounds, is_run_start, runs
from hireforge.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    iter_sub_batches,
    text_bytes,
)
from hireforge.llm.token_files import (
    INDEX_ENTRY_DTYPE,
    MANIFEST,
    TokenFiles,
    get_index_partition,
    new_file,
    write_index,
)
from hireforge.llm.tokenizer_files import TokenizerFile
from hireforge.llm.word_memo import CachingWordEncoder
from hireforge.operators.skew import get_shuffle_partitions
from hireforge.sources.files import StoragePath

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_IDS_PER_READ = 1 << 20


class _Encoder(CachingWordEncoder):
    """Encodes texts as token IDs of the narrowest dtype that fits, appending `end_id` to each text."""

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = TokenizerFile(tokenizer_path)
        self._end_id = end_id
        self.id_type = (
            "<u2" if max(self._tokenizer.id_count - 1, end_id) < 1 << 16 else "<u4"
        )
        super().__init__(self.id_type)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self._encode_texts(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._tokenizer.may_cut(data)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.ids(words)
        return np.fromiter(chain.from_iterable(encoded), self.id_type), sizes_to_bounds(
            [len(ids) for ids in encoded]
        )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_index_part: int = 250_000,
) -> TokenFiles:
    """Tokenize each text, append `end_id`, and write the token IDs to a new store in ascending integer `doc_id` order.

    `shards` defaults to the larger of the input and shuffle partition counts, so the amount of data sorted per task
    does not grow with the corpus. A null or empty text is stored as just `end_id`. Every row is stored: rows with a
    null `doc_id` come first and cannot be looked up, while rows with a duplicate `doc_id` are ordered by text, and a
    lookup returns the first. An empty table produces a store with no keys.
    """
    spark = docs.sparkSession
    root = StoragePath.of(docs.sparkSession, store_dir)
    if root.names():
        raise FileExistsError(f"{root} is not empty")
    root.make_folder()
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_path, end_id))
    df = docs.select(col("doc_id").cast("long"), text_bytes())
    store_dir, shards = str(root), shards or max(
        get_shuffle_partitions(df), df.rdd.getNumPartitions()
    )

    # The range partitioning key includes a text prefix, so the rows of a skewed ID can span several shards.
    sorted_df = df.repartitionByRange(
        shards, "doc_id", substring("text", 1, 32)
    ).sortWithinPartitions(*df.columns)
    written_df = map_batches(
        sorted_df,
        lambda batches: _write_shard(store_dir, encoder.value, batches),
        _LOCATION_SCHEMA,
    )
    written_df.write.parquet(_documents_path(store_dir))

    locations_df = read_document_locations(spark, store_dir)
    totals = (
        locations_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"), count("doc_id").alias("keys"))
        .collect()
    )
    token_counts = {row.shard: row.ids for row in totals}
    n_partitions = 1 + sum(row["keys"] for row in totals) // keys_per_index_part
    _build_index(locations_df, store_dir, n_partitions)

    store = TokenFiles(
        store_dir,
        encoder.value.id_type,
        [token_counts.get(shard, 0) for shard in range(shards)],
        n_partitions,
    )
    (root / MANIFEST).write_text(store.manifest())
    return store


def read_document_locations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return (doc_id, shard, offset, n_tokens) for every row in the store."""
    return spark.read.schema(_LOCATION_SCHEMA).parquet(_documents_path(store_dir))


def fetch_tokens(keys: DataFrame, store_dir: str) -> DataFrame:
    """Look up each distinct `doc_id` in the index and read its token IDs. Null and unknown keys are dropped.

    Return (doc_id, start, n_tokens, ids). `start` is the document's global token offset, and `ids` contains its token
    IDs as little-endian unsigned 32-bit integers. Keys are grouped first by index partition and then by shard, so
    each task opens few files and reads them sequentially.
    """
    spark = keys.sparkSession
    store = TokenFiles.open(str(StoragePath.of(spark, store_dir)))
    keys_df = keys.select(col("doc_id").cast("long")).dropna().distinct()
    partitioned_df = (
        _with_index_partition(keys_df, store.index_parts)
        .repartition(store.index_parts, "part")
        .sortWithinPartitions("part")
    )
    locations_df = map_batches(
        partitioned_df, partial(_lookup_locations, store), _LOCATION_SCHEMA
    )
    sharded_df = locations_df.repartitionById(
        len(store.shard_tokens), "shard"
    ).sortWithinPartitions("shard", "offset")
    return map_batches(
        sharded_df,
        partial(_read_tokens, store),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _documents_path(store_dir: str) -> str:
    return f"{store_dir}/documents"


def _write_shard(
    store_dir: str, encoder: _Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard, offset = TaskContext.get().partitionId(), 0
    with new_file(store_dir, "shard", shard) as file:
        for batch in batches:
            for rows, texts in iter_sub_batches(batch["text"]):
                ids, bounds = encoder.encode(texts)
                file.write(ids.tobytes())
                yield batch["doc_id"][rows], np.full(
                    len(texts), shard
                ), offset + bounds[:-1], np.diff(bounds)
                offset += len(ids)


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (
                *batch.columns,
                get_index_partition(batch["doc_id"].to_numpy(), n_partitions),
            )
            for batch in batches
        )

    return map_batches(
        df, assign_partitions, df.withColumn("part", lit(None).cast("long")).schema
    )


def _build_index(locations_df: DataFrame, store_dir: str, n_partitions: int) -> None:
    def write_partition(table: pa.Table) -> Columns:
        partition_id = table["part"][0].as_py()
        table = table.drop_null()
        entries = np.zeros(len(table), INDEX_ENTRY_DTYPE)
        for field in ("shard", "offset", "n_tokens"):
            entries[field] = table[field].to_numpy()
        write_index(store_dir, partition_id, table["doc_id"].to_numpy(), entries)
        return [[partition_id]]

    deduped_df = (
        locations_df.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset", "n_tokens")).alias("first"))
    )
    # Empty partitions still need an index file.
    partitions_df = locations_df.sparkSession.range(n_partitions, numPartitions=1).toDF(
        "part"
    )
    entries_df = _with_index_partition(
        deduped_df.select("doc_id", "first.*"), n_partitions
    ).unionByName(partitions_df, allowMissingColumns=True)
    map_groups(entries_df, ["part"], write_partition, "part long").write.format(
        "noop"
    ).mode("append").save()


def _lookup_locations(
    store: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        keys = batch["doc_id"].to_numpy()
        partition_ids = batch["part"].to_numpy()
        for rows in runs(partition_ids):
            matched_keys, entries = store.locate(
                int(partition_ids[rows.start]), keys[rows]
            )
            yield matched_keys, entries["shard"], entries["offset"], entries["n_tokens"]


def _read_tokens(
    store: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        keys, shards, offsets, sizes = (column.to_numpy() for column in batch.columns)
        for rows in runs(
            np.cumsum(is_run_start(shards)) + np.cumsum(sizes) // _IDS_PER_READ
        ):
            shard = int(shards[rows.start])
            ids = np.concatenate(
                list(store.read(shard, offsets[rows], sizes[rows])), dtype="<u4"
            )
            starts = store.shard_starts[shard] + offsets[rows]
            yield keys[rows], starts, sizes[rows], to_binary_column(
                ids, sizes_to_bounds(sizes[rows])
            )
