"""The token store file format, which a training job can read without Spark. All numbers are little-endian.

- `shard-<n>.bin`: raw token IDs only. Read in order, the shards contain all documents sorted by ascending key.
- `index-<n>.bin`: the index for keys that hash to partition `n`: a length-prefixed perfect hash function, followed by
  one `INDEX_ENTRY_DTYPE` record per slot.
- `manifest.json`: the token ID dtype, the token count per shard and the number of index partitions. Written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from hireforge.llm.arrays import sizes_to_bounds, mix64
from hireforge.llm.perfect_hash import PerfectHash

MANIFEST = "manifest.json"

# The fingerprint is a bijective hash of the key, so an unknown key can never be mistaken for a stored one.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

_LENGTH_BYTES = 8


def get_index_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_partitions)).astype(np.int64)


@contextmanager
def new_file(store_dir: str, file_type: str, file_id: int) -> Iterator[pa.NativeFile]:
    """Write a shard or index to a temporary file and rename it on success. Task retries are idempotent.

    A failed task deletes its temporary file. A killed process leaves the file behind, but readers ignore it.
    """
    file_system, path = _resolve_path(store_dir, _name(file_type, file_id))
    temp_path = f"{path}.{uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(temp_path) as file:
            yield file
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def write_index(
    store_dir: str, partition_id: int, keys: np.ndarray, entries: np.ndarray
) -> None:
    """Write an index partition that maps `keys`, which must be unique, to the locations in `entries`."""
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    table = np.empty_like(entries)
    header = perfect_hash.to_bytes()
    table[slots] = entries
    table["fingerprint"][slots] = mix64(keys)
    with new_file(store_dir, "index", partition_id) as file:
        file.write(
            len(header).to_bytes(_LENGTH_BYTES, "little") + header + table.tobytes()
        )


@dataclass
class TokenFiles:
    """Reader for a completed store. Once a key's hash function is cached, a lookup reads one entry, then the tokens."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_parts: int

    @classmethod
    def open(cls, store_dir: str) -> TokenFiles:
        with _open_file(store_dir, MANIFEST) as file:
            return cls(store_dir, **json.loads(file.read()))

    def manifest(self) -> str:
        return json.dumps(
            {
                "id_type": self.id_type,
                "shard_tokens": self.shard_tokens,
                "index_parts": self.index_parts,
            }
        )

    @cached_property
    def shard_starts(self) -> np.ndarray:
        """The global token offset at which each shard starts."""
        return sizes_to_bounds(self.shard_tokens)

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if the key is not in the store."""
        keys = np.array([key], np.int64)
        _, entries = self.locate(
            int(get_index_partition(keys, self.index_parts)[0]), keys
        )
        if not len(entries):
            return None
        return next(
            self.read(int(entries["shard"][0]), entries["offset"], entries["n_tokens"])
        )

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` in one index partition and return the matching keys and their entries."""
        with _open_file(self.folder, _name("index", partition_id)) as file:
            if partition_id not in self._functions:
                size = int.from_bytes(file.read(_LENGTH_BYTES), "little")
                self._functions[partition_id] = (
                    PerfectHash.from_bytes(file.read(size)),
                    _LENGTH_BYTES + size,
                )
            perfect_hash, table_start = self._functions[partition_id]
            slots = perfect_hash.slots(keys)
            keys, slots = keys[slots >= 0], slots[slots >= 0]
            start, end = (slots.min(), slots.max() + 1) if len(slots) else (0, 0)
            buffer = file.read_at(
                (end - start) * INDEX_ENTRY_DTYPE.itemsize,
                table_start + start * INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(buffer, INDEX_ENTRY_DTYPE)[slots - start]
        is_match = entries["fingerprint"] == mix64(keys)
        return keys[is_match], entries[is_match]

    def read(
        self, shard: int, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the token IDs of the documents at the given offsets in one shard."""
        item_size = np.dtype(self.id_type).itemsize
        with _open_file(self.folder, _name("shard", shard)) as file:
            for offset, size in zip(offsets.tolist(), sizes.tolist(), strict=True):
                yield np.frombuffer(
                    file.read_at(size * item_size, offset * item_size),
                    self.id_type,
                    size,
                )

    @cached_property
    def _functions(self) -> dict[int, tuple[PerfectHash, int]]:
        return {}


def _name(file_type: str, file_id: int) -> str:
    return f"{file_type}-{file_id:06d}.bin"


def _resolve_path(store_dir: str, name: str) -> tuple[FileSystem, str]:
    path = f"{store_dir}/{name}"
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


def _open_file(store_dir: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(store_dir, name)
    return file_system.open_input_file(path)
