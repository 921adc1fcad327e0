"""SentencePiece encoding and decoding.

The `sentencepiece` library is only used to load the model file and normalize text. Segmentation is done by
`piece_lattice`, which produces the same ids as the library for unigram and BPE models without user-defined symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from hireforge.llm.arrays import (
    sizes_to_bounds,
    to_list_column,
    is_run_start,
    segment_ids,
    to_ragged_array,
    runs,
)
from hireforge.llm.batches import Columns, build_keyed_schema, map_batches, map_texts
from hireforge.llm.piece_lattice import UNKNOWN_PIECE, PieceLattice
from hireforge.llm.word_memo import CachingWordEncoder, byte_pairs

# The symbol SentencePiece uses for a space inside a piece.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_IDS_PER_STEP = 1 << 19
_MAX_CACHE_BYTES = 40 << 20


class PieceModel(CachingWordEncoder):
    """Batch encoder and decoder backed by a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        super().__init__(np.int32, _MAX_CACHE_BYTES)
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        vocab = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(model))
        ]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            piece: i
            for i, piece in enumerate(vocab)
            if not any(check(i) for check in special_checks)
        }
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in piece_to_id.items()
        }
        byte_ids = [
            piece_id for piece_id in range(len(model)) if model.is_byte(piece_id)
        ]

        # Detect a BPE model by its scores, which are negated ranks and therefore integers.
        self._lattice = PieceLattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._ids = np.array(
            [*map(piece_to_id.get, self._lattice.pieces), model.unk_id()], np.int32
        )
        self._byte_ids = np.array(sorted(byte_ids, key=vocab.__getitem__), np.int32)
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self._surfaces = pa.array(
            map(self._surface, range(len(model)), vocab), pa.large_binary()
        )
        self._unspanned = _splittable_byte_pairs(self._lattice.pieces)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as a ragged array of token ids."""
        normalized = [
            self._model.normalize(text.decode()).replace(_SPACE_MARK, " ").encode()
            for text in texts
        ]
        ids, bounds = self._encode_texts(normalized)
        if len(self._byte_ids):
            return ids, bounds
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        keep_mask = (
            (ids != self._model.unk_id())
            | is_run_start(ids)
            | is_run_start(segment_ids(bounds))
        )
        return ids[keep_mask], sizes_to_bounds(keep_mask)[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Decode each segment of ids to bytes. Out-of-vocabulary ids are treated as the unknown piece."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = to_ragged_array(self._surfaces.take(valid_ids), np.uint8)
        prefix = b" " if self._adds_space else b""
        return [
            data[start:end].tobytes().removeprefix(prefix)
            for start, end in pairwise(offsets[bounds].tolist())
        ]

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.encode()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._unspanned.take(byte_pairs(data))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        char_bounds = sizes_to_bounds([len(word) for word in words])
        pieces, positions = self._lattice.segment(code_points, char_bounds)
        ids = self._ids[pieces]
        bounds = np.searchsorted(positions, char_bounds)
        if not len(self._byte_ids):
            return ids, bounds

        is_unknown = pieces == UNKNOWN_PIECE
        unknown_code_points = code_points[positions[is_unknown]]
        sizes = np.ones(len(ids), np.int64)
        sizes[is_unknown] = 1 + np.searchsorted(
            (0x80, 0x800, 0x10000), unknown_code_points, side="right"
        )
        ids = np.repeat(ids, sizes)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, sizes)] = self._byte_ids[fallback_bytes]
        return ids, sizes_to_bounds(sizes)[bounds]


def _splittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that never occur inside a UTF-8 character or a piece."""
    table = np.ones((256, 256), bool)
    table[:, 0x80:0xC0] = False
    table.ravel()[
        byte_pairs(
            np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
        )
    ] = False
    return table.ravel()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids, round_trip) for every row, including duplicates and rows with a null doc_id.

    `round_trip` is true if decoding the ids reproduces the text. It is false when the model's normalization changes
    the text, and U+2581 always decodes to a space. Null or empty text produces no ids.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_batch(texts: list[bytes]) -> Columns:
        ids, bounds = broadcast_model.value.encode(texts)
        round_trip = [
            decoded == text
            for decoded, text in zip(
                broadcast_model.value.decode(ids, bounds), texts, strict=True
            )
        ]
        return np.diff(bounds), to_list_column(ids, bounds), round_trip

    return map_texts(
        docs, encode_batch, "n_tokens long, ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text).

    Null and control ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        PieceModel(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).to_numpy()
            for rows in runs(sizes_to_bounds(sizes)[:-1] // _IDS_PER_STEP):
                texts = broadcast_model.value.decode(
                    batch["ids"][rows].flatten().to_numpy(),
                    sizes_to_bounds(sizes[rows]),
                )
                yield batch[0][rows], [text.decode(errors="replace") for text in texts]

    ids_df = encoded_df.select(
        "doc_id", coalesce(array_compact("ids"), array()).alias("ids")
    )
    return map_batches(
        ids_df, decode_batches, build_keyed_schema(ids_df, "doc_id", "text string")
    )
