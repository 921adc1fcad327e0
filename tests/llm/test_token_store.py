from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from hireforge.llm.perfect_hash import PerfectHash
from hireforge.llm.token_files import TokenFiles, new_file
from hireforge.llm.token_store import (
    _Encoder,
    fetch_tokens,
    read_document_locations,
    write_token_store,
)
from hireforge.llm.tokenizer_files import TokenizerFile, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import to_multiset

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = _Encoder(TOKENIZER_PATH, end_id=1)


def _ids(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 7919 - 1000
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 4 * count + 1000


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(first, second):
    ids, bounds = ENCODER.encode([first.encode(), second.encode()])
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == [
        _ids(first),
        _ids(second),
    ]


def test_word_fast_path_matches_reference_tokenizer():
    characters = list(map(chr, range(0x100)))
    words = [
        f"{prefix}{first}{second}"
        for prefix in ("", "\n Th")
        for first in characters
        for second in characters
    ]
    assert TokenizerFile(TOKENIZER_PATH).ids(words) == [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            words, add_special_tokens=False
        )
    ]


def test_recognizes_alphabetic_added_token(tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.add_tokens(["zzqy"])
    tokenizer.save(path := str(tmp_path / "added.json"))
    assert TokenizerFile(path).ids([" azzqyb"]) == [_ids(" azzqyb", tokenizer)[:-1]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    assert (
        TokenizerFile(TOKENIZER_PATH).keeps_words_apart
        and not TokenizerFile(str(path)).keeps_words_apart
    )
    ids, _ = _Encoder(str(path), end_id=1).encode([b"one, two.\nthree"])
    assert ids.tolist() == _ids("one, two.\nthree", Tokenizer.from_file(str(path)))


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_doc_id(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(300, 400)),
    ]
    store_dir = tmp_path / "a store 100%"
    write_token_store(
        create_documents_df(spark, rows, "shard", "offset"),
        str(store_dir),
        TOKENIZER_PATH,
        1,
        shards=4,
        keys_per_index_part=3,
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    payload = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shard-*.bin"))]
    )
    assert payload.tolist() == [
        token for _, text in sorted_rows for token in _ids(text)
    ]

    expected, offset = {}, 0
    for doc_id, text in sorted_rows:
        expected.setdefault(doc_id, (offset, _ids(text)))
        offset += len(_ids(text))
    del expected[None]
    keys_df = create_documents_df(
        spark, [*rows, *((doc_id, "unknown") for doc_id in range(1000, 1200))]
    )
    assert to_multiset(
        (*row[:3], bytes(row.ids))
        for row in fetch_tokens(keys_df, str(store_dir)).collect()
    ) == to_multiset(
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, (offset, ids) in expected.items()
    )
    store = TokenFiles.open(str(store_dir))
    assert all(
        store.get(doc_id).tolist() == ids for doc_id, (_, ids) in expected.items()
    )
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1200))
    assert read_document_locations(spark, str(store_dir)).count() == len(rows)


def test_shard_count_scales_with_input_partitions(spark, tmp_path):
    docs_df = spark.range(200, numPartitions=12).selectExpr(
        "id AS doc_id", "'text ' || id AS text"
    )
    store = write_token_store(docs_df, str(tmp_path), TOKENIZER_PATH, 1)
    assert len(store.shard_tokens) == 12 and all(store.shard_tokens)
    assert store.get(199).tolist() == _ids("text 199")


def test_failed_write_removes_temp_file_and_preserves_committed_file(tmp_path):
    with new_file(str(tmp_path), "shard", 0) as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), new_file(str(tmp_path), "shard", 0) as file:
        file.write(b"half")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_large_end_id_widens_token_dtype(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, [(5, "hello")]),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=70_000,
    )
    assert store.get(5).tolist() == [*_ids("hello")[:-1], 70_000]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, 1
        ).get(0)
        is None
    )
    assert (
        fetch_tokens(create_documents_df(spark, [(0, "a")]), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, 1
        )
