from __future__ import annotations

import random
from itertools import combinations
from unicodedata import normalize

import pytest

from hireforge.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support.frames import to_multiset, create_df

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def _create_benchmark_df(spark, texts):
    return create_df(spark, enumerate(texts), "item_id long, text string")


def _max_window_matches(doc, item):
    """Return the maximum number of matching words in any aligned 13-word window."""
    max_matches = 0
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= shift + pos < len(doc) and doc[shift + pos] == word
            for pos, word in enumerate(item)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(item))),
        )
    return max_matches


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in substitutions
    )
    docs_df = create_documents_df(
        spark,
        (
            (doc_id, f"{generate_text(doc_id, 9)} {text} {generate_text(-doc_id, 9)}")
            for doc_id, text in enumerate(texts)
        ),
    )
    overlaps_df = find_overlaps(
        docs_df, _create_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)])
    ).select("doc_id", "agreeing_words")
    assert to_multiset(overlaps_df) == to_multiset(
        (doc_id, 11)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) == 2
    )


def test_overlaps_match_brute_force_without_broadcasts(spark, unfriendly):
    rng = random.Random(3)
    items = [rng.choices("abcdefgh", k=size) for size in (5, 8, 10, 12, 13, 20, 40)]
    docs = []
    for _ in range(150):
        passage = [
            word if rng.random() < 0.85 else "z"
            for word in rng.choice(items)[rng.randrange(3) :]
        ]
        docs.append(
            rng.choices("abcdefgh", k=rng.randrange(6))
            + passage
            + ["y"] * rng.randrange(3)
        )
    expected = [
        (doc_id, item_id, _max_window_matches(doc, item))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if len(item) >= 8 and _max_window_matches(doc, item) >= min(11, len(item))
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        _create_benchmark_df(spark, map(" ".join, items)),
    )
    assert len(expected) > 30
    assert to_multiset(
        overlaps_df.select("doc_id", "item_id", "agreeing_words")
    ) == to_multiset(expected)


def test_edge_case_rows_are_flagged_by_id_and_keep_their_columns(spark):
    uppercase_text = "!!\n".join(BENCHMARK_WORDS).upper()
    rows = [
        *edge_case_rows(),
        (200, f"{generate_text(9, 40_000)} {uppercase_text}"),
        (101, uppercase_text),
        (None, uppercase_text),
    ]
    docs_df = create_documents_df(spark, rows, "key", "seed", "_salt")
    benchmark_df = _create_benchmark_df(
        spark, [None, "", " ".join(BENCHMARK_WORDS), " ".join(BENCHMARK_WORDS)]
    )
    contaminated_ids = (200, 101, None)
    expected_flags = [
        (doc_id, True, 2, 2) if doc_id in contaminated_ids else (doc_id, False, 0, None)
        for doc_id, _ in rows
    ]
    assert to_multiset(flag_contamination(docs_df, benchmark_df)) == to_multiset(
        expected_flags
    )
    clean_rows = [
        (*row, "key", "seed", "_salt", "odd.name")
        for row in rows
        if row[0] not in contaminated_ids
    ]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        clean_rows
    )


def test_matches_case_and_unicode_variants_but_not_different_words(spark):
    item = (
        "l'été où дом горит fin d'année straße öffnet très tôt 'вода' déjà-vu fière île"
    )
    variants = [
        item.upper(),
        normalize("NFD", item),
        item.replace("'", "\u2019").replace("-", "\u2014"),
        item.replace(" ", "\u00a0"),
        "\u00ad".join(item),
        "".join(
            chr(ord(letter) + 0xFEE0) if "a" <= letter <= "z" else letter
            for letter in item
        ),
    ]
    other_words = " ".join(f"{word}ñ" for word in item.split())
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate([*variants, other_words])),
        _create_benchmark_df(spark, [item]),
    )
    assert to_multiset(overlaps_df.select("doc_id", "agreeing_words")) == to_multiset(
        (doc_id, 13) for doc_id in range(len(variants))
    )


def test_shared_passage_matches_every_item_containing_it(spark, unfriendly):
    template = " ".join(f"common{i}" for i in range(40))
    questions = {
        item_id: " ".join(f"of{item_id}x{i}" for i in range(20))
        for item_id in (7, 8, 9, None)
    }
    items = [
        (item_id, f"{template} {question}") for item_id, question in questions.items()
    ]
    benchmark_df = create_df(
        spark, [*items, items[0], (5, questions[9])], "item_id long, text string"
    )
    docs_df = create_documents_df(
        spark,
        enumerate(
            [template, template, items[2][1], questions[8], generate_text(1, 50)]
        ),
    )
    expected = {0: [7, 8, 9, None], 1: [7, 8, 9, None], 2: [5, 7, 8, 9, None], 3: [8]}
    expected_pairs = [
        (doc_id, item_id)
        for doc_id, item_ids in expected.items()
        for item_id in item_ids
    ]
    assert to_multiset(
        find_overlaps(docs_df, benchmark_df).select("doc_id", "item_id")
    ) == to_multiset(expected_pairs)
    expected_flags = [
        (doc_id, True, len(item_ids), item_ids[0])
        for doc_id, item_ids in expected.items()
    ]
    assert to_multiset(flag_contamination(docs_df, benchmark_df)) == to_multiset(
        [*expected_flags, (4, False, 0, None)]
    )


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        find_overlaps(
            create_documents_df(spark, []),
            _create_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)]),
        ).collect()
        == []
    )
    assert to_multiset(
        flag_contamination(
            create_documents_df(spark, [(1, None)]), _create_benchmark_df(spark, [])
        )
    ) == {(1, False, 0, None): 1}
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
            _create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        OverlapRule(masks=("111111",))
