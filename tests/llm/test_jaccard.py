from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from hireforge.llm import jaccard, signature_tree
from hireforge.llm.arrays import sizes_to_bounds, mix64
from hireforge.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from hireforge.llm.set_signatures import CLASS_MASK, compute_signatures
from hireforge.llm.signature_tree import find_similar_pairs
from hireforge.operators.sizes import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.frames import to_multiset, get_physical_plan, settings


def _shingles(text, size):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def _similar_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def _components(num_nodes, edges):
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = [low if root == high else root for root in roots]
    return roots


def _near_duplicate_texts():
    """Generate chains of small edits at various lengths, exact duplicates, and texts that only share a passage."""
    rng = random.Random(5)
    texts = [None, "", "One", "one", "one two", "two one", "a a a a", "A a a"]
    for size in (4, 12, 18, 34, 66, 70, 130, 300):
        variants = [generate_text(size, size).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = [
                f"new{rng.randrange(3)}"
            ] * rng.randrange(3)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(1, 80)} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(30)
    ]
    rng.shuffle(texts)
    return texts


def _random_sets(seed, count):
    rng, sets = random.Random(seed), []
    while len(sets) < count:
        base = rng.sample(range(10**9), rng.choice([1, 2, 5, 9, 17, 33, 40, 150]))
        sets += [
            {token for token in base if rng.random() < 0.93} or {base[0]}
            for _ in range(5)
        ]
    return sets, [np.sort(mix64(np.array(list(token_set)))) for token_set in sets]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_signature_trees_match_brute_force_pairs(percent):
    sets, hashed = _random_sets(percent, 150)
    tokens = np.concatenate(hashed)
    bounds = sizes_to_bounds([len(token_set) for token_set in sets])
    on_right = np.arange(150) % 7 == 0
    all_pairs = [
        (i, j, len(sets[i] & sets[j])) for i, j in _similar_pairs(sets, percent)
    ]
    cross_side_pairs = [
        (i, j, overlap) for i, j, overlap in all_pairs if on_right[i] != on_right[j]
    ]
    for sides, expected in ((None, all_pairs), (on_right, cross_side_pairs)):
        actual = zip(*find_similar_pairs(tokens, bounds, percent, sides), strict=True)
        assert to_multiset(
            (min(i, j), max(i, j), overlap) for i, j, overlap in actual
        ) == to_multiset(expected)


def test_signature_trees_prune_most_pairs_at_internal_nodes(monkeypatch):
    (sets, hashed), pair_counts, original_shared_bits = (
        _random_sets(0, 500),
        [],
        signature_tree._shared_bits,
    )
    monkeypatch.setattr(
        signature_tree,
        "_shared_bits",
        lambda *args: pair_counts.append(len(args[1])) or original_shared_bits(*args),
    )
    find_similar_pairs(
        np.concatenate(hashed),
        sizes_to_bounds([len(token_set) for token_set in sets]),
        90,
    )
    assert sum(pair_counts) < 500 * 499 / 2 / 20


@pytest.mark.parametrize("percent", [20, 50, 80, 90, 100])
def test_similar_sets_share_a_signature_after_dropping_redundant_signatures(percent):
    sets, hashed = _random_sets(percent, 600)
    records = np.sort(compute_signatures(hashed, np.arange(600), percent))
    required_signatures = []
    for set_id in range(600):
        set_records = records[records["owner"] == set_id]
        by_class = (
            set_records[set_records["signature"] & CLASS_MASK == class_id]
            for class_id in set(set_records["signature"] & CLASS_MASK)
        )
        required_signatures.append(
            {
                signature
                for group in by_class
                for signature in group["signature"][max(group["spare"][0], 0) :]
            }
        )
    assert all(
        required_signatures[i] & required_signatures[j]
        for i, j in _similar_pairs(sets, percent)
    )


def test_components_match_brute_force_with_small_blocks_and_no_broadcasts(
    spark, unfriendly
):
    sets = [_shingles(text, 3) for text in _near_duplicate_texts()]
    components_df = JaccardJoin(
        create_documents_df(spark, enumerate(_near_duplicate_texts())),
        SimilarityConfig(3, 90, block_sets=4),
    ).components()
    roots = _components(len(sets), _similar_pairs(sets, 90))
    assert to_multiset(components_df) == to_multiset(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in enumerate(sets)
    )


def test_links_and_membership_cover_all_similar_pairs(spark):
    sets = [_shingles(text, 5) for text in _near_duplicate_texts()]
    join = JaccardJoin(
        create_documents_df(spark, enumerate(_near_duplicate_texts())),
        SimilarityConfig(block_sets=6),
    )
    representative_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert to_multiset(
        join.membership().select("doc_id", "representative_id")
    ) == to_multiset(enumerate(representative_ids))
    expected = [
        (i, j)
        for i, j in _similar_pairs(sets, 80)
        if (representative_ids[i], representative_ids[j]) == (i, j)
    ]
    assert to_multiset(join.links()) == to_multiset(
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in expected
    )


def test_keeps_one_document_per_component_with_edge_case_rows(spark):
    words = [f"w{i}" for i in range(14)]
    # Sharing 8 of 10 shingles is exactly at the similarity threshold; 6 of 8 is below it.
    expected_rows = [
        *edge_case_rows(),
        (300, " ".join(words)),
        (302, " ".join(words[:10])),
        (303, generate_text(3, 40)),
    ]
    duplicate_rows = [
        (301, " ".join(words[:12])),
        (304, f"{generate_text(1, 30_000)} more"),
        (305, "TWO words"),
        (306, generate_text(2, 50)),
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(
            spark, expected_rows + duplicate_rows, "digest", "component_id"
        )
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, "digest", "component_id", "odd.name") for row in expected_rows
    )


def test_texts_are_not_shuffled_when_duplicate_ids_can_be_broadcast(spark, monkeypatch):
    plans = []
    original_candidate_groups = jaccard.candidate_groups
    monkeypatch.setattr(
        jaccard,
        "candidate_groups",
        lambda *args: plans.append(get_physical_plan(args[0]))
        or original_candidate_groups(*args),
    )
    docs_df = create_documents_df(
        spark, ((doc_id, generate_text(doc_id % 500, 20)) for doc_id in range(510))
    )
    with settings(
        spark,
        {BROADCAST_BYTES_CONF: "1000", "spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        components_df = (
            JaccardJoin(docs_df).components().select("doc_id", "component_id")
        )
        assert to_multiset(components_df) == to_multiset(
            (doc_id, doc_id % 500) for doc_id in range(510)
        )
    assert "hashpartitioning" not in plans[0]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []
