"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from giftpanel.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_groups,
)
from giftpanel.schemas import LONG, build_schema
from tests.brute_force import find_components
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: set[int]) -> set[frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    return find_components(fingerprints, edges)


@pytest.mark.parametrize(
    "agreed", [0, build_covering_masks(3)[0]], ids=["all bits", "bits left free"]
)
def test_any_three_bits_are_excluded_by_some_mask(agreed):
    masks = build_covering_masks(3, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )
    assert all(
        sum(not mask & bit for bit in free_bits) <= len(free_bits) // 2
        for mask in masks
    )


def test_groups_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(200, n % 12)} {generate_text(n // 12, n).upper()}")
        for n in range(96)
    ] + make_edge_case_texts()
    fingerprints = [simhash(text) for _, text in rows]
    expected = []
    for group in cluster_fingerprints(set(fingerprints)):
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert len({row[2] for row in expected}) < len(set(fingerprints)) - 10
    actual = collect_rows(find_simhash_groups(create_texts_df(spark, rows)))
    assert_same_rows(
        [(doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in actual],
        expected,
    )


def test_oversized_bucket_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    free_bits = [
        1 << bit for bit in range(63) if not build_covering_masks(3)[0] >> bit & 1
    ]
    fingerprints = {
        -12345 ^ sum(rng.sample(free_bits, rng.choice([1, 2, 2, 5, 6])))
        for _ in range(1500)
    }
    edges = collect_rows(
        find_hamming_edges(
            create_df(
                spark, build_schema(fingerprint=LONG), [(n,) for n in fingerprints]
            ),
            bucket_size=256,
        )
    )
    assert find_components(fingerprints, edges) == cluster_fingerprints(fingerprints)
    assert len(edges) < 15 * len(fingerprints)


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    docs = create_texts_df(
        spark,
        [
            (None, a),
            (7, a),
            (5, a),
            (5, a),
            (5, b),
            (None, c),
            (None, c),
            (9, None),
            (8, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(5, a), (5, b), (None, c), (8, "")]
    )


def test_keeps_first_row_per_group_on_skewed_input(spark, no_broadcasts, uneven_slices):
    shared_text = generate_text(1000, 0)
    rows = [
        (n, f"{shared_text} {n % 40}" if n % 3 == 1 else generate_text(30, n))
        for n in range(1, 600)
    ] + [(None, generate_text(30, 0))]
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = cluster_fingerprints({value for _, value in doc_fingerprints})
    expected = [
        (next(doc_id for doc_id, value in doc_fingerprints if value in group),)
        for group in groups
    ]
    assert len(expected) < 410 and max(map(len, groups)) > 1
    assert_same_rows(
        drop_near_duplicates(create_texts_df(spark, rows)).select("doc_id"), expected
    )
