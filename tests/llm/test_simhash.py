import random

import numpy as np
import pytest
import xxhash

from orderloom.llm import queries
from orderloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    stored_rows,
    split_tokens,
    collect_checked_rows,
)

_WORDS = [f"W{number}" for number in range(900)]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "two words"),
    (2, "Two\n\nWORDS"),
    (3, "tied bits are zero"),
    *((100 - i, " ".join(_WORDS[: 900 - 3 * i])) for i in range(25)),
]


def simhash(text, size=3):
    words = split_tokens(text)
    shingles = [
        " ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles if shingle]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]


def expected_groups(rows, size=3):
    fingerprints = [(doc_id, simhash(text, size)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    groups = connected_components(distinct, close_pairs(distinct, 2))
    return [
        (
            doc_id,
            fingerprint,
            min(
                member_id
                for member_id, value in fingerprints
                if value in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_near_duplicate_pairs_match_brute_force_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    bits = [0, 1, 2, 3, 30, 31, 32, 33, 50, 61, 62, 63]
    for _ in range(120):
        flipped_bits = rng.sample(bits, rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.uint64(fingerprints).view(np.int64).tolist()
    df = spark.createDataFrame([[value] for value in fingerprints], "fingerprint long")
    pairs = find_near_duplicate_pairs(df, radius).collect()
    assert len(pairs) == len(set(pairs))
    assert all(0 < hamming_distance(*pair) <= radius for pair in pairs)
    assert connected_components(fingerprints, pairs) == connected_components(
        fingerprints, close_pairs(fingerprints, radius)
    )


def test_near_duplicate_grouping_is_transitive(strained):
    expected = expected_groups(ROWS, size=2)
    actual = group_near_duplicates(documents(strained, ROWS), shingle_words=2).collect()
    assert sort_rows((row[0], row[1] % 2**64, row[2]) for row in actual) == sort_rows(
        expected
    )
    fingerprints = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        hamming_distance(value, fingerprints[group_id]) > 2
        for _, value, group_id in expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    expected = {
        row for row, group in zip(ROWS, expected_groups(ROWS)) if group[0] == group[2]
    }
    assert collect_checked_rows(
        drop_near_duplicates(documents(spark, ROWS))
    ) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    groups = expected_groups(stored_rows(sample_dir))
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert sort_rows(
        queries.near_copy_report(spark, sample_dir).collect()
    ) == sort_rows(expected)
