"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import get_physical_plan, collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm import hamming
from tiffin.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

BASE_WORDS = generate_text(1, 1500).split()
ROWS = [
    *(document(n, " ".join(BASE_WORDS[: 1500 - 12 * n])) for n in range(30)),
    *(document(100 + n, generate_text(2, 80)) for n in range(40)),
    *(document(200 + n, generate_text(200 + n, n)) for n in range(1, 30)),
    document(300, generate_text(2, 80).replace("k", "K").replace(" ", "\n ")),
    *EDGE_CASE_DOCUMENTS,
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), seed=42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_close_pairs(codes, max_distance):
    return (
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple[int | None, list[tuple]]]:
    """Return each group's minimum document ID and its (doc_id, fingerprint) rows."""
    fingerprint_rows = [(row[0], compute_reference_fingerprint(row[1])) for row in ROWS]
    codes = [code for _, code in fingerprint_rows]
    components = find_reference_components(codes, find_close_pairs(codes, 4))
    groups = [
        [row for row in fingerprint_rows if row[1] in component]
        for component in components
    ]
    return [
        (min((n for n, _ in rows if n is not None), default=None), rows)
        for rows in groups
    ]


def test_groups_match_all_pairs_reference(table, expected):
    actual = find_near_duplicate_groups(table(ROWS)).collect()
    expected_counts = Counter(
        (*row, min_id) for min_id, rows in expected for row in rows
    )
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected_counts
    )
    assert len({code for _, code in dict(expected)[0]}) > 3


def test_deduplication_keeps_one_unchanged_row_per_group(table, expected):
    docs = table(ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert (
        collect_row_counts(deduplicated) <= collect_row_counts(docs)
        and deduplicated.columns == docs.columns
    )
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        min_id for min_id, _ in expected
    )


def test_per_document_tables_are_not_broadcast(table):
    groups = find_near_duplicate_groups(
        table([document(n, generate_text(n, 20)) for n in range(50)])
    )
    actual = sorted((row.doc_id, row.component_id) for row in groups.collect())
    assert actual == [(n, n) for n in range(50)]
    assert (
        "BroadcastHashJoin"
        not in get_physical_plan(groups).partition("== Initial Plan ==")[0]
    )


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table([])).collect() == []


def test_fingerprint_matches_reference_across_shingle_batches():
    text = "a b c d e " * 14_000
    assert fingerprint(text.encode()) == compute_reference_fingerprint(text)


def collect_components(table, codes: list[int], *options) -> set[frozenset]:
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    codes_df = table([(code,) for code in signed_codes], "value long").selectExpr(
        "value AS code"
    )
    groups = defaultdict(set)
    for code, component in hamming.find_hamming_components(
        codes_df, *options
    ).collect():
        groups[component].add(code % 2**64)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    ("distance", "n_partitions", "block"), [(4, 3, 2), (3, 2, 256), (6, 5, 9)]
)
def test_components_match_reference_with_skewed_buckets(
    table, monkeypatch, distance, n_partitions, block
):
    monkeypatch.setattr(hamming, "BLOCK_CODES", block)
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) for _ in range(50)] + [
        rng.getrandbits(11) for _ in range(500)
    ]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(-1, 1))
        )
        codes.append(rng.choice(codes[:50] + codes[550:]) ^ flip_mask)
    codes = sorted(set(codes))
    actual = collect_components(table, codes, distance, n_partitions)
    assert actual == find_reference_components(codes, find_close_pairs(codes, distance))


def test_dense_cluster_avoids_all_pairs_comparison(table, monkeypatch):
    comparison_counts = []
    original_links = hamming._links

    def spy_on_links(probes, entries, distance):
        block_sizes = entries.groupBy("part", "key", "block").count()
        matched_probes = probes.drop("count").join(
            block_sizes, ["part", "key", "block"]
        )
        comparison_counts.append(matched_probes.groupBy().sum("count").first()[0] or 0)
        return original_links(probes, entries, distance)

    monkeypatch.setattr(hamming, "BLOCK_CODES", 4)
    monkeypatch.setattr(hamming, "_links", spy_on_links)
    bit_combinations = (
        bits for size in range(3) for bits in combinations(range(64), size)
    )
    cluster = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    assert collect_components(table, cluster, 4) == {frozenset(cluster)}
    assert (
        sum(comparison_counts) < 0.1 * len(cluster) ** 2 and comparison_counts[1] == 0
    )


def test_threshold_allocation_minimizes_cost():
    costs = [np.random.default_rng(n).random((50, 6)).cumsum(axis=1) for n in range(3)]
    valid_thresholds = [
        t for t in product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1
    ]
    for code, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        optimal = min(
            valid_thresholds,
            key=lambda ts: sum(c[code, t + 1] for c, t in zip(costs, ts)),
        )
        assert tuple(thresholds) == optimal


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = hamming.group_bits(
        np.where(cluster_ids[:, None] == cluster_ids, -0.8, 0.01), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]
