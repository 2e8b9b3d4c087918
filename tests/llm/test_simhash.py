"""Test SimHash against a reference implementation and pigeonhole search against all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from callfirst.llm.components import find_connected_components, to_star_edges
from callfirst.llm.pigeonhole import (
    Search,
    allocate_thresholds,
    to_bit_matrix,
    count_blocks,
    group_correlated_bits,
)
from callfirst.llm.queries import find_near_duplicates
from callfirst.llm.simhash import find_hamming_edges, cluster_near_duplicates
from callfirst.plans.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    make_edge_case_documents,
)
from tests.support import read_rows


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints():
    """Generate scattered chains of similar fingerprints, a dense cluster, and a group sharing the upper 32 bits."""
    rng, values = random.Random(0), set()

    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {
            value := flip_bits(value, rng.sample(range(64), rng.randint(1, 5)))
            for _ in range(6)
        }
    values |= {
        flip_bits(2**64 - 1, rng.sample(range(0, 64, 4), rng.randint(0, 4)))
        for _ in range(400)
    }
    values |= {rng.getrandbits(32) for _ in range(200)}
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(find_near_duplicates(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(3, 3, 20), (3, 2, 4096), (5, 4, 50), (0, 3, 20)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, partitions, tile_rows
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, partitions, tile_rows
    ).collect()
    pairs = find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints, strict=True)), distance
    )
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, pairs
    )
    assert len(edges) <= len(pairs)


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(1)
    feasible = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), query].sum(),
        )


def test_correlated_bits_share_a_partition_that_is_not_probed():
    rng = np.random.default_rng(0)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = (
        rng.integers(-(2**63), 2**63, 50_000) & ~correlated_mask
        | rng.integers(0, 2, 50_000) * correlated_mask
    )
    bits = to_bit_matrix(fingerprints).astype(np.int64)
    partitions = group_correlated_bits(bits.T @ bits, len(fingerprints), 3)
    assert set(range(0, 63, 3)) <= set(partitions[0]) and sorted(
        itertools.chain(*partitions)
    ) == list(range(64))
    thresholds = Search.from_counts(
        partitions, count_blocks(fingerprints, partitions), 3
    ).thresholds(fingerprints[:100])
    assert set(map(tuple, thresholds.T)) == {(-1, 1, 1)}


@pytest.mark.usefixtures("large_data_plans")
def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(path),
        *((5000, n) for n in range(1000, 1300)),
        (7000, 7000),
        (8000, 8001),
    ]
    roots = brute_force_components(set(itertools.chain(*edges)), edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        sorted(
            find_connected_components(
                create_local_dataframe(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )
    assert list(zip(*to_star_edges(*np.array(edges).T), strict=True)) == expected


@pytest.mark.usefixtures("large_data_plans")
def test_edge_cases(spark):
    rows = cluster_near_duplicates(make_edge_case_documents(spark)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], reference_simhash(row[1])) for row in EDGE_CASE_ROWS), key=repr
    )
    dropped = {(row.doc_id, row.component_id) for row in rows if not row.kept}
    assert dropped == {(3, 2), (4, 2), (None, 1), (11, 1), (2**63 - 1, -(2**63))}
    assert all(row.component_id == row.doc_id for row in rows if row.kept)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
