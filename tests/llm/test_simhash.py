import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stationlake.llm.components import find_connected_components
from stationlake.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    lower,
    generate_text,
    words,
)

MASK_64 = 2**64 - 1


def fingerprint(text):
    tokens = words(lower(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (n, generate_text(n % 3, 1500) + generate_text(n, n % 7)) for n in range(30)
    ]
    return [
        *near_duplicates,
        (40, "Two Words"),
        (41, "two  words\n"),
        (42, generate_text(5, 30_000)),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, near_pairs(set(fingerprints), 2))
    assert max(map(len, components.values())) > 1
    expected = []
    for (doc_id, _), doc_hash in zip(rows, fingerprints):
        ids = [
            n
            for (n, _), other in zip(rows, fingerprints)
            if other in components[doc_hash] and n is not None
        ]
        expected.append((doc_id, doc_hash, min(ids, default=None)))
    actual = group_near_duplicates(documents(spark, rows, clashing=True)).collect()
    actual = [
        (row.doc_id, row.fingerprint & MASK_64, row.component_id) for row in actual
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(3, "Two Words"), (2, "two  words\n"), *EDGE_CASE_ROWS]
    deduplicated = drop_near_duplicates(documents(spark, rows, clashing=True))
    expected = [(2, "two  words\n"), (900, None), *set(EDGE_CASE_ROWS[3:-1])]
    assert sorted_tuples(deduplicated.collect()) == sorted_tuples(
        documents(spark, expected, True).collect()
    )


@pytest.mark.parametrize("distance, crowded", [(2, 1000), (2, 3), (3, 3)])
def test_hamming_edges_preserve_connectivity_in_oversized_buckets(
    spark, distance, crowded
):
    rng, fingerprints = random.Random(distance), set()
    for base_hash in (0, MASK_64, rng.getrandbits(64)):
        for _ in range(70):
            flipped_bits = rng.sample([*range(0, 64, 5), 31, 32, 63], rng.randint(1, 6))
            fingerprints.add(
                (base_hash ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, crowded).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_connected_components_spanning_multiple_tasks(spark):
    chain = random.Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2060)),
        (-1, -2),
        (-2, -1),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=70
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(roots.collect()) == {
        n: min(members) for n, members in components.items() if n > min(members)
    }


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
