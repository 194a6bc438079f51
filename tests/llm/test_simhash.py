import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfline.llm import queries, simhash
from shelfline.llm.components import find_component_roots
from shelfline.llm.trie_join import find_hamming_edges, walk_node_pair
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

LONG_TEXT = prose("long", 50_000)
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n"),
    (1004, "ONE Ärger"),
    (1005, "one\x0bÄrger"),
    (1006, "one ärger"),
    (1007, LONG_TEXT),
    (1008, LONG_TEXT + " and more"),
    (1009, prose("twice")),
    (1009, prose("twice")),
    (1009, prose("other")),
    (None, prose("twice")),
    (None, prose("nameless")),
]


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(values, distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= distance
    ]


def find_connected_components(edges) -> dict[int, frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset(
                {a, b}.union(components.get(a, ()), components.get(b, ()))
            )
            components |= dict.fromkeys(merged, merged)
    return components


def make_clustered_fingerprints(seed: int) -> set[int]:
    rng, values = random.Random(seed), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(12)
        }
    return values


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_trie_walk_finds_pairs_within_prefix_and_total_distance_limits(distance):
    keys = sorted({value >> 3 for value in make_clustered_fingerprints(distance)})
    batches = walk_node_pair(np.array(keys, np.uint64), 4, distance)
    actual = [
        (keys[left], keys[right]) for batch in batches for left, right in zip(*batch)
    ]
    cross_node_pairs = [
        (a, b)
        for a, b in find_pairs_within_distance(keys, distance)
        if a >> 60 != b >> 60
    ]
    required_pairs = {
        (a, b)
        for a, b in cross_node_pairs
        if ((a ^ b) >> 32).bit_count() <= distance // 2
    }
    assert required_pairs <= set(actual) <= set(cross_node_pairs) and len(
        actual
    ) == len(set(actual))


@pytest.mark.parametrize(
    ("distance", "task_size"), [(3, 100_000), (4, 100_000), (3, 60)]
)
def test_edges_match_brute_force_connectivity_even_when_oversized_nodes_are_split(
    spark, distance, task_size
):
    values = make_clustered_fingerprints(7) | {
        (0xAB << 56) + (i * 37 % 4096 << 44) for i in range(300)
    }
    signed_rows = [
        (value,) for value in np.array(list(values), np.uint64).view(np.int64).tolist()
    ]
    edges = find_hamming_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), distance, task_size
    ).collect()
    assert find_connected_components(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == find_connected_components(find_pairs_within_distance(values, distance))


def test_component_root_is_smallest_node_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (7, 7),
        (1000, 1000),
    ]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 500), 900], 200
    )


def test_fingerprints_and_components_match_brute_force(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir) + EDGE_CASE_ROWS
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    components = find_connected_components(
        find_pairs_within_distance({value for _, value in fingerprints}, 3)
    )

    def get_component_id(value: int) -> int | None:
        members = components.get(value, {value})
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in members and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]
    assert to_multiset(
        queries.simhash_groups(spark, make_data_dir(tmp_path, rows)).collect()
    ) == to_multiset(expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, as_on_a_cluster):
    documents = with_extra_columns(
        make_corpus_df(spark, EDGE_CASE_ROWS), "fingerprint", "name", "_digest"
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "_digest").collect()
    ) == to_multiset((*EDGE_CASE_ROWS[i], "_digest") for i in (0, 3, 5, 6, 8, 10, 12))
