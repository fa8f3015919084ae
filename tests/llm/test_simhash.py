"""Tests for SimHash fingerprints, Hamming search and near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ridemeter.llm.components import find_connected_components
from ridemeter.llm.multi_index import (
    choose_optimal_segments,
    split_into_segments,
    find_spanning_edges,
)
from ridemeter.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_records, values


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_bits(rng, fingerprint, count, among=64):
    unsigned = fingerprint % 2**64 ^ sum(
        1 << bit for bit in rng.sample(range(among), count)
    )
    return (unsigned + 2**63) % 2**64 - 2**63


def test_segment_radii_cover_max_hamming_distance():
    for count in range(1, 7):
        for distance in range(9):
            assert (
                sum(
                    segment.radius + 1
                    for segment in split_into_segments(count, distance)
                )
                == distance + 1
            )
    assert [(s.width, s.radius) for s in choose_optimal_segments(10**5, 4)] == [
        (22, 1),
        (21, 1),
        (21, 0),
    ]
    assert [(s.width, s.radius) for s in choose_optimal_segments(10**10, 4)] == [
        (32, 2),
        (32, 1),
    ]


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [(4, 3, 16), (4, 2, 200), (4, 3, 9_999), (1, None, 64)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, segments, block_size
):
    rng = random.Random(block_size)
    chain = [-1]
    for _ in range(400):
        chain.append(
            flip_bits(rng, chain[-1], rng.choice([distance, distance, distance + 1]))
        )
    dense_cluster = [flip_bits(rng, 0, rng.randrange(5), among=18) for _ in range(300)]
    nodes = sorted({*chain, *dense_cluster, -(2**63), 2**63 - 1})

    edges = values(
        find_spanning_edges(
            make_df(spark, "bits long", zip(nodes)), distance, segments, block_size
        )
    )
    pairs = [
        pair
        for pair in combinations(nodes, 2)
        if compute_hamming_distance(*pair) <= distance
    ]
    assert find_reference_components(nodes, edges) == find_reference_components(
        nodes, pairs
    )
    if block_size > len(nodes):
        assert len(edges) < segments * len(nodes) < len(pairs)


def test_connected_components_of_long_shuffled_paths_and_star_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((n, n + 1) for n in range(100, 140)),
    ]
    edges += [(999, leaf) for leaf in range(200, 260)] + [
        (7, 7),
        (500, 500),
        (101, 100),
    ]
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = values(
        find_connected_components(make_df(spark, "node long, target long", edges))
    )
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(7)
    originals = [generate_prose(rng, "north", 400) for _ in range(15)]
    edited = [
        text.replace(rng.choice(text.split()), "changed", 1) for text in originals * 3
    ]
    texts = [
        *edited,
        *EDGE_CASE_TEXTS,
        *originals,
        originals[0].upper(),
        "a b c",
        "a b c d",
        "a b c d e",
        "a b " * 60_000,
    ]
    fingerprints = [compute_reference_simhash(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if compute_hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = find_reference_components(range(len(texts)), pairs)

    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    assert values(find_near_duplicate_groups(make_documents_df(spark, texts))) == [
        (n, f"{fingerprint:016x}", component_ids[n])
        for n, fingerprint in enumerate(fingerprints)
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (3, "A  b"),
        (4, "a b"),
        (None, "a b"),
        (None, "c d"),
        (None, "c d"),
        (3, "e f"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )
    )
    deduplicated = collect_records(drop_near_duplicates(docs_df), "text")
    assert [(row["doc_id"], row["text"][-1]) for row in deduplicated] == [
        (3, "b"),
        (None, "d"),
        (3, "f"),
    ]
    assert all(
        preserves_input_columns(row) and list(row) == docs_df.columns
        for row in deduplicated
    )
    assert (
        values(find_near_duplicate_groups(docs_df), "component_id")
        == [(None,)] * 2 + [(3,)] * 6
    )


def test_texts_are_shuffled_once_after_map_side_deduplication(spark, capsys):
    plan = get_physical_plan(
        drop_near_duplicates(make_documents_df(spark, ["a", "b"])), capsys
    )
    assert plan.count("hashpartitioning(") == 2 and "1, Partial" in plan


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
