"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from rowfold.llm import queries
from rowfold.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from rowfold.llm.vantage import ShardTree, find_close_pairs, find_spanning_edges
from tests.llm.texts import (
    documents,
    make_df,
    generate_words,
    replaced,
    text_of,
    with_conflicting_columns,
    split_words,
)
from tests.results import assert_same_rows, collect_rows, table


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_within_distance(points, max_distance):
    array = np.array(points, np.uint64)
    return np.argwhere(
        np.bitwise_count(array[:, None] ^ array) <= max_distance
    ).tolist()


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [None, "", " \t\v\n", "One", "one TWO", "a b c d", "É é\u00a0x\x1cy z"]
    texts += ["x y z " * 70_000, text_of(generate_words(1, 70_000))]
    results = collect_rows(
        fingerprints(with_conflicting_columns(documents(spark, texts), "fingerprint"))
    )
    assert [row["fingerprint"] % 2**64 for row in results] == list(map(simhash, texts))


@pytest.mark.parametrize("distance", [3, 6])
def test_overlapping_shards_yield_same_components_as_all_pairs(spark, distance):
    rng, points = random.Random(distance), set()
    for _ in range(500):
        point = rng.getrandbits(64)
        for _ in range(5):
            point ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            points.add(point)
    # Add a dense cluster, and points whose upper 32 bits are identical.
    points |= {
        point ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 3)) for _ in range(900)
    }
    points |= {rng.getrandbits(22) for _ in range(900)}
    points = sorted(points)
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()

    fingerprints_df = make_df(spark, zip(signed_points), "fingerprint bigint")
    edges = (
        find_spanning_edges(fingerprints_df, distance, shard_size=600, sample_size=1000)
        .distinct()
        .collect()
    )
    pairs = [
        (signed_points[a], signed_points[b])
        for a, b in find_pairs_within_distance(points, distance)
    ]
    assert find_connected_components(signed_points, edges) == find_connected_components(
        signed_points, pairs
    )
    assert len(edges) < len(pairs) / 4


def make_cluster_with_neighbours(mask, size):
    """Return points that vary only in the `mask` bits, and a neighbour within 3 bits of each."""
    rng = np.random.default_rng(size)
    points = rng.integers(0, 2**64, size // 2, np.uint64)
    bit_flips = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, size // 2), np.uint64)
    )
    return points & np.uint64(mask), (points ^ bit_flips) & np.uint64(mask)


@pytest.mark.parametrize("varying", [2**32 - 1, 0x5555555555555555])
def test_sharding_splits_skewed_clusters_and_colocates_close_pairs(varying):
    cluster, neighbours = make_cluster_with_neighbours(varying, 20_000)
    points = np.concatenate(
        [cluster, neighbours, *make_cluster_with_neighbours(2**64 - 1, 10_000)]
    )
    # Adding complements gives every bit the same variance, hiding the skew from the root node.
    sample, points = (np.concatenate([part, ~part]) for part in (points[::60], points))
    assignments = ShardTree.fit(sample, 3).route(np.unique(points))
    routed_points, shards = map(np.concatenate, zip(*assignments))
    assert np.bincount(shards).max() < 5000
    shards_by_point = defaultdict(set)
    for point, shard in zip(routed_points.tolist(), shards.tolist()):
        shards_by_point[point].add(shard)
    assert all(
        shards_by_point[a] & shards_by_point[b]
        for a, b in zip(cluster.tolist(), neighbours.tolist())
    )


def test_finds_all_close_pairs_in_skewed_shard():
    points = np.unique(np.concatenate(make_cluster_with_neighbours(2**32 - 1, 5200)))
    blocks = find_close_pairs(points, np.uint64(2**64 - 2**32), 3)
    actual = {
        pair for left, right in blocks for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == {(a, b) for a, b in find_pairs_within_distance(points, 3) if a < b}


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a = text_of(generate_words(1, 900))
    text_b = text_of(generate_words(2, 900))
    rows = [
        (None, text_a),
        (7, text_a.upper().replace("É", "é").replace("Ñ", "ñ")),
        (3, text_a),
        (3, text_a),
    ]
    rows += [(3, text_b), (4, None), (5, ""), (None, "on its own")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "component_id doc stays _key_hash"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, text_a), (3, text_b), (4, None), (None, "on its own")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_all_pairs_reference(spark, generated, tmp_path):
    edit_chain = [
        text_of(replaced(generate_words(1, 900), *range(0, 9 * edits, 9)))
        for edits in range(60)
    ]
    texts = (
        [doc["text"] for doc in table(generated, "documents")]
        + edit_chain[::-1]
        + [None, ""]
    )
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    simhashes = dict(enumerate(map(simhash, texts)))
    ids = list(simhashes)
    edges = [
        (ids[a], ids[b])
        for a, b in find_pairs_within_distance(list(simhashes.values()), 3)
    ]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{simhashes[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in find_connected_components(ids, edges).items()
    ]
    assert any(simhashes[a] != simhashes[b] for a, b in edges)
    assert_same_rows(
        collect_rows(queries.simhash_dedup(spark, str(tmp_path))), expected
    )
