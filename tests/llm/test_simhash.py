"""Check SimHash groups and connected components against all-pairs comparisons."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.simhash import (
    candidate_tiles,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus, generate_text
from tests.usage import usage_of


def make_nodes_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return make_df(spark, "node long, fingerprint long", enumerate(signed))


def collect_hamming_links(spark, fingerprints, *settings):
    return collect_sorted(
        find_hamming_edges(make_nodes_df(spark, fingerprints), *settings)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_edges_match_brute_force_components(spark, distance):
    rng = random.Random(distance)
    unique_fingerprints = set()
    for i in range(1500):
        base, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), i % (distance + 2)
        )
        unique_fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = sorted(unique_fingerprints)
    edges = collect_hamming_links(spark, fingerprints, distance)
    expected = brute_force.hamming_components(dict(enumerate(fingerprints)), distance)
    assert brute_force.smallest_reachable(expected, edges) == expected


@pytest.mark.usefixtures("beyond_broadcast")
def test_skewed_bucket_is_tiled_and_yields_far_fewer_edges_than_pairs(spark):
    rng = random.Random(1)
    sparse_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(9, 34), 6)) for _ in range(300)
    }
    fingerprints = sorted({*range(512), *sparse_fingerprints})
    edges = collect_hamming_links(spark, fingerprints, 3, 32)
    expected = brute_force.hamming_components(dict(enumerate(fingerprints)), 3)
    assert brute_force.smallest_reachable(expected, edges) == expected
    assert len(edges) < 512 * 129 / 2 / 5


@pytest.mark.parametrize("distance", [3, 4])
def test_splitting_skewed_buckets_preserves_all_close_pairs(spark, distance):
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    variable_bits = [0, 1, 2, 3, 7, 15, 16, 21, 31, 32, 42, 47, 48, 63]
    bit_flips = [rng.sample(variable_bits, rng.randint(0, 6)) for _ in range(500)]
    fingerprints = sorted({base ^ sum(1 << bit for bit in bits) for bits in bit_flips})
    candidate_pairs_df = (
        candidate_tiles(make_nodes_df(spark, fingerprints), distance, tile_size=3)
        .select(F.explode("left.node").alias("a"), "right")
        .select("a", F.explode("right.node").alias("b"))
        .select(F.least("a", "b"), F.greatest("a", "b"))
    )
    close_pairs = {
        (a, b)
        for b, fingerprint_b in enumerate(fingerprints)
        for a, fingerprint_a in enumerate(fingerprints[:b])
        if (fingerprint_a ^ fingerprint_b).bit_count() <= distance
    }
    assert close_pairs and close_pairs <= set(
        map(tuple, candidate_pairs_df.distinct().collect())
    )


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    rng = random.Random(5)
    fingerprints = sorted({rng.getrandbits(32) for _ in range(4000)})
    tiles_df = candidate_tiles(make_nodes_df(spark, fingerprints))
    (n_comparisons,) = tiles_df.agg(F.sum(F.size("left") * F.size("right"))).first()
    assert n_comparisons < 5 * len(fingerprints)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(100, 160)],
        (7, 7),
        (-1, 60),
        (60, -1),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 5)])
    )
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_fingerprints_and_groups_match_brute_force_on_edge_cases(spark):
    long_text = generate_text(1, 3000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "a\x0bb ",
        "a b",
        "a b c d",
        long_text,
    ]
    texts += [long_text + " more", "x " * 500]
    expected = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.hamming_components(expected, 3)
    actual = collect_sorted(near_duplicate_groups(make_corpus(spark, texts)))
    assert [
        (fingerprint % 2**64, component_id) for _, fingerprint, component_id in actual
    ] == [(expected[doc_id], components[doc_id]) for doc_id in expected]
    assert (components[2], components[4], components[6], components[12]) == (
        0,
        3,
        6,
        11,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, a, "y"),
        (5, a, "x"),
        (5, a.upper(), "x"),
        (6, a),
        (None, a),
        (7, b, "x"),
    ]
    rows += [(None, c, "x"), (None, c, "x")]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, rows))
    assert collect_sorted(deduplicated_df, "doc_id", "lang") == [
        (None, "x"),
        (5, "x"),
        (7, "x"),
    ]


def test_deduplication_does_not_broadcast_variants_tiles_or_documents(spark):
    docs = make_corpus(spark, [generate_text(seed % 5, 50) for seed in range(8)])
    with usage_of(spark) as usage:
        deduplicated_df = drop_near_duplicates(docs)
    broadcast_inputs = " ".join(
        re.findall(r"BroadcastExchange\nInput.*", "".join(usage.plans()))
    )
    assert usage.plans() and not re.search("variant|_tile|document", broadcast_inputs)
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]


def test_grouping_does_not_broadcast_corpus_sized_tables(spark):
    docs = make_corpus(spark, [generate_text(seed % 2, 50) for seed in range(3)])
    with usage_of(spark) as usage:
        groups = collect_sorted(near_duplicate_groups(docs), "doc_id", "component_id")
    assert usage.plans() and "BroadcastExchange" not in "".join(usage.plans())
    assert groups == [(0, 0), (1, 1), (2, 0)]
