import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import minhash, simhash
from shelfwise.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, configured, force_multi_partition_shuffles


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def shingles(text, size):
    words = split_lowercase_words(text)
    return [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]


def reference_simhash(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in shingles(text, 3)
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = [
        *zip(nodes[:400], nodes[1:401]),
        *((nodes[500], node) for node in nodes[501:800]),
    ]
    edges += [*zip(nodes[800::2], nodes[801::2]), (nodes[450], nodes[450])]
    rng.shuffle(edges)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = dict(
            connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
        )

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 53
    )


def test_simhash_groups_match_brute_force(spark):
    originals = [generate_text(seed, 400) for seed in range(5)]
    edited = [replace_random_words(originals[n % 5], n, n % 4) for n in range(150)]
    texts = [*EDGE_CASE_TEXTS, *edited, originals[0].upper(), generate_text(9, 20_000)]

    rows = (
        simhash.find_near_duplicate_groups(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(ids, edges)


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(3, 1_024), (3, 40), (5, 200), (1, 100)]
)
def test_simhash_bucketing_and_splitting_preserve_connectivity(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_bucket)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(3, 7)) for _ in range(700))
    originals = [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    originals += [rng.getrandbits(64) for _ in range(300)]
    near_duplicates = [
        x ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        for x in originals
    ]
    unsigned = np.unique(np.array(originals + near_duplicates, np.uint64))
    fingerprints = unsigned.view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(x,) for x in fingerprints.tolist()], "fingerprint long"
    )

    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, max_bucket
    ).collect()

    all_edges = fingerprints[
        np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
    ]
    nodes = fingerprints.tolist()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, all_edges.tolist())


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (7, None),
        (6, " "),
    ]

    deduplicated = simhash.drop_near_duplicates(
        spark.createDataFrame([*rows, (9, d)], DOCUMENTS_SCHEMA)
    )

    assert_rows_equal(deduplicated, [(3, a), (3, b), (None, c), (6, " "), (9, d)])


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    text = generate_text(1, 500)
    others = [text.upper().replace("É", "é"), generate_text(2, 500)]
    others += [replace_random_words(text, n, 3 * n) for n in range(1, 40)]
    hasher = minhash.MinHash()
    similarity = minhash.estimate_jaccard(
        hasher.signature(F.lit(text)), hasher.signature(F.col("text"))
    )

    estimates = dict(documents(spark, others).select("doc_id", similarity).collect())

    exact = [
        jaccard(set(shingles(text, 5)), set(shingles(other, 5))) for other in others
    ]
    errors = np.array([estimates[i] for i in range(len(others))]) - exact
    assert (estimates[0], estimates[1]) == (1.0, 0.0)
    assert abs(errors).max() < 0.15 and abs(errors.mean()) < 0.03


def test_signature_does_not_depend_on_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 150_000)]
    hex_signature = minhash.signature_to_hex(minhash.MinHash().signature(F.col("text")))

    single_partition, multi_partition = (
        dict(documents(spark, texts, n).select("doc_id", hex_signature).collect())
        for n in (1, 7)
    )

    assert single_partition == multi_partition
    assert len({single_partition[i] for i in range(4)}) == 1
    assert len(set(single_partition.values())) == len(texts) - 3
    assert {len(value) for value in single_partition.values()} == {8 * 126}


def test_minhash_clusters_match_brute_force(spark):
    originals = [generate_text(seed, 120) for seed in range(3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(originals[n % 3], n, 1 + n % 4) for n in range(150)),
    ]
    hasher = minhash.MinHash(bands=30, band_rows=4)

    with force_multi_partition_shuffles(spark):
        clusters = minhash.find_near_duplicate_clusters(
            documents(spark, texts), hasher, block_size=8
        )
        actual = {row.doc_id: row.class_id for row in clusters.collect()}

    shingle_sets = [set(shingles(text, 5)) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert actual == reference_connected_components(ids, edges)
    assert 20 < len(set(actual.values())) < 140


def test_pivot_is_compared_with_entire_bucket_across_batches(spark):
    originals = [generate_text(seed, 600) for seed in range(3)]
    texts = [replace_random_words(originals[n % 3], n + 10, 1) for n in range(90)]
    texts += [
        replace_random_words(generate_text(100 + n // 2, 600), n, 1) for n in range(20)
    ]

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        clusters = minhash.find_near_duplicate_clusters(documents(spark, texts))

    expected = [(n, n % 3 if n < 90 else n - n % 2) for n in range(110)]
    assert_rows_equal(clusters.select("doc_id", "class_id"), expected)


def test_skewed_bucket_is_tiled_with_limited_pivot_replication(spark):
    members = spark.range(250_000).selectExpr(
        "id AS text_key", "0L AS pivot", "250000L AS size"
    )

    tiles = minhash._build_pivot_tiles(members, block_size=128)

    sizes = (
        tiles.groupBy("tile")
        .agg(F.count_if("probes"), F.count_if(~tiles.probes))
        .collect()
    )
    _, pivot_counts, non_pivot_counts = zip(*sizes)
    assert pivot_counts == (1,) * 500
    assert (sum(non_pivot_counts), max(non_pivot_counts)) == (249_999, 500)
