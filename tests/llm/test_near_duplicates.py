"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from airledger.llm import near_duplicates
from airledger.llm.components import find_connected_components
from airledger.llm.darts import Shingles, compute_minhash_signatures
from airledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from airledger.llm.queries import duplicate_classes
from tests.llm.corpus import documents, random_sentence, read_sample_table, random_words


def shingle_weights(text: str) -> dict:
    tokens = text.lower().encode().split()
    counts = Counter(
        hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def brute_force_clusters(rows) -> dict[int, int]:
    weights = {n: shingle_weights(text) for n, text in rows}
    totals, clusters = {
        n: sum(doc_weights.values()) for n, doc_weights in weights.items()
    }, {n: n for n in weights}
    for a, b in combinations(weights, 2):
        if clusters[a] != clusters[b] and 0.79 < totals[a] / totals[b] < 1.26:
            overlap = sum(
                min(weights[a][s], weights[b][s])
                for s in weights[a].keys() & weights[b].keys()
            )
            if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
                min_id, max_id = sorted((clusters[a], clusters[b]))
                clusters = {
                    n: min_id if cluster_id == max_id else cluster_id
                    for n, cluster_id in clusters.items()
                }
    return clusters


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_indices else token
        for i, token in enumerate(tokens)
    ]


@pytest.mark.parametrize("shingles", [3, 60, 20_000])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(shingles):
    rng = np.random.default_rng(shingles)
    ids = np.tile(rng.integers(2**50, size=shingles, dtype=np.uint64), 2)
    weights = rng.uniform(0.1, 9, (2, shingles))
    signature_a, signature_b = compute_minhash_signatures(
        Shingles(ids, weights.ravel(), np.array([shingles] * 2)), 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("tile_bytes", [2 << 20, 9000])
def test_clusters_match_brute_force_for_variants_edit_chains_and_shared_prefixes(
    spark, tile_bytes
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_words(1, 200), rng.randrange(8), rng)
        for _ in range(70)
    ]
    chain = random_words(2, 200)
    texts += [chain := apply_random_edits(chain, 3, rng) for _ in range(25)]
    shared_prefix_texts = [
        random_words(3, 150) + random_words(100 + n, rng.randrange(20, 60))
        for n in range(60)
    ]
    texts += [*shared_prefix_texts, *(text[:-2] for text in shared_prefix_texts[:10])]
    texts += [random_words(n, 50) for n in range(4, 20)]
    texts += [
        random_words(20, 44),
        random_words(20, 54),
        random_words(21, 43),
        random_words(21, 54),
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_bytes=tile_bytes)
    )
    assert dict(
        clusters.select("doc_id", "class_id").collect()
    ) == brute_force_clusters(rows)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        zip(*read_sample_table(sample_dir).select([0, 1]).to_pydict().values())
    )
    rows = sorted(duplicate_classes(spark, sample_dir).collect())
    assert rows == [
        (n, cluster_id, n == cluster_id) for n, cluster_id in sorted(expected.items())
    ]


def test_heavily_duplicated_row_is_bucketed_once_per_lsh_band(spark):
    rows = [(1, random_sentence(1))] * 100 + [
        (2, f"{random_sentence(1)} more"),
        (3, random_sentence(3)),
    ]
    with patch.object(
        near_duplicates, "_pools", wraps=near_duplicates._pools
    ) as pools_spy:
        clusters = cluster_near_duplicates(documents(spark, rows))
    assert pools_spy.call_args.args[0].count() == 3 * SimilarityConfig().bands
    assert Counter(row.class_id for row in clusters.collect()) == {1: 101, 3: 1}


def test_texts_sharing_an_id_are_compared_only_with_their_near_duplicates(spark):
    rows = [(0, random_sentence(n)) for n in range(1, 61)] + [
        (n, f"{random_sentence(n)} more") for n in range(1, 71)
    ]
    compare = near_duplicates._groups_within
    with patch.object(near_duplicates, "_groups_within", wraps=compare) as compare_spy:
        clusters = cluster_near_duplicates(documents(spark, rows))
    assert compare_spy.call_args.args[0].count() == 120
    expected = dict.fromkeys(range(61), 0) | {n: n for n in range(61, 71)}
    assert dict(clusters.select("doc_id", "class_id").collect()) == expected


def test_finds_connected_components_in_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 400)),
        (500, 500),
        (601, 600),
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )
    components = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert sorted(components.collect()) == sorted((expected | {601: 600}).items())


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(spark):
    long_text = random_sentence(1, 150_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A\tB"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + " more"),
        (8, f"{long_text} {random_sentence(2, 50_000)}"),
    ]
    docs = documents(spark, rows, "node", "parent", "place", "class_id")
    clusters = cluster_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.class_id for row in clusters] == [None, 1, 1, 1, 4, 4, 4, 6, 6, 8]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        6,
        8,
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
