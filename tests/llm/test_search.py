"""Tests that pivot index search matches brute force exactly and prunes irrelevant candidates."""

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import search
from airledger.llm.queries import nearest_vectors
from airledger.llm.search import build_index, quantize, top_k
from airledger.llm.statements import NEAREST_VECTORS_SQL
from tests.compare import assert_same_table
from tests.llm.corpus import run_sql, read_sample_table


def make_df(spark, rows, id_col="vec_id"):
    schema = pa.schema(
        {id_col: pa.int64(), "vector": pa.list_(pa.int64()), "pivot": pa.string()}
    )
    records = [dict(zip(schema.names, (*row, "mine"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def run_top_k(spark, rows, queries, k, **block_sizes) -> list[tuple]:
    index = build_index(make_df(spark, rows), sample_rows=500)
    return sorted(
        top_k(index, make_df(spark, queries, "query_id"), k, **block_sizes).collect()
    )


def brute_force_top_k(rows, queries, k) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        result += [
            (query_id, r, n, -score)
            for r, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(result)


def test_nearest_vectors_matches_sql(spark, sample_dir):
    expected = run_sql(
        NEAREST_VECTORS_SQL, embeddings=read_sample_table(sample_dir, "embeddings")
    )
    assert_same_table(nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("scale", [3, 1000, 10**8])
def test_small_blocks_match_brute_force_with_clusters_ties_and_skew(spark, scale):
    rng = np.random.default_rng(scale)
    centroids = rng.normal(size=(6, 5)) * rng.uniform(0.2, 3, size=(6, 1))
    points = (
        centroids[rng.integers(6, size=3000)] + rng.normal(0, 0.3, (3000, 5))
    ) * scale
    points[::3] = points[0]
    rows = list(enumerate(points.astype(np.int64).tolist()))
    block_sizes = {"block_vectors": 600, "block_queries": 25}
    assert run_top_k(spark, rows, rows[::50], 10, **block_sizes) == brute_force_top_k(
        rows, rows[::50], 10
    )


@pytest.mark.parametrize("k", [1, 7, 300, 2000])
@pytest.mark.parametrize("shift", [0, 10**9])
def test_ties_break_by_id_across_rings_even_beyond_float_precision(k, shift):
    rng = np.random.default_rng(k)
    points = rng.integers(-1, 2, (1500, 3)) + [shift, 0, 0]
    ids = rng.integers(400, size=1500)
    rows = list(zip(ids.tolist(), points.tolist()))
    pivot = points.mean(axis=0)
    radius = np.linalg.norm(points - pivot, axis=1)
    members = pa.table({"vec_id": ids, "vector": points.tolist(), "radius": radius})
    queries = list(dict(rows[:20]).items())
    probes = [
        {"query_id": n, "query_hash": n, "vector": v, "floor": -np.inf}
        for n, v in queries
    ]
    actual = search._search_rings(pivot, pa.Table.from_pylist(probes), members, k)
    expected = sorted(
        (n, *neighbor) for n, _, *neighbor in brute_force_top_k(rows, queries, k)
    )
    assert (
        sorted(zip(*actual.drop_columns("query_hash").to_pydict().values())) == expected
    )


def test_irrelevant_rings_are_pruned(monkeypatch):
    angles = np.linspace(0, np.pi, 40 * 256)
    points = (10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    radius = np.linalg.norm(points - points[0], axis=1)
    members = pa.table(
        {"vec_id": range(len(points)), "vector": points.tolist(), "radius": radius}
    )
    query = {
        "query_id": -1,
        "query_hash": 0,
        "vector": points[5000].tolist(),
        "floor": -np.inf,
    }
    calls, original_scores = [], search._scores
    monkeypatch.setattr(
        search, "_scores", lambda *args: calls.append(1) or original_scores(*args)
    )
    actual = search._search_rings(
        points[0] * 1.0, pa.Table.from_pylist([query]), members, 5
    )
    assert (
        actual["score"].to_pylist() == sorted(points @ points[5000], reverse=True)[:5]
    )
    assert len(calls) <= 3


def test_handles_nulls_mismatched_dimensions_duplicates_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 0, 5])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**40])]
    queries = [*valid_rows, (8, [1, 1, 1, 7])]
    expected = brute_force_top_k(
        valid_rows, [row for n, row in enumerate(queries) if n != 2], 10
    )
    assert (
        run_top_k(spark, valid_rows + invalid_rows, queries + invalid_rows, 10)
        == expected
    )
    assert (
        run_top_k(spark, [], queries, 10) == run_top_k(spark, valid_rows, [], 10) == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [[0.5, -0.0001, float("nan"), float("-inf"), None]]
    df = spark.createDataFrame(
        pa.table({"v": pa.array(values, pa.list_(pa.float32()))})
    )
    assert df.select(quantize("v", 1024)).first()[0] == [512, -1, None, None, None]
