"""Test generic operators against brute-force results, with and without slicing large groups."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from airledger.operators import quantiles
from airledger.operators.graphs import (
    find_min_temporal_hops,
    find_terminal_nodes,
    page_rank,
)
from airledger.operators.ranking import with_ranks, with_running_totals
from airledger.operators.regression import fit_controlled_slope, fit_two_predictor_ols
from airledger.operators.sequences import find_runs, with_following, with_previous
from airledger.operators.skew import SLICE, split_large_groups
from airledger.schemas import BIGINT, DOUBLE, columns
from airledger.session import create_local_df


def make_numeric_df(spark, column_names: str, rows, data_type=BIGINT):
    return create_local_df(
        spark, rows, columns(**dict.fromkeys(column_names.split(), data_type))
    )


@pytest.fixture(params=["whole", "large_sliced", "all_sliced"])
def any_group_size(request, monkeypatch):
    if request.param != "whole":
        request.getfixturevalue("small_tasks")
    if request.param == "all_sliced":
        monkeypatch.setattr("airledger.operators.skew.MAX_LISTED_GROUPS", 1)


@pytest.fixture(scope="module")
def events():
    """Return sorted (group, segment, position, value) tuples.

    Group 0 is a hot key, group 3 is one long run within one segment, and group 9 has one row.
    """
    rng = random.Random(3)
    values = (1, 1, 1, 1, 2, None)
    rows = [
        (rng.choice((0, 0, 0, 1, 2)), rng.randrange(60), position, rng.choice(values))
        for position in range(500)
    ]
    rows += [(9, 0, 500, 1), *((3, 7, position, 2) for position in range(501, 651))]
    return sorted(rows, key=lambda row: row[:3])


def test_only_large_groups_are_split_into_balanced_slices(spark, small_tasks, events):
    df = make_numeric_df(spark, "g segment position value", events)
    unsliced_df, sliced_df = split_large_groups(df, "g", ["segment", "position"])
    assert {row.g for row in unsliced_df.collect()} == {1, 2, 9}
    slice_ids = [
        row[SLICE] for row in sorted(sliced_df.collect(), key=lambda row: row[:3])
    ]
    assert slice_ids == sorted(slice_ids) and len(
        slice_ids
    ) + unsliced_df.count() == len(events)
    assert max(map(slice_ids.count, slice_ids)) < len(slice_ids) / 3


@pytest.mark.parametrize(("group_rows", "task_rows"), [(5, 50), (200, 100)])
def test_sort_parallelism_scales_with_row_count(
    spark, small_tasks, monkeypatch, group_rows, task_rows
):
    monkeypatch.setattr("airledger.operators.skew.ROWS_PER_TASK", task_rows)
    num_tasks = 4 * max(8, spark.sparkContext.defaultParallelism)
    num_rows = num_tasks * task_rows
    df = spark.range(num_rows).selectExpr(f"id DIV {group_rows} AS g", "id")
    lagged_df = with_previous(df, "g", ["id"], ["id"])
    runs_df = find_runs(
        df, "g", ["id"], lambda prev, row: prev.id < row.id, ["id"], ["id"]
    )
    assert sorted(lagged_df.select("id", "previous.id").collect()) == [
        (i, i - 1 if i % group_rows else None) for i in range(num_rows)
    ]
    assert sorted(runs_df.select("first_id", "length").collect()) == [
        (i, group_rows) for i in range(0, num_rows, group_rows)
    ]
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in lagged_df.select(
            spark_partition_id(), "previous"
        ).collect()
    )
    assert (
        len(partition_sizes) > num_tasks / 2
        and max(partition_sizes.values()) < 6 * task_rows
    )


@pytest.mark.parametrize(
    ("operator", "step"), [(with_following, 1), (with_previous, -1)]
)
def test_lead_and_lag_span_slice_boundaries(
    spark, any_group_size, events, operator, step
):
    df = make_numeric_df(spark, "g segment position value", events)
    paired_rows = operator(
        df, "g", ["segment", "position"], ["position", "value"]
    ).collect()
    ordered_events = events[::step]
    expected = {
        row[2]: neighbour[2:] if neighbour and neighbour[0] == row[0] else None
        for row, neighbour in zip(ordered_events, [*ordered_events[1:], None])
    }
    assert len(paired_rows) == len(events)
    assert {row.position: row[-1] and tuple(row[-1]) for row in paired_rows} == expected


@pytest.mark.parametrize("keep_singles", [True, False])
def test_runs_span_slice_boundaries(spark, any_group_size, events, keep_singles):
    runs_df = find_runs(
        make_numeric_df(spark, "g segment position value", events),
        "g",
        ["segment", "position"],
        continues=lambda prev, row: prev.value == row.value,
        first=["position", "value"],
        last=["position", "value"],
        totals=["value"],
        keep_singles=keep_singles,
    )
    expected = []
    for _, members in groupby(events, key=lambda row: (row[0], row[3] or -row[2] - 1)):
        run = list(members)
        value = run[0][3]
        expected.append(
            (run[0][0], run[0][2], run[-1][2], len(run), value and value * len(run))
        )
    actual = runs_df.select(
        "g", "first_position", "last_position", "length", "value"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        r for r in expected if keep_singles or r[3] > 1
    )


def test_running_totals_span_slice_boundaries(spark, any_group_size, events):
    df = make_numeric_df(spark, "g segment position value", events)
    actual = with_running_totals(df, ["g"], [desc("position")], ["segment"]).collect()
    assert len(actual) == len(events)
    for row in actual:
        group_events = [event for event in events if event[0] == row.g]
        assert row.total_segment == sum(event[1] for event in group_events)
        assert row.running_segment == sum(
            event[1] for event in group_events if event[2] >= row.position
        )


def test_ranks_are_equal_for_ties_and_skip_nulls(spark, any_group_size, events):
    df = make_numeric_df(spark, "g segment position value", events)
    ranked_rows = with_ranks(
        df, ["g"], {"low": col("value"), "high": -col("segment")}
    ).collect()
    assert len(ranked_rows) == len(events)
    for row in ranked_rows:
        group_events = [event for event in events if event[0] == row.g]
        assert row.high == 1 + sum(event[1] > row.segment for event in group_events)
        assert row.low == (
            row.value and 1 + sum((event[3] or 9) < row.value for event in group_events)
        )


def test_quantiles_are_exact(spark, events):
    df = make_numeric_df(spark, "g segment position value", events)
    agg_exprs = (
        quantiles.interpolated_quantile(0.3),
        quantiles.nearest_rank_quantile(0.9),
        quantiles.mean(),
    )
    for group, *actual in (
        quantiles.group_as_histogram(df, ["g"], "segment").agg(*agg_exprs).collect()
    ):
        values = [event[1] for event in events if event[0] == group]
        nearest_rank_p90 = np.quantile(values, 0.9, method="inverted_cdf")
        assert actual == pytest.approx(
            [np.quantile(values, 0.3), nearest_rank_p90, np.mean(values)]
        )


def test_find_terminal_nodes_resolves_long_chains(spark):
    edges = [*((node, node + 1) for node in range(150)), (1000, 75), (2000, 2001)]
    terminals_df = find_terminal_nodes(
        make_numeric_df(spark, "node successor", edges)
    ).select("node", "end")
    assert dict(terminals_df.collect()) == {node: 150 for node, _ in edges} | {
        2000: 2001
    }


def test_min_temporal_hops_extends_longer_paths_that_arrive_earlier(spark):
    detour_edges = [
        (1, 0, 1, 50),
        (1, 0, 2, 10),
        (1, 2, 1, 20),
        (1, 1, 3, 30),
        (1, 3, 4, 30),
    ]
    chain_edges = [(2, node, node + 1, node) for node in range(11)]
    edges_df = make_numeric_df(
        spark, "graph node target time", [*detour_edges, *chain_edges]
    )
    hops_df = find_min_temporal_hops(
        edges_df, make_numeric_df(spark, "graph node", [(1, 0), (2, 0), (3, 0)])
    )
    assert {(row.graph, row.node): row.hops for row in hops_df.collect()} == {
        **{(1, 0): 0, (1, 1): 1, (1, 2): 1, (1, 3): 3, (3, 0): 0},
        **{(2, node): node for node in range(12)},
    }


@pytest.mark.parametrize("links", [30, 1, 0])
def test_page_rank_matches_closed_form_solution(spark, links):
    rng = random.Random(4)
    weights = np.zeros((12, 12), dtype=int)
    for _ in range(links):
        weights[rng.randrange(8), rng.randrange(11)] = rng.randint(1, 9)
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    scores_df = page_rank(
        make_numeric_df(spark, "node", [[node] for node in range(12)]),
        make_numeric_df(spark, "node target weight", edges),
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), abs=1e-10
    )


def test_two_predictor_ols_coefficients_are_null_only_when_rank_deficient(spark):
    rng = random.Random(5)
    noisy = [
        (1, n % 7, rng.randint(-99, 99), rng.randrange(50), rng.randrange(50))
        for n in range(99)
    ]
    collinear = [(2, 0, n * n, 30000 + n, 3 * n) for n in range(9)]
    constant = [(3, 0, 4, n, n * n) for n in range(9)]
    df = make_numeric_df(spark, "g chunk y u v", [*noisy, *collinear, *constant])
    fits = {
        row.g: tuple(row[1:])
        for row in fit_two_predictor_ols(df, "g", "chunk", "y", "u", "v").collect()
    }

    y = np.array(noisy)[:, 2]
    design = np.column_stack([np.ones(99), np.array(noisy)[:, 3:]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    assert fits[1] == pytest.approx((99, *coefficients, 1 - rss / (99 * y.var())))
    assert fits[2] == (9, None, None, None, None)
    assert fits[3] == (9, 4, 0, 0, None)


def test_controlled_slope_matches_sandwich_estimator(spark):
    rng = np.random.default_rng(6)
    cluster = rng.integers(20, size=200)
    weight = rng.uniform(0.5, 2, 200)
    z = rng.normal(size=200)
    x = z + rng.normal(size=200)
    y = 3 + 2 * x - z + rng.normal(size=20)[cluster]
    rows = np.column_stack([np.ones(200), cluster, weight, y, x, z]).tolist()
    df = make_numeric_df(spark, "g cluster weight y x z", rows, DOUBLE)
    (fit,) = fit_controlled_slope(df, "g", "cluster", "weight", "y", "x", "z").collect()

    design = np.column_stack([np.ones(200), x, z])
    bread = np.linalg.inv(design.T * weight @ design)
    coefficients = bread @ design.T @ (weight * y)
    scores = design * (weight * (y - design @ coefficients))[:, None]
    cluster_scores = np.array(
        [scores[cluster == cluster_id].sum(axis=0) for cluster_id in range(20)]
    )
    small_sample_factor = 20 / (20 - 1) * (200 - 1) / (200 - 3)
    covariance = small_sample_factor * bread @ cluster_scores.T @ cluster_scores @ bread
    assert fit[1:] == pytest.approx((20, coefficients[1], covariance[1, 1] ** 0.5))
