"""Test that Poisson resampling meets the target weights and follows the expected distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from airledger.llm.frames import hash_to_unit_interval
from airledger.llm.mixing import mix_sources, compute_sampling_rates
from airledger.llm.queries import source_mix
from tests.llm.corpus import documents, random_sentence


def test_copy_counts_match_poisson_inverse_cdf(spark):
    rates = {"rare": 0.01, "usual": 2.5, "huge": 900.0}
    rows = [
        (n, "x", source)
        for source in rates
        for n in range(40 if source == "huge" else 2000)
    ]
    docs = documents(spark, rows)
    mixed = mix_sources(
        docs, spark.createDataFrame(rates.items(), ["source", "rate"]), seed=5
    )
    draws = docs.select(
        "source", "doc_id", hash_to_unit_interval(xxhash64(lit(5), "doc_id", "text"))
    )
    cdfs = {
        source: np.cumsum(
            [math.exp(k * math.log(r) - r - math.lgamma(k + 1)) for k in range(1300)]
        )
        for source, r in rates.items()
    }
    expected = {
        (s, n): np.searchsorted(cdfs[s], u, "right") for s, n, u in draws.collect()
    }
    assert Counter(map(tuple, mixed.select("source", "doc_id").collect())) == +Counter(
        expected
    )


def test_mix_matches_weights_and_order_is_independent_of_partitioning(spark):
    sources = ["web"] * 6 + ["books", None, "unlisted"]
    docs = documents(spark, [(n, "text", sources[n % 9]) for n in range(9000)])
    rates = compute_sampling_rates(
        docs, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=2
    )
    results = [
        mix_sources(df, rates).select("source", "doc_id", "copy").collect()
        for df in (docs, docs.repartition(7))
    ]
    assert results[0] == results[1] and len(set(results[0])) == len(results[0])
    counts = Counter(row.source for row in results[0])
    assert counts == pytest.approx({"web": 4500, "books": 9000, None: 4500}, rel=0.05)
    assert Counter(row.source for row in results[0][:1000])["books"] == pytest.approx(
        500, abs=60
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in results[0]], range(len(results[0])))[
                0, 1
            ]
        )
        < 0.03
    )


def test_heavily_duplicated_row_is_sorted_across_multiple_partitions(
    spark, small_tasks
):
    docs = documents(spark, [(7, "copy")] * 400).repartition(8)
    mixed = mix_sources(docs, compute_sampling_rates(docs, epochs=0.5))
    key_partitions = (
        mixed.select("shuffle_key", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert len({row.task for row in key_partitions}) > len(
        {row.shuffle_key for row in key_partitions}
    )


def test_default_source_weight_is_sqrt_of_byte_size(spark):
    docs = documents(spark, [(1, "x" * 899, "large"), (2, "x" * 99, "small")])
    assert sorted(compute_sampling_rates(docs).collect()) == [
        ("large", 900, 0.75, pytest.approx(750 / 900)),
        ("small", 100, 0.25, 2.5),
    ]


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        *[(2, "x", "a")] * 2,
        (3, random_sentence(1, 10**5), "a"),
    ]
    docs = documents(spark, rows, "law", "drawn", "rate", "copy", "size", "k")
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, epochs=30, size=lit(1))
    ).collect()
    copy_counts = {(row.doc_id, row.text): row.n_copies for row in mixed}
    expected = Counter(row[:2] for row in rows for _ in range(copy_counts[row[:2]]))
    assert Counter(row[:2] for row in mixed) == expected
    assert {(row.law, row.drawn, row.size) for row in mixed} == {("mine",) * 3}
    assert mix_sources(docs, compute_sampling_rates(docs, {"other": 1})).collect() == []
    assert (
        mix_sources(docs.limit(0), compute_sampling_rates(docs.limit(0))).collect()
        == []
    )


def test_query_plan_has_no_python_operators(spark, sample_dir, capsys):
    mixed = source_mix(spark, sample_dir)
    mixed.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    assert mixed.count() == pytest.approx(1000, rel=0.15)
