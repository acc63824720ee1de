"""Tests for histogram sort sharding: balanced byte sizes, contiguous slots and a single shuffle."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from airledger.llm.queries import shard_assignment
from airledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, random_sentence, read_sample_table


def assert_valid_sharding(rows, n_shards: int, tolerance: float = 0.005) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    target = sizes.total() / n_shards
    abs_tol = max(2 * tolerance * target, *(row.size for row in rows))
    assert set(sizes) <= set(range(n_shards))
    assert [sizes[i] for i in range(n_shards)] == pytest.approx(
        [target] * n_shards, abs=abs_tol
    )
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )


def test_skewed_group_is_split_and_result_is_independent_of_partitioning(
    spark, request
):
    rng = random.Random(1)
    rows = [
        (n, "copy" * 9 if n % 3 == 0 else f"{n}" * rng.randrange(20))
        for n in range(6000)
    ]
    docs = documents(spark, rows)
    baseline = assign_shards(docs, 7, tolerance=0.001).collect()
    assert_valid_sharding(baseline, 7, tolerance=0.001)
    assert sorted(row[:2] for row in baseline) == rows

    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    request.addfinalizer(lambda: spark.conf.set(conf_key, original_value))
    spark.conf.set(conf_key, 30)
    assert sorted(
        assign_shards(docs.repartition(5), 7, tolerance=0.001).collect()
    ) == sorted(baseline)


@pytest.mark.parametrize("repeated", [(None, None), (7, "copy")])
def test_heavily_duplicated_rows_are_spread_across_shards(spark, repeated):
    rows = [repeated if n % 3 == 0 else (n, f"{n}") for n in range(6000)]
    sharded = assign_shards(documents(spark, rows, "key"), 16).collect()
    assert_valid_sharding(sharded, 16)
    assert Counter(row[:2] for row in sharded) == Counter(rows)


def test_small_duplicate_groups_are_colocated(spark):
    rows = [(n, f"text {n % 3000}") for n in range(9000)]
    sharded = assign_shards(documents(spark, rows), 8).collect()
    assert_valid_sharding(sharded, 8)
    assert len({(row.text, row.shard) for row in sharded}) == 3000


def test_shard_assignment_computes_checksums_with_one_exchange(
    spark, sample_dir, capsys
):
    sharded = shard_assignment(spark, sample_dir)
    sharded.explain("formatted")
    assert len(re.findall(r"\(\d+\) Exchange", capsys.readouterr().out)) == 1
    rows = sharded.collect()
    assert_valid_sharding(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample_dir).to_pylist()
    }
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, random_sentence(n, 5)) for n in range(300)]),
        f"{tmp_path}/out",
        2,
    )
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert [[slot.as_py() for slot in slots] for slots in slots_by_shard] == [
        list(range(150))
    ] * 2


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 3_000_000)]
    sharded = assign_shards(
        documents(spark, rows, "key", "task", "size", "slot"), 16
    ).collect()
    assert_valid_sharding(sharded, 16)
    assert sorted(row.size for row in sharded) == [1, 1, 3, 3, 3_000_001]
    assert {(row.key, row.task) for row in sharded} == {("mine", "mine")}
    assert len({row.shard for row in sharded if row.doc_id == 2}) == 1
    assert assign_shards(documents(spark, []), 16).collect() == []
