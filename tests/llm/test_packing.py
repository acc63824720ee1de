"""Tests for sequence packing: validity, efficiency against best-fit decreasing, and round trips."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from airledger.llm import packing
from airledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from airledger.llm.queries import PACKING_TOKENIZER, packed_pieces
from airledger.llm.tokens import get_tokenizer_path
from tests.llm.corpus import documents, random_sentence, read_sample_table

TOKENIZER_PATH = get_tokenizer_path(PACKING_TOKENIZER)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence starts at offset 0 with no gaps or overflow; return the count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths, ids=None):
    columns = {
        "doc_id": ids or range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


@pytest.mark.parametrize("shape", ["skewed", "uniform", "equal"])
def test_multi_range_packing_is_close_to_best_fit_decreasing(spark, shape):
    rng = random.Random(3)
    samplers = {
        "skewed": lambda: min(256, 1 + int(rng.lognormvariate(3.5, 1))),
        "uniform": lambda: rng.randint(1, 256),
        "equal": lambda: 50,
    }
    lengths = [samplers[shape]() for _ in range(8000)]
    rows = pack_pieces(make_pieces_df(spark, lengths), 256, range_rows=800).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces = make_pieces_df(spark, random.Random(4).choices(range(9, 33), k=500))
    first, second = (pack_pieces(df, 32, 100) for df in (pieces, pieces.repartition(3)))
    assert sorted(first.collect()) == sorted(second.collect())


def test_heavily_duplicated_piece_is_spread_across_ranges(spark, monkeypatch):
    range_counts, original_sweep = [], packing._sweep

    def sweep_spy(ranked, *args):
        range_counts.extend(
            row["count"] for row in ranked.groupBy("range").count().collect()
        )
        return original_sweep(ranked, *args)

    monkeypatch.setattr(packing, "_sweep", sweep_spy)
    lengths = [12] * 1500 + random.Random(5).choices(range(9, 33), k=3000)
    rows = pack_pieces(
        make_pieces_df(spark, lengths, [None] * 1500 + [*range(3000)]), 32, 300
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 32) <= 1.02 * best_fit_decreasing(
        lengths, 32
    )
    assert max(range_counts) < 900


def test_token_ids_round_trip_for_edge_case_documents(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "Twice.")] * 2,
        (3, "a " * 15),
        (4, random_sentence(1, 3000)),
    ]
    pieces = tokenize_and_split(
        documents(spark, rows, "piece", "length"), TOKENIZER_PATH, capacity=16, end_id=1
    )
    packed = pack_pieces(pieces, 16)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    actual = defaultdict(list)
    for row in packed.orderBy("start").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id] += ids.tolist()
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert actual == expected


def test_packed_pieces_matches_reference_tokenizer_and_packs_efficiently(
    spark, sample_dir
):
    expected = []
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for row in read_sample_table(sample_dir).to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    rows = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= best_fit_decreasing([row.length for row in rows], 4096) + 1
    )


def test_handles_invalid_lengths_duplicates_column_collisions_and_empty_input(spark):
    pieces = make_pieces_df(spark, [4, 4, 4, None, 0, 9], ids=[1, 1, None, 2, 3, 4])
    colliding_cols = dict.fromkeys(
        ["piece_key", "size", "lot", "range", "offset"], lit("mine")
    )
    rows = pack_pieces(pieces.withColumns(colliding_cols), 8).collect()
    assert {row.doc_id for row in rows if row.sequence_id is None} == {2, 3, 4}
    assert (
        validate_and_count_sequences([row for row in rows if row.length == 4], 8) == 2
    )
    assert [(row.piece_key, row.size) for row in rows] == [("mine", "mine")] * 6
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), TOKENIZER_PATH, 8, 1), 8
        ).collect()
        == []
    )
