"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each superstep range-partitions the pending pieces by descending length, one range per task, and
routes each gap (the free space in a sequence) to the range whose pieces fit it best. The tasks
then pack their ranges in parallel: each piece takes the smallest gap that can hold it, with
earlier-ranked pieces taking priority. Remaining gaps and unplaced pieces carry over to the next
superstep.

Only pieces more than half as long as the longest may open a new sequence, so that shorter pieces
fill existing gaps first. This halves the maximum pending length in every superstep, which bounds
the number of supersteps by the bit length of the capacity, regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    text_slices,
)
from airledger.llm.frames import (
    array_literal,
    bisect_right_expr,
    unused_column_name,
    materialize_and_release_shuffles,
    sanitize_text,
)
from airledger.llm.tokens import SLICE_BYTES, BpeEncoder

# Gaps have a null piece_key and pending pieces a null sequence_id. `lot` is a tie-breaking hash.
_STATE_SCHEMA = "piece_key long, size long, lot long, sequence_id long, offset long"
_LOT_BITS = 30


class _RankSegment(NamedTuple):
    """A linear segment of the (size, lot) to rank mapping, starting at (`position`, `rank`)."""

    position: float
    rank: int | None
    slope: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and token_ids
    (little-endian uint32). Only a document's last piece can be shorter than `capacity`.
    Null or empty text yields one piece containing only `end_id`. Null and duplicate document IDs
    are passed through, and other columns are not read.
    """
    encoder = BpeEncoder(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                token_ids, token_counts = encoder.encode(batch["text"][row_slice])
                token_ids = np.insert(
                    token_ids, lengths_to_offsets(token_counts)[1:], end_id
                )
                token_counts = token_counts + 1
                piece_counts = -(-token_counts // capacity)
                doc_indices = lengths_to_row_indices(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                offsets_and_data = (4 * lengths_to_offsets(lengths)).astype(
                    np.int32
                ), token_ids.astype("<u4")
                buffers = [None, *map(pa.py_buffer, offsets_and_data)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "token_ids": pa.Array.from_buffers(
                            pa.binary(), len(lengths), buffers
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, range_rows: int = 50_000
) -> DataFrame:
    """Add sequence_id and offset (contiguous from 0) to rows with doc_id, piece and length.

    No sequence exceeds `capacity` tokens. Each task processes up to about `range_rows` pieces and
    as many gaps. Only per-size counts, at most two rows per unit of capacity, reach the driver.

    Ties in length are broken by a hash of doc_id and piece, so the result is independent of input
    partitioning. Duplicate rows are packed separately; if more than `range_rows` share a doc_id
    and piece, their input position breaks the tie instead. Rows whose length is null, non-positive
    or above `capacity` get a null sequence_id and offset. Empty input yields empty output.
    """
    key_col = unused_column_name(pieces, "piece_key")
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        key_col, monotonically_increasing_id()
    )
    keyed = materialize_and_release_shuffles(keyed)
    state = keyed.filter(col("length").between(1, capacity)).select(
        col(key_col).alias("piece_key"),
        col("length").cast("long").alias("size"),
        xxhash64("doc_id", "piece").alias("lot"),
        *(lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
    )
    state = _resalt_skewed_lots(state, range_rows)
    is_gap = col("piece_key").isNull()
    is_placed = col("offset").isNotNull()
    placed_dfs = [state.limit(0)]
    for step in count():
        size_counts = state.groupBy(is_gap, "size").count().collect()
        pending_counts, gap_counts = (
            {size: n for gap_flag, size, n in size_counts if gap_flag == kind}
            for kind in (0, 1)
        )
        if not pending_counts:
            break
        piece_segments, gap_segments = _build_rank_segments(pending_counts, gap_counts)
        rank = when(is_gap, _rank_from_segments(gap_segments)).otherwise(
            _rank_from_segments(piece_segments)
        )
        num_partitions = -(-sum(pending_counts.values()) // range_rows)
        ranked = state.withColumn(
            "range", (rank * num_partitions / sum(pending_counts.values())).cast("int")
        )
        partitioned = ranked.filter("range IS NOT NULL").repartitionById(
            num_partitions, "range"
        )
        packed = _sweep(partitioned, capacity, max(pending_counts) // 2, step)
        state = materialize_and_release_shuffles(
            packed.union(ranked.filter("range IS NULL").drop("range"))
        )
        placed_dfs.append(state.filter(is_placed))
        state = state.filter(~is_placed)
    placements = (
        reduce(DataFrame.union, placed_dfs)
        .drop("size", "lot")
        .withColumnRenamed("piece_key", key_col)
    )
    return keyed.join(placements, key_col, "left").drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_split` output into token_ids and document offsets per sequence.

    The number of pieces in a sequence is bounded by its token capacity, so each group is small.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )


def _resalt_skewed_lots(state: DataFrame, range_rows: int) -> DataFrame:
    """Salt `lot` values shared by more than `range_rows` pieces to avoid partition skew."""
    skewed_lots = materialize_and_release_shuffles(
        state.groupBy("lot").count().filter(col("count") > range_rows)
    )
    if skewed_lots.isEmpty():
        return state
    salted_lot = when(col("count").isNull(), col("lot")).otherwise(
        xxhash64("lot", "piece_key")
    )
    return materialize_and_release_shuffles(
        state.join(skewed_lots, "lot", "left")
        .withColumn("lot", salted_lot)
        .select(*state.columns)
    )


def _build_rank_segments(
    pending_counts: Mapping[int, int], gap_counts: Mapping[int, int]
) -> tuple[list[_RankSegment], list[_RankSegment]]:
    """Build the segments that rank pieces and route gaps to those ranks, from per-size counts.

    This precomputes the state carried between ranges, so all ranges can run in parallel. Sizes
    are scanned in descending order, matching pieces to the smallest gaps that fit. Unmatched gaps
    get a null rank.
    """
    piece_segments = []
    gap_segments = []
    available_gaps = []
    rank_offset = 0
    for size in sorted(pending_counts.keys() | gap_counts.keys(), reverse=True):
        if size in gap_counts:
            available_gaps.append((size, 0))
        num_pieces = pending_counts.get(size, 0)
        num_assigned = 0
        piece_segments.append(_RankSegment(size, rank_offset, num_pieces))
        while num_assigned < num_pieces and available_gaps:
            gap_size, gaps_used = available_gaps.pop()
            pieces_per_gap = gap_size // size
            gap_segments.append(
                _RankSegment(
                    gap_size + gaps_used / gap_counts[gap_size],
                    rank_offset + num_assigned,
                    gap_counts[gap_size] * pieces_per_gap,
                )
            )
            gaps_to_use = min(
                gap_counts[gap_size] - gaps_used,
                -(-(num_pieces - num_assigned) // pieces_per_gap),
            )
            num_assigned += gaps_to_use * pieces_per_gap
            if gaps_used + gaps_to_use < gap_counts[gap_size]:
                available_gaps.append((gap_size, gaps_used + gaps_to_use))
        rank_offset += num_pieces
    gap_segments += [
        _RankSegment(gap_size + gaps_used / gap_counts[gap_size], None, 0)
        for gap_size, gaps_used in available_gaps
    ]
    return sorted(piece_segments), sorted(gap_segments)


def _rank_from_segments(segments: Sequence[_RankSegment]) -> Column:
    """Interpolate a row's rank from its position: `size` plus `lot` scaled to [0, 1)."""
    position = col("size") + shiftrightunsigned("lot", 64 - _LOT_BITS) / (
        1 << _LOT_BITS
    )
    starts = array_literal([segment.position for segment in segments], "double")
    segment_index = bisect_right_expr(starts, position, len(segments)) - 1
    segment = get(array_literal(segments, "array<double>"), segment_index)
    return segment[1] + (position - segment[0]) * segment[2]


def _sweep(ranked: DataFrame, capacity: int, opens_above: int, step: int) -> DataFrame:
    """Run best-fit packing within each range and return the pieces and updated gaps."""

    def pack_range(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        new_sequence_ids = count(step << 57 | key[0].as_py() << 28)
        gap_sizes, gaps_by_size, result = [], defaultdict(list), []

        def add_gap(size: int, tiebreaker: int, sequence_id: int) -> None:
            if size and not gaps_by_size[size]:
                insort(gap_sizes, size)
            gaps_by_size[size].append((tiebreaker, sequence_id))

        # Nulls sort last, so the gaps come first and then the pieces by rank.
        sort_keys = [
            ("size", "descending"),
            ("lot", "ascending"),
            ("piece_key", "ascending"),
        ]
        rows = rows.sort_by([("sequence_id", "ascending"), *sort_keys])
        for piece_key, size, tiebreaker, sequence_id in zip(
            *rows.select(range(4)).to_pydict().values()
        ):
            if piece_key is None:
                add_gap(size, tiebreaker, sequence_id)
                continue
            best_fit_index = bisect_left(gap_sizes, size)
            if best_fit_index < len(gap_sizes):
                gap_size = gap_sizes[best_fit_index]
                _, sequence_id = gaps_by_size[gap_size].pop()
                if not gaps_by_size[gap_size]:
                    del gap_sizes[best_fit_index]
            elif size > opens_above:
                gap_size, sequence_id = capacity, next(new_sequence_ids)
            else:
                result.append((piece_key, size, tiebreaker, None, None))
                continue
            result.append(
                (piece_key, size, tiebreaker, sequence_id, capacity - gap_size)
            )
            add_gap(gap_size - size, tiebreaker, sequence_id)
        result += [
            (None, size, *gap, None) for size in gap_sizes for gap in gaps_by_size[size]
        ]
        return pa.table(
            [pa.array(c, pa.int64()) for c in zip(*result)], rows.column_names[:5]
        )

    return ranked.groupBy("range").applyInArrow(pack_range, _STATE_SCHEMA)
