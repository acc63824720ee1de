"""Partition documents into shards of roughly equal byte size using histogram sort.

Documents are ordered by a hash key that keeps identical texts adjacent. Shard boundaries are
computed from keys and sizes alone: count the exact bytes below a set of probe keys, add probes
between the two that bracket each boundary, and repeat until every boundary is within tolerance.
The documents themselves are then shuffled only once, directly to their target partitions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from airledger.llm.frames import (
    array_literal,
    bisect_right_expr,
    unused_column_name,
    materialize_and_release_shuffles,
)

# The sort key is 40 bits of the text hash followed by 22 bits of the doc_id hash.
_TEXT_BITS, _ID_BITS = 40, 22
_KEY_END = 1 << (_TEXT_BITS + _ID_BITS)
_FIRST_PROBES, _NEW_PROBES = 1024, 32
# Allowed load imbalance between tasks within a shard.
_TASK_TOLERANCE = 0.25


class _Boundary(NamedTuple):
    """A boundary key with the cumulative byte and row counts of all smaller keys."""

    key: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add size (UTF-8 bytes plus 1), shard (zero-based) and slot (contiguous from 0 per shard).

    Each boundary deviates from its target by at most `tolerance` times the target shard size, or
    half the largest document if that is greater. Identical texts share a shard unless that would
    exceed the limit, so very large duplicate groups are still split. Slots are assigned by as many
    tasks as spark.sql.shuffle.partitions allows; the result is independent of that setting.

    Null text is treated as empty (size 1), and a null doc_id sorts like any other. Texts are never
    split. Rows with the same ID and text get consecutive slots, unless a boundary must fall among
    them, in which case the copies of that text are salted by input position. Small inputs can
    leave shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unused_column_name(docs, "key")
    task_col = unused_column_name(docs, "task")
    text = coalesce("text", lit(""))
    text_bits = shiftleft(shiftrightunsigned(xxhash64(text), 64 - _TEXT_BITS), _ID_BITS)
    id_bits = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    keyed = docs.withColumns(
        {"size": octet_length(text).cast("long") + 1, key_col: text_bits + id_bits}
    )

    tasks_per_shard = -(
        -int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // num_shards
    )
    keys = materialize_and_release_shuffles(
        keyed.select(col(key_col).alias("key"), "size")
    )
    boundaries, skewed_hashes = _find_boundaries(
        keys, num_shards, tasks_per_shard, tolerance
    )
    if skewed_hashes:
        salt = shiftrightunsigned(
            xxhash64(monotonically_increasing_id()), 64 - _ID_BITS
        )
        # Materialize so that the histogram and the shuffle see the same salted keys.
        salted = materialize_and_release_shuffles(
            keyed.filter(_has_text_hash(key_col, skewed_hashes)).withColumn(
                key_col, text_bits + salt
            )
        )
        keyed = keyed.filter(~_has_text_hash(key_col, skewed_hashes)).union(salted)
        keys = keys.filter(~_has_text_hash("key", skewed_hashes)).union(
            salted.select(key_col, "size")
        )
        boundaries, _ = _find_boundaries(keys, num_shards, tasks_per_shard, tolerance)
    slot_offsets = [
        b.rows - boundaries[i - i % tasks_per_shard].rows
        for i, b in enumerate(boundaries)
    ]

    row_index = (
        row_number().over(Window.partitionBy(task_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        keyed.withColumn(
            task_col,
            _interval_index(key_col, [boundary.key for boundary in boundaries[1:]]),
        )
        .repartitionById(len(boundaries), task_col)
        .withColumn("shard", floor(col(task_col) / tasks_per_shard).cast("int"))
        .withColumn(
            "slot", get(array_literal(slot_offsets, "long"), task_col) + row_index
        )
        .drop(key_col, task_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.005
) -> None:
    """Write a new Parquet dataset partitioned by shard; file name order follows slot order."""
    sharded = assign_shards(docs, num_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _has_text_hash(key_col: str, text_hashes: set[int]) -> Column:
    return shiftright(key_col, _ID_BITS).isin(text_hashes)


def _interval_index(key_col: str, probes: Sequence[int]) -> Column:
    return bisect_right_expr(array_literal(probes, "long"), col(key_col), len(probes))


class _Histogram:
    """Exact totals between adjacent probes, computed in one pass that collects a row per bucket."""

    def __init__(self, keys: DataFrame, probes: Sequence[int]):
        agg_exprs = F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
        buckets = sorted(
            keys.groupBy(_interval_index("key", probes).alias("n"))
            .agg(*agg_exprs)
            .collect()
        )
        _, self._firsts, self._lasts, sizes, row_counts, max_sizes = (
            zip(*buckets) if buckets else [()] * 6
        )
        self._sizes = [0, *accumulate(sizes)]
        self._rows = [0, *accumulate(row_counts)]
        self.size = self._sizes[-1]
        self.largest = max(max_sizes, default=0)

    def border(self, probe: int) -> _Boundary:
        index = bisect_left(self._firsts, probe)
        return _Boundary(probe, self._sizes[index], self._rows[index])

    def keys_between(self, low: int, high: int) -> tuple[int, int]:
        """Return the min and max keys in the probe range [low, high), which must contain a key."""
        start = bisect_left(self._firsts, low)
        end = bisect_left(self._firsts, high)
        return self._firsts[start], self._lasts[end - 1]


def _find_boundaries(
    keys: DataFrame, num_shards: int, tasks_per_shard: int, tolerance: float
) -> tuple[list[_Boundary], set[int]]:
    """Find the lower boundary of each task's key range, with `tasks_per_shard` tasks per shard.

    Also returns the skewed text hashes, at most one per task, for which so many rows share a
    single key that a boundary could not be placed within tolerance.
    """
    num_tasks = num_shards * tasks_per_shard
    skewed_hashes = set()
    boundaries = [_Boundary(0, 0, 0)] * num_tasks + [_Boundary(_KEY_END + 1, 0, 0)]
    pending_probes = dict.fromkeys(
        range(1, num_tasks), range(0, _KEY_END + 1, _KEY_END // _FIRST_PROBES)
    )
    while pending_probes:
        histogram = _Histogram(keys, sorted(set().union(*set(pending_probes.values()))))
        if not histogram.size:
            break
        for task, probes in list(pending_probes.items()):
            max_error_ratio = (
                _TASK_TOLERANCE / num_tasks
                if task % tasks_per_shard
                else tolerance / num_shards
            )
            target = histogram.size * task / num_tasks
            refinement = _refine_boundary(
                histogram, probes, target, max_error_ratio * histogram.size
            )
            boundaries[task], pending_probes[task], new_skewed_hashes = refinement
            skewed_hashes |= new_skewed_hashes
        pending_probes = {
            task: probes for task, probes in pending_probes.items() if probes
        }

    def clamp_to_shard(task: int) -> _Boundary:
        first_task = task - task % tasks_per_shard
        return min(
            max(boundaries[task], boundaries[first_task]),
            boundaries[first_task + tasks_per_shard],
        )

    return sorted(map(clamp_to_shard, range(num_tasks))), skewed_hashes


def _refine_boundary(
    histogram: _Histogram, probes: Sequence[int], target: float, tolerance_bytes: float
) -> tuple[_Boundary, tuple[int, ...], set[int]]:
    """Return the boundary nearest to `target` bytes.

    If it is out of tolerance, also return new probes or the skewed text hash blocking refinement.
    """
    index = bisect_right(probes, target, key=lambda probe: histogram.border(probe).size)
    low, high = probes[index - 1], probes[index]
    nearest = min(
        map(histogram.border, (low, high)),
        key=lambda boundary: abs(boundary.size - target),
    )
    min_key, max_key = histogram.keys_between(low, high)
    same_text_hash = min_key >> _ID_BITS == max_key >> _ID_BITS
    max_error = (
        max(tolerance_bytes, histogram.largest / 2)
        if same_text_hash
        else tolerance_bytes
    )
    if abs(nearest.size - target) <= max_error:
        return nearest, (), set()
    if min_key == max_key:
        return nearest, (), {min_key >> _ID_BITS}
    alignment = 1 if same_text_hash else 1 << _ID_BITS
    new_probes = (
        min_key + (max_key - min_key) * i // _NEW_PROBES
        for i in range(1, _NEW_PROBES + 1)
    )
    return (
        nearest,
        tuple(
            sorted({low, high, *(probe - probe % alignment for probe in new_probes)})
        ),
        set(),
    )
