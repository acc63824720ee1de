"""Exact top-k inner-product search with a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (its radius), which groups
a pivot's vectors into concentric rings. By the triangle inequality, the distance between a query
and a vector is at least the difference of their radii, giving a score upper bound for each ring.
A query first probes its nearest pivot to get a score threshold, then prunes pivots that cannot
reach it. Within a pivot, rings are scanned by descending upper bound until the bound falls below
the threshold.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from airledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_lengths,
)
from airledger.llm.frames import (
    array_literal,
    materialize_and_release_shuffles,
    hash_to_unit_interval,
    with_struct_fields,
)

_RING_ROWS = 256
_KMEANS_ITERATIONS = 5
# Widen bounds by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6


class PivotIndex(NamedTuple):
    """Indexed `vectors` (vec_id, vector, pivot, radius, row_no) and arrays with a row per pivot."""

    vectors: DataFrame
    pivots: np.ndarray
    counts: np.ndarray
    inner_radius: np.ndarray
    outer_radius: np.ndarray
    longest_squared: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x); null and non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(
            F.abs(x.cast("double")) < float("inf"), floor(x.cast("double") * scale)
        )

    return transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, max_pivots: int = 1024, sample_rows: int = 20_000
) -> PivotIndex:
    """Build a pivot index over rows with vec_id and `vector`, an array of integers.

    Pivots are k-means centroids of a hash-based sample of at most `sample_rows` vectors; they
    affect performance only. Rows are dropped if the ID, the vector or any component is null, or
    if the squared norm does not fit in 63 bits. Shorter vectors are treated as zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    num_vectors, dim = valid_vectors.agg(count("*"), F.max(size("vector"))).first()
    sample_key = hash_to_unit_interval(xxhash64("vec_id"))
    sample = (
        valid_vectors.filter(sample_key * num_vectors < sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    num_pivots = min(max_pivots, 1 + int(num_vectors**0.5) // 4)
    pivots = _fit_centroids(
        _to_matrix(sample["vector"], dim or 1).astype(float), num_pivots
    )
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(batch: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _to_matrix(batch, pivots_bc.value.shape[1]), pivots_bc.value
        )
        columns = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["pivot", "radius"])

    indexed = with_struct_fields(
        valid_vectors, arrow_udf(assign_pivots, "pivot int, radius double")("vector")
    )
    indexed = materialize_and_release_shuffles(
        indexed.withColumn("row_no", monotonically_increasing_id())
    )
    agg_exprs = (
        count("*"),
        F.min("radius"),
        F.max("radius"),
        F.max(_squared_norm_expr()),
    )
    pivot_stats = np.zeros((len(pivots), len(agg_exprs)))
    for pivot, *stats in indexed.groupBy("pivot").agg(*agg_exprs).collect():
        pivot_stats[pivot] = stats
    return PivotIndex(
        indexed, pivots, pivot_stats[:, 0].astype(np.int64), *pivot_stats.T[1:]
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_vectors: int = 16_384,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return up to `k` vectors with the highest inner product for each (query_id, vector) row.

    Returns query_id, rank (one-based), vec_id and score. Ties are broken by ascending vec_id, and
    vectors with the query's own ID are excluded. Queries are filtered and padded as in
    `build_index`. Queries are deduplicated, but duplicate candidates are ranked separately.

    Each task handles about `block_vectors` vectors and `block_queries` queries for one pivot, so
    neither a skewed pivot nor a large query set has to fit in memory at once.
    """
    stripe_counts = -(-index.counts // block_vectors)
    metadata_bc = queries.sparkSession.sparkContext.broadcast(index[1:])
    dim = index.pivots.shape[1]
    query_keys = ["query_id", "query_hash"]

    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = _pairwise_distances(_to_matrix(batch, dim), metadata_bc.value[0])
        return pa.array(distances.argmin(axis=1), pa.int32())

    def find_candidate_pivots(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
        pivots, counts, *pivot_stats = metadata_bc.value
        bounds = _score_upper_bounds(_to_matrix(batch, dim), pivots, *pivot_stats)
        is_candidate = (bounds >= thresholds.to_numpy()[:, None]) & (counts > 0)
        pivot_ids = pa.array(np.nonzero(is_candidate)[1], pa.int32())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(axis=1)), pivot_ids
        )

    def search_group(
        key: tuple[pa.Scalar, ...], query_rows: pa.Table, vector_rows: pa.Table
    ) -> pa.Table:
        return _search_rings(
            metadata_bc.value[0][key[0].as_py()], query_rows, vector_rows, k
        )

    def search_pivots(probes: DataFrame, stripe: Column) -> DataFrame:
        block_counts = [0] * len(stripe_counts)
        for pivot, pivot_queries in probes.groupBy("pivot").count().collect():
            block_counts[pivot] = -(-pivot_queries // block_queries)
        pivot_queries = probes.withColumn(
            "block", pmod("query_hash", _lookup_by_pivot(block_counts))
        )
        pivot_vectors = (
            index.vectors.filter(_lookup_by_pivot(block_counts) > 0)
            .withColumn(
                "stripe", pmod(xxhash64("row_no"), _lookup_by_pivot(stripe_counts))
            )
            .withColumn(
                "block", explode(sequence(lit(0), _lookup_by_pivot(block_counts) - 1))
            )
        )
        group_keys = ["pivot", "stripe", "block"]
        grouped_queries = pivot_queries.withColumn("stripe", stripe).groupBy(
            *group_keys
        )
        schema = "query_id long, query_hash long, vec_id long, score long"
        return grouped_queries.cogroup(pivot_vectors.groupBy(*group_keys)).applyInArrow(
            search_group, schema
        )

    unique_queries = materialize_and_release_shuffles(
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("query_hash", xxhash64("query_id", "vector"))
        .withColumn("home", arrow_udf(find_nearest_pivot, "int")("vector"))
    )
    no_threshold = lit(float("-inf"))
    initial_probes = unique_queries.withColumns(
        {"pivot": col("home"), "floor": no_threshold}
    )
    initial_results = materialize_and_release_shuffles(
        search_pivots(initial_probes, lit(0).cast("long"))
    )

    kth_score = when(count("*") == k, F.min("score").cast("double"))
    thresholds = initial_results.groupBy(*query_keys).agg(kth_score.alias("floor"))
    remaining_probes = materialize_and_release_shuffles(
        unique_queries.join(thresholds, query_keys, "left")
        .withColumn("floor", coalesce("floor", no_threshold))
        .withColumn(
            "pivot", arrow_udf(find_candidate_pivots, "array<int>")("vector", "floor")
        )
    ).withColumn("pivot", explode("pivot"))
    first_stripe = (col("pivot") == col("home")).cast("long")
    last_stripe = _lookup_by_pivot(stripe_counts) - 1
    remaining_results = search_pivots(
        remaining_probes,
        explode(when(first_stripe <= last_stripe, sequence(first_stripe, last_stripe))),
    )

    rank_window = Window.partitionBy(*query_keys).orderBy(desc("score"), "vec_id")
    ranked = initial_results.union(remaining_results).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _squared_norm_expr() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    df = df.select(col(id_col).cast("long"), col("vector").cast("array<long>"))
    return df.filter(col(id_col).isNotNull() & (_squared_norm_expr() < 2.0**63))


def _lookup_by_pivot(values: np.ndarray | list[int]) -> Column:
    return get(array_literal([int(value) for value in values], "long"), "pivot")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dim` columns; truncated values would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix[:, :dim]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * (points @ pivots.T)
    )
    return np.sqrt(squared_distances.clip(min=0))


def _fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:max_centroids], axis=0)
    batches = np.array_split(sample, 1 + len(sample) // 2048)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_pairwise_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Compute, for each query q and ring, an upper bound on the score of any vector x in the ring.

    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, and also q.x <= q.p + |q| |x - p| for the pivot p.
    """
    query_radius = _pairwise_distances(queries, pivots)
    query_sq_norms = _squared_norms(queries)[:, None]
    min_distance = np.maximum(
        query_radius - outer_radius, inner_radius - query_radius
    ).clip(min=0)
    distance_bound = (query_sq_norms + max_sq_norms - min_distance**2) / 2
    ball_bound = queries @ pivots.T + np.sqrt(query_sq_norms) * outer_radius
    margin = _ROUNDING_TOLERANCE * (
        query_sq_norms + max_sq_norms + _squared_norms(pivots)
    )
    return np.minimum(distance_bound, ball_bound) + margin


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return queries @ vectors.T


class _TopKCandidates:
    """Running top-k candidates per query; `floors` holds the score thresholds for new ones."""

    def __init__(self, query_rows: pa.Table, k: int, score_dtype: np.dtype):
        self.floors = query_rows["floor"].to_numpy().copy()
        self._k = k
        self._own_ids = query_rows["query_id"].to_numpy()
        self._last_scores = np.zeros(len(query_rows), score_dtype)
        self._last_ids = np.full(len(query_rows), np.iinfo(np.int64).max)
        self._found = [np.zeros((3, 0), np.int64)]
        self._unranked = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidates that may enter the top k. `scores` has shape (queries, ids)."""
        meets_threshold = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        is_eligible = self._own_ids[query_indices, None] != ids
        unbounded_rows = np.flatnonzero(np.isinf(self.floors[query_indices]))
        unbounded_rows = unbounded_rows[
            is_eligible[unbounded_rows].sum(axis=1) >= self._k
        ]
        if len(unbounded_rows):
            eligible_scores = np.where(
                is_eligible[unbounded_rows], scores[unbounded_rows], -np.inf
            )
            self.floors[query_indices[unbounded_rows]] = np.partition(
                eligible_scores, -self._k
            )[:, -self._k]
        is_eligible &= scores >= self.floors[query_indices, None]
        is_eligible &= (scores != self._last_scores[query_indices, None]) | (
            ids <= self._last_ids[query_indices, None]
        )
        rows, cols = np.divmod(np.flatnonzero(is_eligible), len(ids))
        self._found.append(
            np.stack(
                [query_indices[rows], ids[cols], scores[rows, cols].astype(np.int64)]
            )
        )
        self._unranked += len(rows)
        if 2 * self._unranked >= self._found[0].shape[1]:
            self.rank()

    def rank(self) -> np.ndarray:
        """Prune to the top k, update thresholds, and return rows of query index, ID and score."""
        candidates = np.hstack(self._found)
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = concat_ranges(0, run_lengths(candidates[0]))
        query_indices, ids, scores = candidates[:, ranks == self._k - 1]
        (
            self.floors[query_indices],
            self._last_scores[query_indices],
            self._last_ids[query_indices],
        ) = (scores, scores, ids)
        self._found, self._unranked = [candidates[:, ranks < self._k]], 0
        return self._found[0]


def _search_rings(
    pivot: np.ndarray, query_rows: pa.Table, vector_rows: pa.Table, k: int
) -> pa.Table:
    """Return each query's top `k` among one pivot's `vector_rows` that meet its score threshold."""
    vector_rows = vector_rows.sort_by("radius")
    vectors, queries = (
        _to_matrix(rows["vector"], len(pivot)) for rows in (vector_rows, query_rows)
    )
    ids = vector_rows["vec_id"].to_numpy()
    radii = vector_rows["radius"].to_numpy()

    ring_starts = np.arange(0, len(vector_rows), _RING_ROWS)
    outer_radius, max_sq_norms = map(
        partial(np.maximum.reduceat, indices=ring_starts),
        (radii, _squared_norms(vectors)),
    )
    bounds = _score_upper_bounds(
        queries, pivot[None], radii[ring_starts], outer_radius, max_sq_norms
    )
    # Floating point is much faster, and exact below 2^53.
    if _squared_norms(queries).max(initial=0) * max_sq_norms.max(initial=0) < 2.0**104:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    candidates = _TopKCandidates(query_rows, k, vectors.dtype)
    for next_rings in np.argsort(-bounds, axis=1).T:
        active = bounds[np.arange(len(queries)), next_rings] >= candidates.floors
        if not active.any():
            break
        for ring in np.unique(next_rings[active]):
            query_indices = np.flatnonzero(active & (next_rings == ring))
            ring_slice = slice(ring_starts[ring], ring_starts[ring] + _RING_ROWS)
            candidates.offer(
                query_indices,
                ids[ring_slice],
                _scores(queries[query_indices], vectors[ring_slice]),
            )
    top_matches = candidates.rank()
    query_keys = query_rows.select(["query_id", "query_hash"]).take(top_matches[0])
    return query_keys.append_column("vec_id", [top_matches[1]]).append_column(
        "score", [top_matches[2]]
    )
