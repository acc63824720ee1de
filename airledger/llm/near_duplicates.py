"""Cluster near duplicates using DartMinHash LSH, with exact verification of every edge.

1. Exact duplicates are collapsed by digest, and distinct texts get one LSH bucket per band.
2. Overlapping buckets are merged into a candidate pool around a leader, their most central text.
   Near duplicates share many buckets, so they form one pool without enumerating candidate pairs.
3. Each pool is partitioned into tiles of bounded size, with the leader replicated to every tile.
   A task clusters each tile by exact similarity.
4. Texts outside their leader's cluster are compared with the pool's other tiles, unless they have
   too much unique content to match anything. Buckets of any size are thus searched exhaustively.
5. Connected components of the verified edges give the final clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from airledger.llm.arrays import row_sums, lengths_to_row_indices, text_slices
from airledger.llm.components import find_connected_components
from airledger.llm.darts import (
    compute_band_keys,
    cluster_by_similarity,
    compute_minhash_signatures,
    build_weighted_shingles,
)
from airledger.llm.frames import (
    apply_text_udf,
    unused_column_name,
    materialize_and_release_shuffles,
    sanitize_text,
)

_MAX_TILE_TEXTS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingles is at least
    `threshold`. They share a bucket with probability 1 - (1 - similarity ** band_rows) ** bands:
    by default 0.99995 at the threshold, and higher above it. Each task compares about `tile_bytes`
    of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    tile_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add class_id, the smallest doc_id among a document and its transitive near duplicates.

    Texts are compared in full, ignoring case and whitespace type. Null, empty and blank texts form
    one cluster. Rows with the same doc_id are treated as one document, which can match through any
    of its texts. Rows with a null doc_id are excluded from matching and get a null class_id.
    """
    node_col = unused_column_name(docs, "node")
    parent_col = unused_column_name(docs, "parent")
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    components = find_connected_components(
        _find_duplicate_edges(texts, similarity)
    ).toDF(node_col, parent_col)
    clustered = docs.join(components, col("doc_id") == col(node_col), "left")
    return clustered.withColumn("class_id", coalesce(parent_col, "doc_id")).drop(
        node_col, parent_col
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest doc_id in each cluster, plus all rows with a null doc_id."""
    row_number_col = unused_column_name(docs, "place")
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    texts = docs_with_id.select(col("doc_id").cast("long"), "text")
    duplicate_ids = find_connected_components(
        _find_duplicate_edges(texts, similarity)
    ).select(col("node").alias("doc_id"))
    doc_window = Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    deduplicated = docs_with_id.join(
        duplicate_ids, docs_with_id.doc_id == duplicate_ids.doc_id, "left_anti"
    )
    deduplicated = deduplicated.withColumn(
        row_number_col, row_number().over(doc_window)
    ).filter(col(row_number_col) == 1)
    return deduplicated.drop(row_number_col).union(docs.filter("doc_id IS NULL"))


def _find_duplicate_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough verified edges between doc ids to connect every cluster.

    Work is partitioned by text_id, a hash of doc_id and text, to avoid skew when one doc_id has
    many rows.
    """

    def compute_buckets(text_batch: pa.Array) -> pa.Array:
        shingles = build_weighted_shingles(text_batch, similarity.shingle_words)
        signatures = compute_minhash_signatures(
            shingles, similarity.bands * similarity.band_rows
        )
        offsets = np.arange(len(text_batch) + 1) * similarity.bands
        return pa.ListArray.from_arrays(
            offsets, compute_band_keys(signatures, similarity.bands).ravel()
        )

    text = coalesce("text", lit(""))
    texts = texts.withColumn("text_id", xxhash64("doc_id", text))
    hashed = materialize_and_release_shuffles(
        texts.select(
            "doc_id",
            "text_id",
            unhex(md5(text)).alias("digest"),
            apply_text_udf(compute_buckets, "array<long>").alias("buckets"),
        )
    )
    canonical_ids = _aggregate_shared_keys(
        hashed, "digest", F.min("doc_id").alias("first_id")
    )
    hashed = materialize_and_release_shuffles(
        hashed.join(canonical_ids, "digest", "left").drop("digest")
    )
    canonical_texts = hashed.filter("first_id = doc_id").distinct()
    distinct_texts = hashed.filter("first_id IS NULL").union(canonical_texts)
    pools = _pools(distinct_texts.withColumn("bucket", explode("buckets")))
    return hashed.select("doc_id", "first_id").union(
        _verify_candidates(texts, pools, similarity)
    )


def _aggregate_shared_keys(rows: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Compute `agg_expr` for each key that occurs in more than one row.

    The result is materialised because Spark splits a skewed key only in a join that does not also
    aggregate it. It grows with the corpus, so it always uses a shuffle hash join, never a broadcast.
    """
    aggregated = rows.groupBy(key).agg(agg_expr, count("*").alias("size"))
    return materialize_and_release_shuffles(
        aggregated.filter("size > 1").drop("size")
    ).hint("shuffle_hash")


def _pools(members: DataFrame) -> DataFrame:
    """Return the pool `leaders` of each text in a shared bucket. A bucket's texts all share one."""

    def join_bucket_aggregate(
        rows: DataFrame, output_col: str, agg_expr: Column
    ) -> DataFrame:
        aggregated = _aggregate_shared_keys(rows, "bucket", agg_expr.alias(output_col))
        return rows.select("text_id", "bucket").join(aggregated, "bucket")

    text_window = Window.partitionBy("text_id")
    with_bucket_size = join_bucket_aggregate(members, "company", count("*"))
    centrality = struct((-F.sum("company").over(text_window)).alias("rank"), "text_id")
    with_leader = materialize_and_release_shuffles(
        with_bucket_size.select("text_id", "bucket", centrality.alias("leader"))
    )
    with_leader = join_bucket_aggregate(with_leader, "leader", F.min("leader"))
    with_leader = materialize_and_release_shuffles(
        with_leader.withColumn("leader", F.min("leader").over(text_window))
    )
    with_leader = join_bucket_aggregate(with_leader, "leader", F.min("leader"))
    leader_id = col("leader.text_id")
    assignments = with_leader.select(
        explode(array("text_id", leader_id)).alias("text_id"), leader_id.alias("id")
    )
    return assignments.groupBy("text_id").agg(collect_set("id").alias("leaders"))


def _verify_candidates(
    texts: DataFrame, pools: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges spanning the clusters found by exact similarity within each candidate pool."""
    load = greatest(
        octet_length("text") / similarity.tile_bytes, lit(1 / _MAX_TILE_TEXTS)
    )
    candidates = (
        texts.join(pools, "text_id").withColumn("text", sanitize_text()).distinct()
    )
    candidates = materialize_and_release_shuffles(
        candidates.withColumn("load", load)
    ).withColumn("leader", explode("leaders"))

    def count_partitions(rows: DataFrame, count_col: str) -> DataFrame:
        """Return the number of partitions needed for each pool's `rows`."""
        return rows.groupBy("leader").agg(ceil(F.sum("load")).alias(count_col))

    def assign_partitions(count_col: str) -> Column:
        hash_partition = array(pmod("text_id", count_col))
        return explode(
            when(col("text_id") == col("leader"), list_partitions(count_col)).otherwise(
                hash_partition
            )
        )

    def list_partitions(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    split_pools = materialize_and_release_shuffles(
        count_partitions(candidates, "tiles").filter("tiles > 1")
    )
    tiled = candidates.join(split_pools, "leader", "left").fillna({"tiles": 1})
    tiled = tiled.select(
        "leader", "doc_id", "text_id", "text", assign_partitions("tiles").alias("tile")
    )
    tile_matches = materialize_and_release_shuffles(
        _groups_within(tiled, ["leader", "tile"], similarity)
    )
    edges = tile_matches.select("doc_id", "linked_id")

    unmatched = (
        tile_matches.filter("stray")
        .join(split_pools, "leader")
        .drop("linked_id", "stray")
    )
    if unmatched.isEmpty():
        return edges
    split_pool_texts = (
        candidates.join(split_pools, "leader")
        .select("doc_id", "text_id", "text")
        .distinct()
    )
    unmatched = unmatched.distinct().join(
        _filter_by_overlap(split_pool_texts, similarity), "text_id", "left_semi"
    )
    unmatched = materialize_and_release_shuffles(
        candidates.join(unmatched, ["leader", "doc_id", "text_id"])
    )
    partition_counts = materialize_and_release_shuffles(
        count_partitions(unmatched, "parties")
    )
    replicated_tiles = tiled.join(partition_counts, "leader").withColumn(
        "party", explode(list_partitions("parties"))
    )
    probes = unmatched.join(partition_counts, "leader").withColumn(
        "party", assign_partitions("parties")
    )
    probes = probes.withColumn("tile", explode(list_partitions("tiles"))).select(
        *replicated_tiles.columns
    )
    cross_tile_matches = _groups_within(
        replicated_tiles.union(probes), ["leader", "tile", "party"], similarity
    )
    return edges.union(cross_tile_matches.select("doc_id", "linked_id"))


def _groups_within(
    rows: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile by exact similarity and link every text to its cluster's representative.

    The pool leader is always the representative of its own cluster.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        text_ids = tile["text_id"].to_numpy()
        tile = tile.take(np.lexsort((text_ids, text_ids != tile["leader"][0].as_py())))
        shingles = build_weighted_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        members = tile.select(["leader", "doc_id", "text_id"])
        representatives = members.take(
            cluster_by_similarity(shingles, similarity.threshold)
        )
        is_unmatched = pc.not_equal(representatives["text_id"], members["leader"])
        return members.append_column(
            "linked_id", representatives["doc_id"]
        ).append_column("stray", is_unmatched)

    schema = "leader long, doc_id long, text_id long, linked_id long, stray boolean"
    return rows.groupBy(*keys).applyInArrow(cluster_tile, schema)


def _filter_by_overlap(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of texts whose combined overlap with all others could reach the threshold.

    This prunes, in linear time, the many texts that share a bucket only through a common passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], 1 << 20):
                doc_ids, text_ids, text_batch = batch[row_slice].columns
                shingle_ids, weights, lengths = build_weighted_shingles(
                    text_batch, similarity.shingle_words
                )
                row_indices = lengths_to_row_indices(lengths)
                normalized_weights = weights / row_sums(weights, lengths)[row_indices]
                columns = [
                    doc_ids.take(row_indices),
                    text_ids.take(row_indices),
                    shingle_ids.view(np.int64),
                    normalized_weights,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "text_id", "shingle", "share"]
                )

    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "text_id", "share"))
    low_overlap_texts = (
        texts.mapInArrow(
            explode_shingles, "doc_id long, text_id long, shingle long, share double"
        )
        .groupBy("shingle")
        .agg(*min_exprs, count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id", "text_id")
        .agg(F.sum("share").alias("unique_share"))
        .filter(col("unique_share") > 1 - similarity.threshold + 1e-9)
    )
    return texts.join(low_overlap_texts, ["doc_id", "text_id"], "left_anti").select(
        "text_id"
    )
