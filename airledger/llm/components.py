"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from airledger.llm.frames import materialize_and_release_shuffles


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's minimum ID, as `parent`.

    Component roots are omitted from the result. Each iteration points nodes at smaller neighbours
    of their neighbours until the graph is a star forest. A path of length n takes about log n
    iterations. Each step uses a min aggregation and a join, so adjacency lists are never collected.
    """
    endpoints = greatest(*pairs_df.columns).alias("node"), least(
        *pairs_df.columns
    ).alias("parent")
    edges_df = materialize_and_release_shuffles(
        pairs_df.select(*endpoints).filter("node != parent").distinct()
    )
    while not _is_star_forest(edges_df):
        # Materialize so Spark can split skewed join partitions caused by high-degree nodes.
        grandparents_df = materialize_and_release_shuffles(
            _min_parent_per_node(edges_df).withColumnRenamed("node", "parent")
        )
        large_star_df = edges_df.join(grandparents_df, "parent", "left")
        large_star_df = large_star_df.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        node_if_min_parent = when(col("parent") == col("lowest"), col("node"))
        small_star_df = large_star_df.join(
            _min_parent_per_node(large_star_df), "node"
        ).select(
            node_if_min_parent.otherwise(col("parent")).alias("node"),
            col("lowest").alias("parent"),
        )
        edges_df = materialize_and_release_shuffles(small_star_df.distinct())
    return edges_df


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter("is_child = 1 AND n > 1").isEmpty()
