"""Iterative graph algorithms implemented as joins and aggregations.

Each loop chains a few steps into one plan and then materializes its state. This truncates the
lineage, so recovery from executor loss starts at the last checkpoint rather than from scratch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from airledger.session import materialize

_STEPS_PER_CHECKPOINT = 4
_PAGE_RANK_STEPS_PER_CHECKPOINT = 10


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow `successor` edges in an acyclic graph to find each `node`'s terminal node, as `end`.

    Pointer jumping doubles the distance covered on each pass, so even long chains need few passes.
    """
    pointers = materialize(
        edges.selectExpr("node", "successor AS end", "true AS moved")
    )
    while not pointers.filter("moved").isEmpty():
        for _ in range(2):
            next_pointers = pointers.selectExpr("node AS end", "end AS further")
            pointers = pointers.join(next_pointers, "end", "left").selectExpr(
                "node", "coalesce(further, end) AS end", "further IS NOT NULL AS moved"
            )
        pointers = materialize(pointers)
    return pointers.drop("moved")


def find_min_temporal_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nodes reachable from each `graph`'s source via edges of strictly increasing `time`.

    `edges` has graph, node, target and time; `sources` has graph and node. The result has graph,
    node and `hops`, the minimum length of any such path. A longer path that arrives earlier can
    make more outgoing edges usable, so the state tracks both minimum hops and earliest arrival.
    """
    state = sources.selectExpr(
        "graph", "node", "0 AS hops", "-2147483648 AS since", "0 AS changed"
    )
    step = 0
    while True:
        for step in range(step + 1, step + 1 + _STEPS_PER_CHECKPOINT):
            state = _relax_edges(state, edges, step)
        state = materialize(state)
        if state.filter(col("changed") == step).isEmpty():
            return state.select("graph", "node", "hops")


def _relax_edges(state: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Relax the outgoing edges of nodes updated in the previous step and merge into the state."""
    out_edges = edges.selectExpr("graph AS on_graph", "node AS start", "target", "time")
    join_condition = (
        f"graph = on_graph AND node = start AND changed = {step - 1} AND time > since"
    )
    current_row = "struct(node, hops, since, changed, CAST(NULL AS int) AS offer)"
    candidate_row = f"struct(target, {step}, CAST(NULL AS int), CAST(NULL AS int), CAST(time AS int))"
    row_type = "struct<node: bigint, hops: int, since: int, changed: int, offer: int>"
    return (
        state.join(out_edges, expr(join_condition), "left")
        .selectExpr(
            "graph",
            f"inline(array(CAST({current_row} AS {row_type}), CAST({candidate_row} AS {row_type})))",
        )
        .filter("node IS NOT NULL")
        .groupBy("graph", "node")
        .agg(
            *(F.min(name).alias(name) for name in ("hops", "since", "changed", "offer"))
        )
        .selectExpr(
            "graph",
            "node",
            "hops",
            "least(since, offer) AS since",
            f"if(since IS NULL OR offer < since, {step}, changed) AS changed",
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from edges (node, target, weight > 0). Scores sum to 1.

    Dangling nodes distribute their score uniformly. Dangling and teleport mass are routed through
    a virtual null node that links to every node. Each iteration is then one join and one sum, needs
    no global total and conserves mass, so convergence follows the graph's mixing rate rather than
    the damping factor. Iteration stops when the L1 change falls below `tolerance`. Both inputs are
    read repeatedly and should be materialized.
    """
    node_count = nodes.count()
    scores = nodes.select("node", lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    damped_edges = edges.join(out_weights, "node").selectExpr(
        "node", "target", f"{damping}d * weight / total"
    )
    # The null node has a 1/3 self-loop; without it, scores could oscillate indefinitely.
    teleport_edges = nodes.join(out_weights, "node", "left").selectExpr(
        f"""stack(2, node, NULL, if(total IS NULL, 1d, 1 - {damping}d),
            NULL, node, 2d / (3 * {node_count}L))"""
    )
    self_loop = nodes.sparkSession.sql("SELECT NULL, NULL, 1d / 3")
    transitions = materialize(
        damped_edges.union(teleport_edges)
        .union(self_loop)
        .toDF("start", "target", "share")
    )

    def propagate_scores(current_scores: DataFrame) -> DataFrame:
        """Run one iteration. Iterations in the same plan reuse one exchange of the transitions."""
        contributions = current_scores.join(transitions, expr("node <=> start"))
        return contributions.groupBy(expr("target AS node")).agg(
            expr("sum(score * share) AS score")
        )

    residual = float("inf")
    while residual >= tolerance:
        for _ in range(_PAGE_RANK_STEPS_PER_CHECKPOINT):
            scores = propagate_scores(scores)
        scores = materialize(scores)
        deltas = (
            propagate_scores(scores)
            .union(scores.selectExpr("node", "-score"))
            .groupBy("node")
        )
        (residual,) = (
            deltas.agg(expr("abs(sum(score)) AS moved")).agg(F.sum("moved")).first()
        )
    scores = scores.filter("node IS NOT NULL")
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )
