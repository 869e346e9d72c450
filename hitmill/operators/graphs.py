"""Iterative graph algorithms over edges with a `source` and a `target`.

Each step joins node values to their edges and aggregates them by target. Several steps run as one
query, which shuffles the edges once, before the values are materialized to shared storage. Skew
from high-degree nodes is handled by partial aggregation and Spark's skew join optimization.

A broadcast collects a whole table in one process, so step results are never broadcast. Algorithms
that repeatedly query the same graph also avoid broadcasting materialized tables, however small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.session import session_settings
from hitmill.workspace import drop_scratch_tables, materialize

_STEPS_PER_QUERY = 8
_STEP_SETTINGS = {
    # Values below the threshold would otherwise be collected and rebroadcast at every step.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # A few values fan out to many edges, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let all steps reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node` over edges weighted by `weight`.

    Iteration stops when no score's relative change in a step exceeds `tolerance`. Nodes are
    assigned numeric IDs to avoid shuffling and comparing names at every step.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    nodes = materialize(
        edges.select(F.col("source").alias("node"), "weight")
        .unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("number", F.monotonically_increasing_id())
    ).hint("merge")
    transition_edges = materialize(_build_transition_edges(nodes, edges))

    inflow = F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0))
    score = (1 - damping + damping * inflow).alias("score")
    previous_score = F.max(F.when(F.col("share").isNull(), F.col("score"))).alias(
        "earlier"
    )
    max_delta_expr = F.max(F.abs(F.col("earlier") / F.col("score") - 1))
    real_node_score = F.when(F.col("node").isNotNull(), F.col("score"))

    initial_scores = transition_edges.filter(F.col("share").isNull()).select(
        F.col("source").alias("node"), F.lit(1.0).alias("score")
    )
    for scores in _propagate(
        initial_scores, transition_edges.hint("merge"), score, previous_score
    ):
        max_delta, total_score = scores.agg(
            max_delta_expr, F.sum(real_node_score)
        ).first()
        if max_delta <= tolerance:
            break
    drop_scratch_tables(edges, transition_edges)
    scored_nodes = nodes.join(scores.withColumnRenamed("node", "number"), "number")
    return scored_nodes.select("node", (F.col("score") / total_score).alias("score"))


def breadth_first_search(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `roots`, with its `depth` and smallest predecessor, `via`.

    Each step expands only the frontier. Edges into visited nodes are pruned after each query, so
    a long chain does not repeatedly process the visited part of the graph.
    """
    edges = edges.select("source", "target")
    remaining_edges = materialize(
        edges.union(
            _build_self_loops(edges.select(F.col("target").alias("node")).distinct())
        )
    )
    null_parent = F.lit(None).cast(roots.schema["node"].dataType).alias("via")
    batches = [
        materialize(
            roots.select("node", F.lit(0).alias("depth"), null_parent).distinct()
        )
    ]

    is_hop = F.col("source") != F.col("target")
    candidate = F.struct(
        (F.col("depth") + 1).alias("depth"), F.col("source").alias("via")
    )
    best = F.min(F.when(is_hop, candidate).otherwise(F.struct("depth", "via")))
    for level in count(0, _STEPS_PER_QUERY):
        visited = batches[-1].filter(F.col("depth") == level)
        if visited.isEmpty():
            break
        previous_edges = remaining_edges
        remaining_edges = materialize(
            previous_edges.join(
                batches[-1], F.col("target") == F.col("node"), "left_anti"
            )
        )
        drop_scratch_tables(previous_edges)
        for frontier_depth in range(level, level + _STEPS_PER_QUERY):
            condition = _source_join_condition() & (
                ~is_hop | (F.col("depth") == frontier_depth)
            )
            messages = remaining_edges.hint("merge").join(visited, condition)
            visited = _aggregate_by_target(
                messages, best["depth"].alias("depth"), best["via"].alias("via")
            )
        with session_settings(edges.sparkSession, _STEP_SETTINGS):
            batches.append(materialize(visited))

    depths = materialize(reduce(DataFrame.unionByName, batches))
    drop_scratch_tables(remaining_edges, *batches)
    return depths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` connected to another with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2018): each node merges into the node
    with the smallest hash within a few hops. This shrinks the graph by a constant factor, so even a
    long chain takes O(log n) iterations, which together cost little more than the first.
    """
    label_maps, stale_tables = [], []
    for seed in count():
        edges = materialize(_symmetrize_edges(edges))
        drop_scratch_tables(*stale_tables)
        stale_tables = [edges]
        if label_maps and edges.isEmpty():
            break
        node = F.col("source").alias("node")
        hashed_nodes = edges.filter(F.col("source") == F.col("target")).select(
            node,
            F.struct(F.xxhash64(F.lit(seed), "source").alias("hash"), node).alias(
                "leader"
            ),
        )
        leaders = next(_propagate(hashed_nodes, edges, F.min("leader").alias("leader")))
        label_maps.append(
            leaders.select("node", F.col("leader.node").alias("component"))
        )
        edges = _relabel(
            _relabel(edges, "source", label_maps[-1]), "target", label_maps[-1]
        )

    labels = label_maps.pop()
    while label_maps:
        labels = _relabel(label_maps.pop(), "component", labels)
    return labels


def _propagate(
    values: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> Iterator[DataFrame]:
    """Propagate values along edges indefinitely. Each yielded result invalidates the prior one."""
    stale_tables = []
    while True:
        for _ in range(_STEPS_PER_QUERY):
            values = _aggregate_by_target(
                edges.join(values, _source_join_condition()), *agg_exprs
            )
        with session_settings(edges.sparkSession, _STEP_SETTINGS):
            values = materialize(values)
        drop_scratch_tables(*stale_tables)
        stale_tables = [values]
        yield values


def _source_join_condition() -> Column:
    # The null-safe join key also forces a separate shuffle of the values, which Spark needs in
    # order to split the skewed partitions of high-degree nodes.
    return F.col("source").eqNullSafe(F.col("node"))


def _aggregate_by_target(messages: DataFrame, *agg_exprs: Column) -> DataFrame:
    return messages.groupBy(F.col("target").alias("node")).agg(*agg_exprs)


def _build_self_loops(nodes: DataFrame) -> DataFrame:
    """Build a self-loop for each node so that it retains its value between steps."""
    return nodes.select(F.col("node").alias("source"), F.col("node").alias("target"))


def _build_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build edges between node IDs with transition probability `share`, plus null-share self-loops.

    Dangling nodes link to a virtual null node that links to all others. It adds the same amount to
    every score, which preserves their proportions and avoids summing dangling scores at each step.
    """
    sources = nodes.select(
        F.col("node").alias("source"), F.col("number").alias("start"), "outflow"
    )
    targets = nodes.select(F.col("node").alias("target"), F.col("number").alias("end"))
    indexed_edges = edges.join(sources, "source").join(targets, "target")

    node_id, virtual_id = F.col("number"), F.lit(None)
    virtual_node = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_id.alias("node")
    )
    return (
        indexed_edges.select("start", "end", F.col("weight") / F.col("outflow"))
        .union(
            nodes.filter(F.col("outflow").isNull()).select(
                node_id, virtual_id, F.lit(1.0)
            )
        )
        .union(nodes.select(virtual_id, node_id, F.lit(1 / max(nodes.count(), 1))))
        .toDF("source", "target", "share")
        .unionByName(
            _build_self_loops(virtual_node.union(nodes.select(node_id))),
            allowMissingColumns=True,
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between distinct nodes in both directions, plus a self-loop per endpoint."""
    endpoints = F.array("source", "target")
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.explode(endpoints).alias("source"), F.explode(endpoints).alias("target")
        )
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `labels`, keeping unmatched nodes."""
    return (
        df.join(
            labels.select("node", "component").toDF(column, "_label"), column, "left"
        )
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
