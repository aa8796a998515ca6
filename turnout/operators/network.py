"""Graph algorithms on the bipartite graph of people and the events they attend.

There are no person-to-person edges, so a large event costs only one edge per attendee.
Iterative algorithms checkpoint their state to shared storage; the driver sees only its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import (
    materialize,
    materialize_with_count,
    materialize_with_size,
    materialize_table,
)
from turnout.operators.audiences import distinct_visits

NODE_KEY = ["kind", "node_id"]

_CHECKPOINT_INTERVAL = 5


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the degree of each person and event in ``edges`` as ``(kind, node_id, n_links)``."""
    endpoints = F.create_map(F.lit("person"), "id", F.lit("event"), "event_id")
    nodes = edges.select(F.explode(endpoints).alias(*NODE_KEY))
    return nodes.groupBy(*NODE_KEY).agg(F.count("*").alias("n_links"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = skew_join(df, labels.toDF(node_col, "_label"), node_col, "left")
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _contraction_step(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``(node, label)`` mapping for one round of graph contraction.

    The label is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour,
    whichever has the lower hash.
    """

    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col), F.col(node_col).alias("node")
        )

    directed_edges = edges.select(
        F.explode(F.create_map("a", "b", "b", "a")).alias("node", "other")
    )
    min_neighbours = directed_edges.groupBy("node").agg(
        F.min(hash_node("other"))["node"].alias("first")
    )
    two_hops = skew_join(
        min_neighbours, min_neighbours.toDF("first", "second"), "first"
    )
    label = F.least(hash_node("first"), hash_node("second"))["node"]
    return materialize(two_hops.select("node", label.alias("label")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the nodes of edges ``(a, b)``, with one label per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020) with a two-hop lookahead so
    that a hub and all its leaves merge in one iteration. Merging nodes that share a label shrinks
    the graph by a constant factor, so even a long path takes a logarithmic number of iterations.
    """
    label_maps: list[DataFrame] = []
    while True:
        edges = edges.filter(F.col("a") != F.col("b"))
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize_table(edges.distinct())
        if label_maps and edges.isEmpty():
            return reduce(
                lambda acc, labels: _relabel(labels, "label", acc), label_maps[::-1]
            )
        label_maps.append(_contraction_step(edges, seed=len(label_maps)))
        edges = _relabel(_relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])


def attendee_components(attendance: DataFrame) -> DataFrame:
    """Return each person's ``component`` (its smallest person id) with person and event counts."""
    edges = materialize(distinct_visits(attendance))
    # Linking each event to each attendee's minimum event id gives a much smaller event-only graph.
    min_events = materialize(edges.groupBy("id").agg(F.min("event_id").alias("label")))
    event_edges = (
        skew_join(edges, min_events, "id").select("event_id", "label").toDF("a", "b")
    )
    labels = materialize(connected_components(event_edges))

    people = materialize(_relabel(min_events, "label", labels))
    events = _relabel(
        edges.select(F.col("event_id").alias("label")).distinct(), "label", labels
    )
    components = (
        people.groupBy("label")
        .agg(F.min("id").alias("component"), F.count("*").alias("n_people"))
        .join(events.groupBy("label").agg(F.count("*").alias("n_events")), "label")
    )
    return skew_join(people, components, "label").drop("label")


def attendee_influence(
    attendance: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's and event's PageRank ``score`` after ``steps`` iterations.

    The scores sum to 1.
    """
    edges = materialize(distinct_visits(attendance))
    # Index the nodes once so that each iteration shuffles integers instead of string ids.
    nodes = _compute_degrees(edges).withColumn("node", F.monotonically_increasing_id())
    nodes, n_nodes = materialize_with_count(nodes)
    uniform_score = 1 / max(n_nodes, 1)

    def get_node_index(kind: str, key_col: str) -> DataFrame:
        kind_nodes = nodes.filter(F.col("kind") == kind)
        return kind_nodes.select(
            F.col("node_id").alias(key_col), F.struct("node", "n_links").alias(kind)
        )

    indexed_edges = skew_join(edges, get_node_index("person", "id"), "id")
    indexed_edges = skew_join(
        indexed_edges, get_node_index("event", "event_id"), "event_id"
    )
    edge_structs = [
        F.struct(
            f"{source}.node",
            f"{source}.n_links",
            F.col(f"{target}.node").alias("target"),
        )
        for source, target in (("person", "event"), ("event", "person"))
    ]
    directed_edges = materialize_table(
        indexed_edges.select(F.inline(F.array(*edge_structs)))
    )

    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") / F.col("n_links")
    )
    for step in range(1, steps + 1):
        contributions = skew_join(directed_edges, scores, "node")
        scores = contributions.groupBy(F.col("target").alias("node")).agg(
            score.alias("score")
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").drop("node")


def attendance_core(
    attendance: DataFrame, min_events: int = 3, min_people: int = 5
) -> DataFrame:
    """Find the bipartite core: the largest subgraph in which every node meets its minimum degree.

    Nodes below their minimum degree are pruned iteratively until none remain. The edges are
    materialized once, and each iteration only subtracts the pruned nodes' edges from a degree
    table. After the first iterations the pruned nodes are few enough to broadcast, which also
    avoids shuffling the edges.
    """
    edges = materialize_table(distinct_visits(attendance))
    endpoints = [F.struct(F.lit("person"), "id"), F.struct(F.lit("event"), "event_id")]
    endpoints = [
        endpoint.cast("struct<kind: string, node_id: string>") for endpoint in endpoints
    ]
    directed_edges = edges.select(
        F.explode(F.create_map(*endpoints, *endpoints[::-1])).alias("node", "other")
    )
    min_degree = F.when(F.col("kind") == "person", min_events).otherwise(min_people)
    should_prune = F.col("n_links") < min_degree

    degrees, pruned_size = materialize_with_size(_compute_degrees(edges), should_prune)
    while pruned_size:
        pruned_nodes = broadcast_if_small(
            degrees.filter(should_prune).select(*NODE_KEY), pruned_size
        )
        pruned_edges = skew_join(
            directed_edges.select("node.*", "other"),
            pruned_nodes,
            NODE_KEY,
            "left_semi",
        )
        degree_deltas = pruned_edges.select("other.*", F.lit(-1).alias("n_links"))
        grouped = degrees.filter(~should_prune).union(degree_deltas).groupBy(*NODE_KEY)
        # Drop pruned nodes (only negative deltas) and isolated nodes (no edges left to subtract).
        remaining = grouped.agg(F.sum("n_links").alias("n_links")).filter(
            F.col("n_links") > 0
        )
        degrees, pruned_size = materialize_with_size(remaining, should_prune)
    return degrees


def attendee_reach(sources: DataFrame, attendance: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over shared events.

    Returns each reachable person's minimum ``hops`` from any source ``id``, and the nearest source.
    """
    edges = materialize(distinct_visits(attendance))

    def expand_frontier(nodes: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        min_source_id = F.min("source_id").alias("source_id")
        return skew_join(edges, nodes, src_col).groupBy(dst_col).agg(min_source_id)

    initial_frontier = (
        sources.select("id", F.col("id").alias("source_id")).dropna().distinct()
    )
    frontier, size = materialize_with_size(initial_frontier)
    levels = [frontier]
    while size:
        events = broadcast_if_small(
            expand_frontier(broadcast_if_small(frontier, size), "id", "event_id")
        )
        # The graph is undirected, so any revisited person is in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        next_frontier = expand_frontier(events, "event_id", "id").join(
            visited, "id", "left_anti"
        )
        frontier, size = materialize_with_size(next_frontier)
        levels.append(frontier)
    distances = [
        level.select("id", F.lit(hops).alias("hops"), "source_id")
        for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, distances)
