"""Depth-first ordering of reply trees of any size and depth.

Small forests, identified by node count, are collected into one row and traversed locally. Larger
forests get the same order from a distributed Euler tour, which enters and exits every node once.
Each step points to its predecessor, and pointer jumping counts the preceding entry steps in a
logarithmic number of joins, each with at most one row per join key.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from turnout.common.ranking import with_global_row_number
from turnout.common.skew import broadcast_if_small, skew_join
from turnout.common.storage import materialize_with_size
from turnout.llm.tables import store

MAX_COLLECTED_NODES = 256

_VISITS_TYPE = "array<struct<node: bigint, position: bigint, depth: bigint>>"


def _traverse_forest(nodes: list[dict]) -> list[tuple[int, int, int]]:
    """Return ``(node, position, depth)`` for one forest. ``nodes`` must be sorted descending."""
    children = defaultdict(list)
    for row in nodes:
        children[row["parent"]].append(row["node"])
    stack = [(root, 0) for root in children[None]]
    visits = []
    while stack:
        node, depth = stack.pop()
        visits.append((node, len(visits), depth))
        stack.extend((child, depth + 1) for child in children[node])
    return visits


def _order_by_local_dfs(nodes: DataFrame) -> DataFrame:
    visits_type = to_arrow_type(DataType.fromDDL(_VISITS_TYPE))

    @F.arrow_udf(_VISITS_TYPE)
    def traverse(forests: pa.Array) -> pa.Array:
        return pa.array(
            (_traverse_forest(forest.as_py()) for forest in forests), visits_type
        )

    forest = F.sort_array(F.collect_list(F.struct("node", "parent")), asc=False)
    return (
        nodes.groupBy("group")
        .agg(forest.alias("forest"))
        .select(F.inline(traverse("forest")))
    )


def _entry_step(node_col: str) -> Column:
    return F.col(node_col) * 2


def _exit_step(node_col: str) -> Column:
    return F.col(node_col) * 2 + 1


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return ``(step, back, n_entries, n_steps, length)``, where ``back`` is the previous step."""
    numbered = with_global_row_number(nodes, ["group", "parent", "node"], "number")
    prev_siblings = numbered.select(
        "group",
        "parent",
        (F.col("number") + 1).alias("number"),
        F.col("node").alias("elder"),
    )
    last_children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.max(nodes["node"]).alias("last_child")
    )
    linked = skew_join(numbered, prev_siblings, ["group", "parent", "number"], "left")
    linked = linked.join(last_children, "node", "left")
    steps = F.create_map(
        _entry_step("node"),
        F.coalesce(_exit_step("elder"), _entry_step("parent")),
        _exit_step("node"),
        F.coalesce(_exit_step("last_child"), _entry_step("node")),
    )
    return linked.select("length", F.explode(steps).alias("step", "back")).withColumns(
        {"n_entries": 1 - F.pmod("step", F.lit(2)), "n_steps": F.lit(1).cast("bigint")}
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: add each target's counts and copy its pointer."""
    predecessors = steps.select(
        F.col("step").alias("target"),
        F.struct("back", "n_entries", "n_steps").alias("earlier"),
    )
    # Steps that have reached the start join to themselves to avoid skew on a null join key.
    joined = steps.withColumn("target", F.coalesce("back", "step")).join(
        predecessors, "target"
    )
    has_prev = F.col("back").isNotNull().cast("int")
    return joined.select(
        "length",
        "step",
        "earlier.back",
        *(
            (F.col(c) + has_prev * F.col(f"earlier.{c}")).alias(c)
            for c in ("n_entries", "n_steps")
        ),
    )


def _order_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Compute the depth-first order. Each node must carry the ``length`` of its group's tour."""
    nodes = store(nodes)
    (max_length,) = nodes.agg(F.max("length")).first()
    steps = store(_build_euler_tour(nodes))
    finished = []
    jump_distance = 1
    while jump_distance < max_length:
        finished.append(steps.where(F.col("length") <= jump_distance))
        steps = store(_jump_pointers(steps.where(F.col("length") > jump_distance)))
        jump_distance *= 2
    entry_steps = reduce(DataFrame.union, finished, steps).where(
        F.pmod("step", F.lit(2)) == 0
    )
    return entry_steps.select(
        F.expr("step div 2").alias("node"),
        (F.col("n_entries") - 1).alias("position"),
        (F.col("n_entries") * 2 - F.col("n_steps") - 1).alias("depth"),
    )


def depth_first_order(
    nodes: DataFrame, max_collected: int = MAX_COLLECTED_NODES
) -> DataFrame:
    """Return ``(node, position, depth)`` for the forests given as ``(group, node, parent)`` rows.

    Nodes are distinct integers, and a root's parent is null. Position and depth are zero-based,
    and positions restart in each group. Roots and siblings are visited in ascending order.
    ``max_collected`` limits the nodes collected into one row; it affects the plan, not the result.
    """
    sizes = nodes.groupBy("group").count().where(F.col("count") > max_collected)
    large_groups, n_bytes = materialize_with_size(
        sizes.select("group", F.expr("count * 2 AS length"))
    )
    if not n_bytes:
        return _order_by_local_dfs(nodes)
    large_groups = broadcast_if_small(large_groups, n_bytes)
    local_order = _order_by_local_dfs(
        skew_join(nodes, large_groups, "group", "left_anti")
    )
    return local_order.union(
        _order_by_pointer_jumping(skew_join(nodes, large_groups, "group"))
    )
