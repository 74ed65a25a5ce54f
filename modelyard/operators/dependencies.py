"""Topologically sort directed graphs, grouping cycles into strongly connected components (SCCs).

Edges are ``scope..., source, target`` rows, where the source depends on the target. All graphs are processed
together using joins. The SCC and longest-path searches use pointer jumping, so deep graphs need few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, lit, struct

from modelyard.operators.frames import top_n_per_key, union_all
from modelyard.operators.joins import lookup
from modelyard.scratch import checkpoint, iterate, materialize

# Paths are only extended through nodes with at most this many outgoing paths. Higher fan-out would cause
# row explosion, so extension is deferred until enough of the node's paths have terminated.
MAX_BRANCHES = 3


def dependency_levels(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the ``cycle`` and ``level`` of every ``node`` with an edge to or from another node.

    ``cycle`` identifies the node's SCC by the name of one member; a node outside any cycle uses its own name.
    ``level`` is 0 if the SCC has no external dependencies, otherwise one more than their maximum level.
    """
    edges = materialize(
        edges.filter("source != target").select(*scope, "source", "target").distinct()
    )
    nodes = edges.selectExpr(*scope, "explode(array(source, target)) AS node")
    components = materialize(
        union_all([nodes.withColumn("cycle", lit(None)), *_find_cycles(edges, scope)])
        .groupBy(*scope, "node")
        .agg(expr("coalesce(max(cycle), node) AS cycle"))
    )
    condensed_edges = _label_endpoints(edges, components, scope, "cycle").selectExpr(
        *scope, "source_cycle AS source", "target_cycle AS target"
    )
    levels = _longest_paths(
        condensed_edges.filter("source != target").distinct(), scope
    ).withColumnRenamed("source", "cycle")
    return lookup(components, levels, [*scope, "cycle"]).fillna(0, ["level"])


def _find_cycles(edges: DataFrame, scope: Sequence[str]) -> Iterator[DataFrame]:
    """Yield DataFrames of ``node, cycle`` rows until every node on a cycle is assigned to an SCC.

    Nodes in an SCC share the same minimum forward-reachable and backward-reachable node. Nodes for which
    the two are equal form that node's SCC. An edge whose endpoints have different labels cannot be on a cycle,
    so each pass also splits the remaining graph into subgraphs that the next pass searches in parallel.
    """
    while not (edges := materialize(_trim(edges, scope))).isEmpty():
        min_reachable = checkpoint(_min_reachable_nodes(edges, scope))
        yield min_reachable.filter("firsts.down = firsts.up").selectExpr(
            *scope, "node", "firsts.up.node AS cycle"
        )
        is_unresolved = (
            "source_firsts = target_firsts AND source_firsts.down != source_firsts.up"
        )
        edges = (
            _label_endpoints(edges, min_reachable, scope, "firsts")
            .filter(is_unresolved)
            .select(*scope, "source", "target")
        )


def _trim(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Prune edges whose source has in-degree 0 or whose target has out-degree 0 (nearly all edges in a star schema)."""
    with_incoming = edges.selectExpr(*scope, "target AS source").distinct()
    with_outgoing = edges.selectExpr(*scope, "source AS target").distinct()
    return lookup(
        lookup(edges, with_incoming, [*scope, "source"], "left_semi"),
        with_outgoing,
        [*scope, "target"],
        "left_semi",
    )


def _min_reachable_nodes(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return ``firsts`` for each node: the lowest-hash node reachable forward (``down``) and backward (``up``)."""
    bidirectional_edges = edges.selectExpr(
        *scope,
        "stack(2, true, target, source, false, source, target) AS (down, node, heir)",
    )
    state_key = [*scope, "down", "node"]

    def propagate_labels(state: DataFrame, _: int) -> DataFrame:
        active_edges = lookup(
            bidirectional_edges, state.filter("improved"), state_key, "inner"
        )
        messages = active_edges.selectExpr(*scope, "down", "heir AS node", "first")
        # Pointer jumping: anything reachable from a node's current minimum is also reachable from the node.
        via_labels = state.selectExpr(*scope, "down", "node AS via", "first")
        transitive_labels = lookup(
            state.selectExpr(*state_key, "first.node AS via"),
            via_labels,
            [*scope, "down", "via"],
            "inner",
        )
        return (
            union_all(
                [messages, transitive_labels, state.withColumn("held", col("first"))]
            )
            .groupBy(*state_key)
            .agg(
                F.min("first").alias("first"),
                expr("min(first) < min(held) AS improved"),
            )
        )

    nodes = bidirectional_edges.selectExpr(
        *scope, "down", "explode(array(node, heir)) AS node"
    ).distinct()
    initial_state = nodes.selectExpr(
        "*", "struct(xxhash64(node) AS rank, node) AS first", "true AS improved"
    )
    min_labels_expr = "struct(min(if(down, first, NULL)) AS down, min(if(down, NULL, first)) AS up) AS firsts"
    return (
        iterate(initial_state, propagate_labels, count_if("improved"))
        .groupBy(*scope, "node")
        .agg(expr(min_labels_expr))
    )


def _longest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the longest path length from each ``source`` in a DAG as its ``level``.

    Each state row is the longest known path from a source to a target; the target is null once the path terminates.
    Each iteration appends the target's outgoing paths, doubling path lengths along a chain.
    """

    def extend_paths(paths: DataFrame, _: int) -> DataFrame:
        outgoing_paths = (
            top_n_per_key(paths, [*scope, "source"], ["target"], limit=MAX_BRANCHES + 1)
            .groupBy(*scope, col("source").alias("via"))
            .agg(collect_list(struct("target", "level")).alias("onward"))
        )
        fallback_step = (
            "array(struct(if(onward IS NULL, NULL, via) AS target, 0 AS level))"
        )
        active_paths = paths.filter("target IS NOT NULL").withColumnRenamed(
            "target", "via"
        )
        return (
            lookup(active_paths, outgoing_paths, [*scope, "via"])
            .selectExpr(
                "*",
                f"explode(if(array_size(onward) <= {MAX_BRANCHES}, onward, {fallback_step})) AS step",
            )
            .selectExpr(*scope, "source", "step.target", "level + step.level AS level")
            .unionByName(paths.filter("target IS NULL"))
            .groupBy(*scope, "source", "target")
            .agg(F.max("level").alias("level"))
        )

    return iterate(
        edges.withColumn("level", lit(1)), extend_paths, count("target")
    ).drop("target")


def _label_endpoints(
    edges: DataFrame, nodes: DataFrame, scope: Sequence[str], label: str
) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            nodes.selectExpr(
                *scope, f"node AS {endpoint}", f"{label} AS {endpoint}_{label}"
            ),
            [*scope, endpoint],
        )
    return edges
