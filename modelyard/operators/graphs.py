"""Graph algorithms that run on many graphs at once, one per value of the ``scope_cols`` columns.

Edges are rows of ``scope_cols..., source, target``. The number of iterations is logarithmic in the
graph depth, and no algorithm loads a whole graph into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by

from modelyard.operators.joins import lookup
from modelyard.scratch import iterate


def shortest_paths(
    edges: DataFrame, scope_cols: Sequence[str], count_paths: bool = False
) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target`` other than itself.

    Each iteration doubles the path length covered. Once all paths of up to k hops are known, every longer
    shortest path of up to 2k hops splits uniquely into a prefix of exactly k hops and a known suffix.
    ``count_paths`` adds the number of shortest paths as ``n_paths`` by multiplying prefix and suffix counts.
    """
    pair_key = [*scope_cols, "source", "target"]

    def extend_paths(paths: DataFrame, iteration: int) -> DataFrame:
        prefixes = paths.filter("at_limit").selectExpr(
            *scope_cols, "source", "target AS middle", "hops", "n_paths"
        )
        suffixes = paths.selectExpr(
            *scope_cols,
            "source AS middle",
            "target",
            "hops AS more_hops",
            "n_paths AS n_onward",
        )
        extended = (
            lookup(prefixes, suffixes, [*scope_cols, "middle"], "inner")
            .filter("source != target")
            .selectExpr(
                *pair_key, "hops + more_hops AS hops", "n_paths * n_onward AS n_paths"
            )
        )
        return (
            extended.unionByName(paths.drop("at_limit"))
            .groupBy(*pair_key, "hops")
            .agg(F.sum("n_paths").alias("n_paths"))
            .groupBy(*pair_key)
            .agg(
                F.min("hops").alias("hops"), min_by("n_paths", "hops").alias("n_paths")
            )
            .withColumn("at_limit", col("hops") == 2**iteration)
        )

    # Path counts can grow exponentially. Unless requested, they are initialised to zero so they stay zero.
    distinct_edges = edges.filter("source != target").select(*pair_key).distinct()
    initial_paths = distinct_edges.selectExpr(
        "*", "1 AS hops", f"bigint({count_paths}) AS n_paths", "true AS at_limit"
    )
    paths = iterate(initial_paths, extend_paths, count_if("at_limit"))
    return paths.select(*pair_key, "hops", *(["n_paths"] if count_paths else []))


def connected_components(edges: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` connected to another node with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every node merges
    into the neighbour with the lowest hash, which shrinks the graph by a constant factor regardless of
    topology or node names. Non-edge rows map each original node to its current representative.
    """

    def contract(state: DataFrame, iteration: int) -> DataFrame:
        def hash_node(node_col: str) -> str:
            return f"xxhash64({iteration}, {node_col})"

        min_endpoint = f"if({hash_node('source')} < {hash_node('target')}, source, target) AS neighbour"
        merges = (
            state.filter("is_edge")
            .selectExpr(
                *scope_cols, "explode(array(source, target)) AS node", min_endpoint
            )
            .groupBy(*scope_cols, "node")
            .agg(expr(f"min_by(neighbour, {hash_node('neighbour')}) AS merged"))
        )
        for endpoint in ("source", "target"):
            state = lookup(
                state,
                merges.withColumnsRenamed(
                    {"node": endpoint, "merged": f"new_{endpoint}"}
                ),
                [*scope_cols, endpoint],
            )
        relabelled = state.selectExpr(
            *scope_cols,
            "if(is_edge, new_source, source) AS source",
            "coalesce(new_target, target) AS target",
            "is_edge",
        )
        return relabelled.filter("source != target OR NOT is_edge").distinct()

    stack_expr = (
        "stack(3, source, target, true, source, source, false, target, target, false)"
    )
    initial_state = (
        edges.filter("source != target")
        .selectExpr(*scope_cols, f"{stack_expr} AS (source, target, is_edge)")
        .distinct()
    )
    return iterate(initial_state, contract, count_if("is_edge")).selectExpr(
        *scope_cols, "source AS node", "target AS component"
    )


def find_roots(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return each ``source`` with its root as ``target``. Requires a forest: at most one outgoing edge per node."""

    def jump_pointers(state: DataFrame, _: int) -> DataFrame:
        ancestors = state.selectExpr(
            *scope_cols, "source AS target", "target AS beyond"
        )
        return lookup(state, ancestors, [*scope_cols, "target"]).selectExpr(
            *scope_cols,
            "source",
            "coalesce(beyond, target) AS target",
            "beyond IS NOT NULL AS moved",
        )

    initial_state = edges.selectExpr(*scope_cols, "source", "target", "true AS moved")
    return iterate(initial_state, jump_pointers, count_if("moved")).drop("moved")
