"""Graph analysis of table and entity relationships: reachability, connected components and load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from modelyard.operators import graphs
from modelyard.operators.dependencies import dependency_levels
from modelyard.operators.entities import business_links
from modelyard.operators.grain import ENTITY_KEY, MODEL_KEY
from modelyard.operators.joins import lookup
from modelyard.scratch import checkpoint


def reachability(links: DataFrame) -> DataFrame:
    """Return the tables reachable from each table in its model. Multiple shortest paths indicate an ambiguous filter."""
    edges = business_links(links).selectExpr(
        *MODEL_KEY, "from_table AS source", "to_table AS target"
    )
    return graphs.shortest_paths(edges, MODEL_KEY, count_paths=True).selectExpr(
        *MODEL_KEY,
        "source AS from_table",
        "target AS to_table",
        "hops",
        "n_paths AS n_shortest_paths",
    )


def subject_groups(entities: DataFrame, links: DataFrame) -> DataFrame:
    """Group each area's entities into connected components, each named after its first entity in sort order."""
    nodes, edges = _entity_graph(entities, links)
    components = graphs.connected_components(edges, ["area"])
    grouped = _label_groups(nodes, components.withColumnRenamed("component", "label"))
    return grouped.selectExpr(*ENTITY_KEY, "lowest AS group_entity", "group_size")


def load_order(entities: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each entity a load level in topological order, parents first. Entities in a cycle load as one group."""
    nodes, edges = _entity_graph(entities, links)
    levels = checkpoint(dependency_levels(edges, ["area"]))
    grouped = _label_groups(nodes, levels.withColumnRenamed("cycle", "label"))
    return grouped.selectExpr(
        *ENTITY_KEY,
        "lowest AS load_group",
        "group_size",
        "coalesce(level, 0) AS load_level",
    )


def _entity_graph(entities: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each area's distinct entities as nodes and the business links between them as edges."""
    nodes = entities.select(*ENTITY_KEY).distinct()
    edges = (
        business_links(links)
        .selectExpr("area", "from_entity AS source", "to_entity AS target")
        .distinct()
    )
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            nodes.withColumnRenamed("entity", endpoint),
            ["area", endpoint],
            "left_semi",
        )
    return nodes, edges


def _label_groups(nodes: DataFrame, node_labels: DataFrame) -> DataFrame:
    """Add the ``lowest`` entity and the size of its group to each node. Unlabelled nodes form singleton groups."""
    groups = node_labels.groupBy("area", "label").agg(
        F.min("node").alias("lowest"), count("*").alias("group_size")
    )
    members = lookup(node_labels, groups, ["area", "label"]).withColumnRenamed(
        "node", "entity"
    )
    return nodes.join(members, list(ENTITY_KEY), "left").withColumns(
        {
            "lowest": coalesce("lowest", "entity"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
