"""Infer primary and foreign keys from names. ``key_checks`` validates them against the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, struct, when

from modelyard import labels
from modelyard.operators.frames import union_all
from modelyard.operators.grain import ATTRIBUTE_KEY, ENTITY_KEY
from modelyard.operators.joins import lookup

_NAMED_AFTER_ENTITY = 0
_NAMED_LIKE_KEY = 1
_ANY_NAME = 3


def key_rank() -> Column:
    """Build a struct that ranks attributes as primary key candidates. The lowest value is the best candidate.

    ``min`` is order-independent, so ranks can be partially aggregated before a shuffle and merged across batches.
    """
    priority = (
        when(
            expr("attribute IN ('id_' || entity, entity || '_id')"), _NAMED_AFTER_ENTITY
        )
        .when(col("is_key_candidate"), _NAMED_LIKE_KEY)
        .otherwise(_ANY_NAME)
    )
    is_untyped = isnull("type_canon").alias("untyped")
    return struct(
        priority.alias("priority"), "attribute", "model", is_untyped, "type_canon"
    )


def describe_key(best_rank: Column) -> list[Column]:
    """Derive ``pk_attribute``, ``pk_type`` and ``pk_confidence`` from the best :func:`key_rank`."""
    priority = best_rank["priority"]
    confidence = when(priority < _ANY_NAME, labels.HIGH).when(
        priority == _ANY_NAME, labels.MEDIUM
    )
    return [
        best_rank["attribute"].alias("pk_attribute"),
        best_rank["type_canon"].alias("pk_type"),
        confidence.alias("pk_confidence"),
    ]


def primary_keys(attributes: DataFrame) -> DataFrame:
    """Infer exactly one primary key for each entity that has attributes, across all models in its area."""
    best_ranks = attributes.groupBy(*ENTITY_KEY).agg(
        F.min(key_rank()).alias("best_rank")
    )
    return best_ranks.select(*ENTITY_KEY, *describe_key(col("best_rank")))


def foreign_key_links(links: DataFrame) -> DataFrame:
    """Return each area's distinct child attributes with the entities they reference."""
    return links.selectExpr(
        "area",
        "from_entity AS entity",
        "from_attribute AS fk_attribute",
        "to_entity AS ref_entity",
    ).distinct()


def foreign_keys(links: DataFrame, pk_df: DataFrame) -> DataFrame:
    """Return one foreign key per distinct link, referencing the parent's inferred key instead of the declared column."""
    children = foreign_key_links(links)
    parents = pk_df.selectExpr("area", "entity AS ref_entity", "pk_attribute AS ref_pk")
    confidence = when(isnull("ref_pk"), labels.MEDIUM).otherwise(labels.HIGH)
    return lookup(children, parents, ["area", "ref_entity"]).select(
        *children.columns, "ref_pk", confidence.alias("fk_confidence")
    )


def flag_keys(attributes: DataFrame, pk_df: DataFrame, fk_df: DataFrame) -> DataFrame:
    """Add ``is_pk`` and ``is_fk`` to every attribute row."""
    key_roles = union_all(
        [
            pk_df.selectExpr(*ENTITY_KEY, "pk_attribute AS attribute", "true AS is_pk"),
            fk_df.selectExpr(*ENTITY_KEY, "fk_attribute AS attribute", "true AS is_fk"),
        ]
    )
    flags = key_roles.groupBy(*ATTRIBUTE_KEY).agg(
        bool_or("is_pk").alias("is_pk"), bool_or("is_fk").alias("is_fk")
    )
    flagged = lookup(attributes, flags, ATTRIBUTE_KEY).fillna(False, ["is_pk", "is_fk"])
    return flagged.selectExpr(*attributes.columns, "is_pk", "is_fk")
