"""Detect duplicate models and entities that should be loaded into the warehouse only once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, greatest, least, length

from modelyard.functions.names import fold_name
from modelyard.operators import set_similarity
from modelyard.operators.grain import ATTRIBUTE_KEY, ENTITY_KEY, MODEL_KEY
from modelyard.operators.joins import lookup, disable_broadcast
from modelyard.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(7, 10)
DUPLICATE_THRESHOLD = Fraction(4, 5)

# Shorter names differ by one character too often for that to indicate a typo.
MIN_NAME_LENGTH = 5


def find_similar_models(
    attributes: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return model pairs, within or across areas, whose attribute set similarity is at least ``threshold``."""
    attribute_sets = set_similarity.distinct_sets(
        attributes, MODEL_KEY, ["entity", "attribute"]
    )
    return set_similarity.find_similar_pairs(attribute_sets, threshold).selectExpr(
        "a.area AS area_a",
        "a.model AS model_a",
        "b.area AS area_b",
        "b.model AS model_b",
        "similarity",
    )


def cluster_duplicate_models(
    attributes: DataFrame, threshold: Fraction = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return each model with the size of its per-area duplicate cluster and the member with the most attributes."""
    # Every token includes the area, so models from different areas never match.
    members = set_similarity.cluster_similar_sets(
        set_similarity.distinct_sets(attributes, MODEL_KEY, ATTRIBUTE_KEY), threshold
    )
    clusters = members.groupBy("family").agg(
        expr("min(struct(-size, model)).model AS keep_model"),
        count("*").alias("family_size"),
    )
    return lookup(members, clusters, ["family"]).selectExpr(
        *MODEL_KEY, "size AS n_attributes", "keep_model", "family_size"
    )


def find_merge_candidates(entities: DataFrame) -> DataFrame:
    """Return pairs of entities in the same area whose normalized names have an edit distance of at most 1."""
    model_counts = entities.groupBy(*ENTITY_KEY).agg(
        count_distinct("model").alias("n_models")
    )
    name_variants = materialize(
        entities.select(*ENTITY_KEY, "table_name")
        .distinct()
        .select(*ENTITY_KEY, fold_name("table_name").alias("name"))
        .filter(length("name") >= MIN_NAME_LENGTH)
        .distinct()
        .join(disable_broadcast(model_counts), list(ENTITY_KEY))
    )
    pairs = _fuzzy_match_names(
        name_variants.groupBy("area", "name").agg(count("*").alias("n_entities"))
    )
    for side in ("one", "other"):
        entities_by_name = name_variants.selectExpr(
            "area", f"name AS {side}_name", f"struct(entity, n_models) AS {side}"
        )
        pairs = lookup(
            pairs,
            disable_broadcast(entities_by_name),
            ["area", f"{side}_name"],
            "inner",
        )
    return (
        pairs.filter("one != other")
        .groupBy(
            "area",
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
        )
        .agg(F.min("distance").alias("distance"))
        .selectExpr(
            "area",
            "a.entity AS entity_a",
            "b.entity AS entity_b",
            "distance",
            "a.n_models AS n_models_a",
            "b.n_models AS n_models_b",
        )
    )


def _fuzzy_match_names(names: DataFrame) -> DataFrame:
    """Return pairs of normalized names at edit distance 1, plus a self-pair for each name shared by multiple entities.

    Each name is expanded into blocking keys by substituting or inserting a wildcard at every position.
    Two distinct names share a key if and only if they are one edit apart. A block holds at most 37 names:
    one per letter or digit, and one with no character at the wildcard position.
    """
    substitutions = "transform(sequence(1, length(name)), at -> overlay(name PLACING '?' FROM at FOR 1))"
    insertions = "transform(sequence(1, length(name) + 1), at -> overlay(name PLACING '?' FROM at FOR 0))"
    name_patterns = names.selectExpr(
        "area", "name", f"explode(concat({substitutions}, {insertions})) AS pattern"
    )
    fuzzy_matches = (
        name_patterns.withColumnRenamed("name", "one_name")
        .join(
            disable_broadcast(name_patterns.withColumnRenamed("name", "other_name")),
            ["area", "pattern"],
        )
        .filter("one_name < other_name")
        .selectExpr("area", "one_name", "other_name", "1 AS distance")
    )
    exact_matches = names.filter("n_entities > 1").selectExpr(
        "area", "name AS one_name", "name AS other_name", "0 AS distance"
    )
    return fuzzy_matches.unionByName(exact_matches)
