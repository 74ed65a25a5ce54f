"""Entity resolution: group entities in an area that represent the same business entity under different names.

Similarity is a weighted combination of three cosine similarities: of names (words and character bigrams, to
tolerate typos), of attributes and of relationships. Attributes and relationships are weighted by inverse
document frequency (IDF) across the corpus, and those present in only one of the two entities lower the score.

An entity can match a higher-ranked one if their names share a word, or if their attributes or relationships
alone are similar enough. It is first scored against its anchors, the top-ranked entity for each of its features,
to get a lower bound. All other candidates that could reach that bound are then scored, and the best is selected.

Entities are identified by numeric surrogate keys, and each pair is scored from two packed vectors. Pairs with
conflicting names are filtered out as they are generated, so a large block sharing a word is never shuffled pairwise.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from modelyard.functions.names import extract_declared_name
from modelyard.functions.text import Text
from modelyard.functions.words import subject_stems
from modelyard.operators import graphs
from modelyard.operators.entities import business_links
from modelyard.operators.frames import top_n_per_key, tagged_union
from modelyard.operators.grain import ENTITY_KEY
from modelyard.operators.joins import fan_out, lookup, disable_broadcast
from modelyard.scratch import materialize, measured

MIN_SIMILARITY = 0.5

# Weight of each feature type in the similarity score. The weights sum to 1.
SIMILARITY_WEIGHTS = {"name": 0.35, "attributes": 0.45, "links": 0.2}

# If either entity has no features of a type, this fraction of the type's weight stays in the denominator.
UNCERTAINTY_PENALTY = 0.15

# A single attribute, such as a name, is weak evidence, so its vector is scaled down to this norm.
SINGLE_ATTRIBUTE_FACTOR = 0.7

# Typo tolerance: the words that differ between two names are allowed one edit per this many characters.
CHARS_PER_EDIT = 3

_STRUCTURAL_FEATURES = ("attributes", "links")

# Both columns hold unique entity IDs. Within an area, the higher-ranked (more widely used) entity has the lower ID.
_PAIR_KEY = ("standing", "rival")


def resolve_entities(
    entities: DataFrame,
    attributes: DataFrame,
    relationships: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each entity with its group's proposed canonical name, ``shared_entity``: the one most models use.

    ``matched_entity`` and ``similarity`` describe the supporting match, and are null for the canonical entity.
    """
    table_name = F.min("table_name")
    words = array_union(
        subject_stems(table_name), regexp_extract_all(table_name, lit(r"\p{L}([0-9]+)"))
    )
    model_counts = entities.groupBy(*ENTITY_KEY).agg(
        count_distinct("model").alias("n_models"), words.alias("words")
    )
    ranked = materialize(model_counts).orderBy(
        "area", desc("n_models"), length("entity"), "entity"
    )
    indexed = ranked.withColumn("standing", monotonically_increasing_id())
    entity_usage, n_entities = measured(indexed, count("*"), materialize)
    relationships = business_links(relationships).filter("from_entity != to_entity")
    relationships = materialize(
        relationships.select(
            "area", "from_entity", "to_entity", "from_column", "to_table"
        )
    )
    features = materialize(
        _extract_features(entities, attributes, relationships).join(
            disable_broadcast(entity_usage), list(ENTITY_KEY), "left"
        )
    )
    profiles = materialize(_build_profiles(features, n_entities))

    def find_matches(candidates: DataFrame, exclude: DataFrame) -> DataFrame:
        pairs = (
            candidates.select(*_PAIR_KEY)
            .distinct()
            .join(disable_broadcast(exclude), list(_PAIR_KEY), "left_anti")
        )
        return _score_pairs(pairs, profiles).filter(col("similarity") >= min_similarity)

    def select_best_matches(scored: DataFrame) -> DataFrame:
        return materialize(
            top_n_per_key(scored, ["standing"], [desc("similarity"), "matched_entity"])
        )

    # Exclude linked pairs: a relationship between two entities implies that they are distinct.
    linked_pairs = materialize(_get_linked_pairs(relationships, entity_usage))
    anchor_pairs = materialize(_find_anchor_pairs(profiles))
    anchor_matches = select_best_matches(
        find_matches(anchor_pairs, exclude=linked_pairs)
    )
    other_matches = find_matches(
        _generate_candidate_pairs(profiles, anchor_matches, min_similarity),
        exclude=linked_pairs.union(anchor_pairs),
    )
    matches = select_best_matches(other_matches.unionByName(anchor_matches))

    # Every match points to a higher-ranked entity, so each group is a tree with a single root.
    edges = matches.selectExpr("area", "entity AS source", "matched_entity AS target")
    roots = graphs.find_roots(edges, ["area"]).selectExpr(
        "area", "source AS entity", "target AS shared_entity"
    )
    grouped = entity_usage.join(roots, list(ENTITY_KEY), "left").withColumn(
        "shared_entity", coalesce("shared_entity", "entity")
    )
    group_sizes = grouped.groupBy("area", "shared_entity").agg(
        count("*").alias("group_size")
    )
    return (
        lookup(grouped, group_sizes, ["area", "shared_entity"])
        .join(matches, list(ENTITY_KEY), "left")
        .select(
            *ENTITY_KEY,
            "n_models",
            "shared_entity",
            "group_size",
            "matched_entity",
            "similarity",
        )
    )


def _extract_features(
    entities: DataFrame, attributes: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return each entity's hashed feature sets by type. Blocking on names uses only ``whole_words``."""

    def normalize_name(name: Text) -> Column:
        return array_join(sort_array(subject_stems(name)), " ")

    words = entities.select(
        *ENTITY_KEY, explode(subject_stems("table_name")).alias("word")
    )
    bigrams_expr = (
        "transform(sequence(1, length(padded) - 1), at -> substr(padded, at, 2))"
    )
    endpoints = relationships.withColumns(
        {"parent": normalize_name("to_table"), "key": normalize_name("from_column")}
    )
    features_by_type = {
        "name": words.withColumn("padded", expr("' ' || word || ' '")).selectExpr(
            *ENTITY_KEY, f"explode(array_append({bigrams_expr}, padded)) AS text"
        ),
        "attributes": attributes.select(
            *ENTITY_KEY,
            normalize_name(extract_declared_name(col("column_name"))).alias("text"),
        ),
        "links": endpoints.selectExpr(
            "area",
            "stack(2, from_entity, 'to ' || parent, to_entity, 'by ' || key) AS (entity, text)",
        ),
    }
    hashed = tagged_union(features_by_type, "evidence").selectExpr(
        *ENTITY_KEY,
        "evidence",
        "if(text != '', xxhash64(evidence, text), NULL) AS feature",
        "length(text) AS n_letters",
    )
    predicates = {
        feature_type: f"evidence = '{feature_type}'"
        for feature_type in SIMILARITY_WEIGHTS
    } | {"whole_words": "evidence = 'name' AND n_letters > 2"}
    return hashed.groupBy(*ENTITY_KEY).agg(
        *(
            expr(f"collect_set(feature) FILTER (WHERE {predicate}) AS {name}")
            for name, predicate in predicates.items()
        )
    )


def _build_profiles(features: DataFrame, n_entities: int) -> DataFrame:
    """Build a sparse unit vector (a map) per feature type and blocking keys (``leads``) for each catalogued entity.

    A blocking key is a feature with its suffix norm, ``reach``: the norm of the vector from that feature onward,
    with features in a global order, rarest first. Words of the entity name always have a ``reach`` of 1.
    """
    exploded = features.select(
        "standing", posexplode(array(*_STRUCTURAL_FEATURES)).alias("shape", "features")
    )
    exploded = exploded.select(
        "standing", "shape", explode("features").alias("feature")
    )
    with_counts = lookup(
        exploded.filter("standing IS NOT NULL"),
        disable_broadcast(exploded.groupBy("feature").count()),
        ["feature"],
    )
    vector_window = Window.partitionBy("standing", "shape")
    idf = log(1 + n_entities / col("count"))
    sum_squares = F.sum(idf**2)
    is_single_attribute = (col("shape") == _STRUCTURAL_FEATURES.index("attributes")) & (
        count("*").over(vector_window) == 1
    )
    weighted = with_counts.repartition("standing").withColumns(
        {
            "weight": when(is_single_attribute, SINGLE_ATTRIBUTE_FACTOR).otherwise(1)
            * idf
            / sqrt(sum_squares.over(vector_window)),
            "reach": sqrt(
                sum_squares.over(vector_window.orderBy(idf, "feature"))
                / sum_squares.over(vector_window)
            )
            + 1e-9,
        }
    )
    map_template = "map_from_entries(collect_list(struct(feature, weight)) FILTER (WHERE shape = {})) AS {}"
    structural_vectors = weighted.groupBy("standing").agg(
        *(
            expr(map_template.format(*indexed_type))
            for indexed_type in enumerate(_STRUCTURAL_FEATURES)
        ),
        expr("collect_list(struct(feature, reach)) AS leads"),
    )
    name_keys_expr = (
        "transform(whole_words, word -> struct(word AS feature, 1D AS reach))"
    )
    return (
        features.filter("standing IS NOT NULL")
        .drop(*_STRUCTURAL_FEATURES)
        .join(disable_broadcast(structural_vectors), "standing", "left")
        .selectExpr(
            *ENTITY_KEY,
            "standing",
            "words",
            "map_from_arrays(name, array_repeat(try_divide(1, sqrt(size(name))), size(name))) AS name",
            *_STRUCTURAL_FEATURES,
            f"concat({name_keys_expr}, coalesce(leads, array())) AS leads",
        )
    )


def _explode_blocking_keys(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per blocking key, with the area hashed into ``feature``."""
    blocking_keys = profiles.select("area", "standing", *extra_cols, inline("leads"))
    return blocking_keys.withColumn("feature", xxhash64("area", "feature")).drop("area")


def _get_linked_pairs(relationships: DataFrame, entity_usage: DataFrame) -> DataFrame:
    endpoints = relationships.select("area", "from_entity", "to_entity").distinct()
    for side in ("from", "to"):
        entity_ids = entity_usage.selectExpr(
            "area", f"entity AS {side}_entity", f"standing AS {side}_end"
        )
        endpoints = lookup(
            endpoints,
            disable_broadcast(entity_ids),
            ["area", f"{side}_entity"],
            "inner",
        )
    return endpoints.selectExpr(
        "stack(2, from_end, to_end, to_end, from_end) AS (standing, rival)"
    )


def _find_anchor_pairs(profiles: DataFrame) -> DataFrame:
    blocking_keys = _explode_blocking_keys(profiles)
    anchors = blocking_keys.groupBy("feature").agg(F.min("standing").alias("rival"))
    return (
        lookup(blocking_keys, disable_broadcast(anchors), ["feature"], "inner")
        .filter("rival < standing")
        .select(*_PAIR_KEY)
        .distinct()
    )


def _generate_candidate_pairs(
    profiles: DataFrame, anchor_matches: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate all pairs that could score at least as high as the entity's best anchor match.

    Uses prefix filtering: cosine similarity is at most the product of the suffix norms at the first shared feature.
    """
    index_keys = _explode_blocking_keys(profiles, "words").filter(
        col("reach") >= min_similarity
    )
    index_keys = index_keys.selectExpr(
        "feature", "standing AS rival", "words AS its_words", "reach AS its_reach"
    )
    min_cosine = greatest(
        lit(min_similarity), _min_required_cosine(col("similarity") - 1e-6)
    )
    with_bounds = profiles.join(
        disable_broadcast(anchor_matches.select("standing", "similarity")),
        "standing",
        "left",
    )
    probe_keys = _explode_blocking_keys(
        with_bounds.withColumn("needed", min_cosine), "words", "needed"
    ).filter("reach >= needed")
    pairs = fan_out(
        disable_broadcast(probe_keys), disable_broadcast(index_keys), ["feature"]
    )
    return pairs.filter(
        expr("rival < standing AND reach * its_reach >= needed")
        & ~_has_conflicting_names()
    )


def _min_required_cosine(similarity: Column) -> Column:
    """Return the minimum attribute or relationship cosine needed to reach ``similarity``.

    The bound holds even for identical names, whichever structural feature types both entities have.
    """
    structural_weights = [
        weight
        for feature_type, weight in SIMILARITY_WEIGHTS.items()
        if feature_type != "name"
    ]
    subset_weights = [
        sum(subset)
        for n in range(len(structural_weights))
        for subset in combinations(structural_weights, n + 1)
    ]
    name_weight = SIMILARITY_WEIGHTS["name"]
    return least(
        *(
            (
                similarity
                * (
                    name_weight
                    + weight
                    + UNCERTAINTY_PENALTY * (sum(structural_weights) - weight)
                )
                - name_weight
            )
            / weight
            for weight in subset_weights
        )
    )


def _has_conflicting_names() -> Column:
    """Check whether two names share a word while their remaining words differ by more than the typo tolerance.

    Such names indicate distinct entities, e.g. ``Tipo Bus`` and ``Tipo Tarifa``, or ``Nivel1`` and ``Nivel2``.
    """
    left_only, right_only = (
        array_join(array_except(*cols), "")
        for cols in (("words", "its_words"), ("its_words", "words"))
    )
    min_length = least(length(left_only), length(right_only))
    exceeds_tolerance = (min_length > 0) & (
        levenshtein(left_only, right_only) * CHARS_PER_EDIT > min_length
    )
    return arrays_overlap("words", "its_words") & exceeds_tolerance


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return both entity names and their ``similarity`` for each pair whose names do not conflict."""

    def cosine_similarity(feature_type: str) -> Column:
        products = f"map_values(map_zip_with({feature_type}, its_{feature_type}, (feature, own, its) -> coalesce(own * its, 0D)))"
        return expr(
            f"coalesce(aggregate({products}, 0D, (sum, product) -> sum + product), 0D)"
        )

    total_weight = sum(
        when(
            expr(f"size({feature_type}) > 0 AND size(its_{feature_type}) > 0"), weight
        ).otherwise(UNCERTAINTY_PENALTY * weight)
        for feature_type, weight in SIMILARITY_WEIGHTS.items()
    )
    profile_cols = (*ENTITY_KEY, "words", *SIMILARITY_WEIGHTS)
    right_profiles = profiles.selectExpr(
        "standing AS rival", *(f"{name} AS its_{name}" for name in profile_cols)
    )
    left_profiles = lookup(
        pairs,
        disable_broadcast(profiles.select("standing", *profile_cols)),
        ["standing"],
        "inner",
    )
    joined = lookup(
        left_profiles, disable_broadcast(right_profiles), ["rival"], "inner"
    ).filter(expr("area = its_area") & ~_has_conflicting_names())
    # Round so that floating-point error, which depends on summation order, cannot break ties.
    similarity = bround(
        sum(
            weight * cosine_similarity(feature_type)
            for feature_type, weight in SIMILARITY_WEIGHTS.items()
        )
        / total_weight,
        6,
    )
    scored = joined.withColumns(
        {"matched_entity": col("its_entity"), "similarity": similarity}
    )
    return materialize(
        scored.select("standing", *ENTITY_KEY, "matched_entity", "similarity")
    )
