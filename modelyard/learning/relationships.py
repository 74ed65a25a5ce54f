"""Learn from declared relationships which attributes reference which entities.

Each entity is indexed under several subjects: each word of its name, and all the words combined. The
predictor is a table of rules, each mapping an attribute name to a subject. A rule's score is the fraction of
its candidates (attribute and entity pairs within a model) that are declared relationships. For an unseen name,
an attribute is matched on its own subjects, with a score learned from all such matches of the same name form.

Candidates are generated by equi-joins on subjects, which avoids a cross join of each model's attributes and entities.
Models are identified by numeric surrogate keys, and joins over all attributes run once for training and inference.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from modelyard.functions.names import extract_declared_name
from modelyard.functions.words import KEY_STEMS, stems, subject_stems
from modelyard.learning.classifier import is_held_out
from modelyard.operators.frames import top_n_per_key, union_all
from modelyard.operators.grain import MODEL_KEY
from modelyard.operators.joins import with_membership_flag, lookup, disable_broadcast
from modelyard.scratch import materialize

MIN_SCORE = 0.5

_CHILD_KEY = ("model_id", "from_entity", "from_attribute")
_RELATIONSHIP_KEY = (*_CHILD_KEY, "to_entity")
_NAMED_RELATIONSHIP_KEY = (*MODEL_KEY, *_RELATIONSHIP_KEY[1:])
_SUBJECTS_EXPR = "array_union({0}, array(array_join(sort_array({0}), ' ')))"


class NameFeatures(NamedTuple):
    """Features derived from entity and attribute names, independent of declared relationships.

    Attributes:
        models: Mapping from each model to the surrogate ``model_id`` used by the other DataFrames.
        children: Attributes with their name and form features.
        parents: One row per entity and subject.
        choices: Candidate entities for each subject.
        by_form: Candidates found by matching each attribute on its own subjects.
    """

    models: DataFrame
    children: DataFrame
    parents: DataFrame
    choices: DataFrame
    by_form: DataFrame


def extract_name_features(attributes: DataFrame) -> NameFeatures:
    """Extract each entity's subjects and two features per attribute: its ``name`` and the ``form`` of that name."""
    models = materialize(
        attributes.select(*MODEL_KEY)
        .distinct()
        .withColumn("model_id", monotonically_increasing_id())
    )
    declared_name = extract_declared_name(col("column_name"))
    attribute_features = (
        _with_model_id(attributes, models)
        .selectExpr(
            "model_id",
            "entity AS from_entity",
            "attribute AS from_attribute",
            "table_name",
            "column_name",
        )
        .repartition("model_id", "from_entity")
        .groupBy(*_CHILD_KEY)
        .agg(
            F.min("table_name").alias("table_name"),
            F.min("column_name").alias("column_name"),
        )
        .withColumns(
            {
                "words": subject_stems(declared_name),
                "keyed": arrays_overlap(stems(declared_name), lit(list(KEY_STEMS))),
                "home": subject_stems("table_name"),
            }
        )
    )
    # An attribute named after its own entity is that entity's key, and must not share a rule with foreign keys.
    overlap_flags = "arrays_overlap(words, home), size(array_except(words, home)) = 0, size(array_except(home, words)) = 0"
    children = materialize(
        attribute_features.selectExpr(
            *_CHILD_KEY,
            "words",
            "if(size(home) = 0, array(from_entity), home) AS home",
            f"concat_ws(':', 'name', {overlap_flags}, words) AS name",
            f"concat_ws(':', 'form', {overlap_flags}, keyed, size(words) = 1) AS form",
        )
    )
    parents = materialize(
        children.groupBy("model_id", col("from_entity").alias("to_entity"))
        .agg(F.min("home").alias("home"), count("*").alias("width"))
        .withColumn("fit", expr("struct(size(home), -width)"))
        .selectExpr(
            "model_id",
            "to_entity",
            "fit",
            f"explode({_SUBJECTS_EXPR.format('home')}) AS subject",
        )
    )
    top_parents = materialize(_select_top_parents(parents))
    return NameFeatures(
        models,
        children,
        parents,
        top_parents,
        materialize(_match_by_name_form(children, top_parents)),
    )


def learn_rules(features: NameFeatures, relationships: DataFrame) -> DataFrame:
    """Learn ``cue, target, score`` rules from the training models that declare at least one relationship."""
    declared = materialize(
        _get_declared_relationships(
            relationships.filter(~is_held_out()), features.models
        )
    )
    positives = declared.join(disable_broadcast(features.children), list(_CHILD_KEY))
    positives = lookup(
        positives,
        disable_broadcast(features.parents),
        ["model_id", "to_entity"],
        "inner",
    )
    name_rules = positives.selectExpr("name AS cue", "subject AS target").distinct()
    training_models = disable_broadcast(declared.select("model_id").distinct())
    candidates = lookup(
        _generate_candidates(features, name_rules),
        training_models,
        ["model_id"],
        "left_semi",
    )
    labelled = with_membership_flag(
        disable_broadcast(candidates), declared, _RELATIONSHIP_KEY, "linked"
    )
    # Smooth with one negative pseudo-count, so that a single example cannot establish a rule.
    return labelled.groupBy("cue", "target").agg(
        expr("count_if(linked) / (count(*) + 1) AS score")
    )


def propose_relationships(
    features: NameFeatures, rules: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each attribute's top-scoring entity other than its own, if the score exceeds ``min_score``."""
    confident_rules = rules.filter(col("score") > min_score)
    scored = lookup(
        _generate_candidates(features, confident_rules.drop("score")),
        confident_rules,
        ["cue", "target"],
        "inner",
    )
    best_matches = top_n_per_key(scored, _CHILD_KEY, [desc("score"), "to_entity"])
    return lookup(
        best_matches, disable_broadcast(features.models), ["model_id"], "inner"
    ).select(*_NAMED_RELATIONSHIP_KEY, "score")


def mark_declared(proposals: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag, and a ``declared`` flag for proposals that already exist in their model."""
    flagged = with_membership_flag(
        disable_broadcast(proposals), relationships, _NAMED_RELATIONSHIP_KEY, "declared"
    ).withColumn("held_out", is_held_out())
    return flagged.select(*_NAMED_RELATIONSHIP_KEY, "held_out", "score", "declared")


def evaluate(
    flagged_proposals: DataFrame, features: NameFeatures, relationships: DataFrame
) -> DataFrame:
    """Compute precision and recall on the held-out models, over relationships with both endpoints catalogued."""
    ground_truth = _get_declared_relationships(
        relationships.filter(is_held_out()), features.models
    )
    ground_truth = ground_truth.join(
        disable_broadcast(features.children), list(_CHILD_KEY), "left_semi"
    )
    ground_truth = lookup(
        ground_truth,
        disable_broadcast(features.parents),
        ["model_id", "to_entity"],
        "left_semi",
    )
    combined = (
        flagged_proposals.filter("held_out")
        .select("declared")
        .unionByName(ground_truth.selectExpr("boolean(NULL) AS declared"))
    )
    return combined.selectExpr(
        "try_divide(count_if(declared), count(declared)) AS precision",
        "try_divide(count_if(declared), count_if(declared IS NULL)) AS recall",
    )


def _with_model_id(df: DataFrame, models: DataFrame) -> DataFrame:
    return lookup(df, disable_broadcast(models), MODEL_KEY, "inner").drop(*MODEL_KEY)


def _get_declared_relationships(
    relationships: DataFrame, models: DataFrame
) -> DataFrame:
    return _with_model_id(
        relationships.select(*_NAMED_RELATIONSHIP_KEY).filter(
            "from_entity != to_entity"
        ),
        models,
    ).distinct()


def _select_top_parents(parents: DataFrame) -> DataFrame:
    """Return the top two entities per model and subject, ranked by fewest words and then most attributes.

    Keeping two loses no matches: the second is needed only for attributes of the first, to avoid a self-reference.
    """
    top_parents = top_n_per_key(
        parents, ["model_id", "subject"], ["fit", "to_entity"], limit=2
    ).groupBy("model_id", "subject")
    return top_parents.agg(
        expr("sort_array(collect_list(struct(fit, to_entity))).to_entity AS choices")
    )


def _resolve_target_entity(candidates: DataFrame) -> DataFrame:
    resolved = candidates.selectExpr(
        *_CHILD_KEY,
        "cue",
        "target",
        "get(array_remove(choices, from_entity), 0) AS to_entity",
    )
    return resolved.filter("to_entity IS NOT NULL")


def _match_by_name_form(children: DataFrame, top_parents: DataFrame) -> DataFrame:
    subjects = children.selectExpr(
        *_CHILD_KEY,
        "form AS cue",
        "words",
        f"explode({_SUBJECTS_EXPR.format('words')}) AS subject",
    )
    subjects = subjects.withColumn(
        "in_part", expr("size(words) > 1 AND array_contains(words, subject)")
    )
    candidates = lookup(
        subjects, disable_broadcast(top_parents), ["model_id", "subject"], "inner"
    )
    return _resolve_target_entity(
        candidates.withColumn("target", expr("if(in_part, '(a word)', '(all words)')"))
    )


def _generate_candidates(features: NameFeatures, name_rules: DataFrame) -> DataFrame:
    """Return each attribute with every applicable ``cue, target`` rule and the entity that the rule resolves to."""
    attributes = features.children.selectExpr(*_CHILD_KEY, "name AS cue")
    name_matches = _apply_rules(
        name_rules, attributes, features.choices.withColumnRenamed("subject", "target")
    )
    return union_all([features.by_form, _resolve_target_entity(name_matches)])


def _apply_rules(
    rules: DataFrame, attributes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join each rule to the models that contain both its ``cue`` and its ``target``.

    Each rule is joined on the more selective of the two keys first. This limits fan-out for a common name with
    many rare targets, so no rule has to be dropped. Attributes that match no rule are filtered out up front.
    """
    rules = materialize(rules)
    attributes = materialize(
        lookup(
            attributes,
            disable_broadcast(rules.select("cue").distinct()),
            ["cue"],
            "left_semi",
        )
    )
    dfs_by_key = {"cue": attributes, "target": targets}
    for join_key, df in dfs_by_key.items():
        rules = lookup(
            rules,
            disable_broadcast(
                df.groupBy(join_key).agg(count("*").alias(f"n_{join_key}"))
            ),
            [join_key],
            "inner",
        )
    rules = materialize(
        rules.selectExpr(*dfs_by_key, "if(n_cue <= n_target, 'cue', 'target') AS rarer")
    )

    def join_in_order(first_key: str, second_key: str) -> DataFrame:
        joined = lookup(
            disable_broadcast(dfs_by_key[first_key]),
            rules.filter(col("rarer") == first_key),
            [first_key],
            "inner",
        )
        return lookup(
            joined,
            disable_broadcast(dfs_by_key[second_key]),
            ["model_id", second_key],
            "inner",
        )

    return join_in_order("cue", "target").unionByName(join_in_order("target", "cue"))
