"""Build labelled training examples for the classifier from tables and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
)

from modelyard import labels
from modelyard.functions import classes
from modelyard.functions.names import extract_declared_name
from modelyard.functions.words import stems, subject_stems, tagged
from modelyard.learning.classifier import is_held_out
from modelyard.operators.frames import union_all
from modelyard.operators.grain import MODEL_KEY, TABLE_KEY
from modelyard.rules import DEFAULT_RULES, Rules

_TERM_BUCKETS = 2**16


def build_table_examples(
    entities: DataFrame,
    columns: DataFrame,
    measures: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Return one example per table, with feature terms for its name and structure.

    ``label`` is the table's entity kind, or null unless its rows agree on one known kind.

    Structural features distinguish facts from dimensions when the name is unseen: the stems and types
    of the normalised ``columns``, and the counts of columns, measures, and outgoing and incoming relationships.
    """
    known_kind = when(col("entity_kind") != labels.UNKNOWN_KIND, col("entity_kind"))
    tables = entities.groupBy(*TABLE_KEY).agg(
        _single_value_or_null(known_kind).alias("label")
    )

    column_terms = array_append(
        stems(extract_declared_name(col("column_name"))),
        concat(lit("type:"), "type_canon"),
    )
    feature_rows = union_all(
        [
            columns.select(*TABLE_KEY, explode(column_terms).alias("term")).filter(
                "term IS NOT NULL"
            ),
            columns.selectExpr(*TABLE_KEY, "'columns' AS part"),
            measures.selectExpr(*TABLE_KEY, "'measures' AS part"),
            relationships.selectExpr(
                *MODEL_KEY,
                "stack(2, from_table, 'parents', to_table, 'children') AS (table_name, part)",
            ),
        ]
    )
    part_names = ("columns", "measures", "parents", "children")
    # Hash terms into buckets before collecting them, to bound the set size for very wide tables.
    bucket = when(isnotnull("term"), pmod(F.hash("term"), lit(_TERM_BUCKETS)))
    structural_features = feature_rows.groupBy(*TABLE_KEY).agg(
        collect_set(bucket).cast("array<string>").alias("buckets"),
        *(expr(f"count_if(part = '{part}') AS {part}") for part in part_names),
    )
    size_terms = [
        expr(f"'{part}:' || ceil(log2(coalesce({part}, 0) + 1))") for part in part_names
    ]
    terms = concat(
        tagged("name", stems("table_name")),
        coalesce("buckets", array()),
        array(*size_terms, concat_ws(" ", *size_terms)),
    )
    return tables.join(structural_features, list(TABLE_KEY), "left").select(
        *TABLE_KEY, "label", is_held_out().alias("held_out"), terms.alias("terms")
    )


def build_column_examples(
    columns: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one example per column, with feature terms for the column and table names.

    ``label`` is the column's canonical type, or null unless its known types agree.
    """
    type_label = classes.normalize_type_label("source_type")
    known_type = when(
        classes.is_mapped_type(type_label, rules),
        classes.canonicalize_type(type_label, rules),
    )
    typed = columns.withColumn("known_type", known_type)
    labelled = typed.groupBy(*TABLE_KEY, "column_name").agg(
        _single_value_or_null(col("known_type")).alias("label")
    )
    column_stems = stems(extract_declared_name(col("column_name")))
    table_stems = subject_stems("table_name")
    # A key's type depends on its entity, so also cross the column name with each word of the table name.
    compound_terms = concat(
        expr("array(concat_ws(':', 'name', words))"),
        expr(
            "transform(words, (word, place) -> concat_ws(':', 'at', string(place), word))"
        ),
        expr("transform(subject, about -> concat_ws(':', 'name in', about, words))"),
        expr(
            "flatten(transform(subject, about -> transform(words, word -> concat_ws(':', 'in', about, word))))"
        ),
    )
    return labelled.withColumns({"words": column_stems, "subject": table_stems}).select(
        *labelled.columns,
        is_held_out().alias("held_out"),
        concat("words", compound_terms).alias("terms"),
    )


def _single_value_or_null(value: Column) -> Column:
    return when(F.min(value) == F.max(value), F.min(value))
