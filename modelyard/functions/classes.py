"""Classify tables, relationships and entities, and map source data types to canonical types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, upper, when

from modelyard import labels
from modelyard.functions.text import (
    Text,
    contains_any,
    empty_to_null,
    normalize_whitespace,
    starts_with_any,
    map_lookup,
)
from modelyard.rules import Rules


def is_technical_table(table_name: Column, rules: Rules) -> Column:
    """Check whether the name's prefix marks the table as generated by the modelling tool."""
    return starts_with_any(table_name, rules.technical_prefixes)


def is_generated_calendar(table_name: Column, rules: Rules) -> Column:
    """Check whether the name contains the generated calendar marker. Returns false for null."""
    return coalesce(table_name.contains(rules.generated_calendar), lit(False))


def table_class(table_name: Column, rules: Rules) -> Column:
    """Classify a table by name. Overrides take precedence over keyword rules."""
    lower_name = lower(table_name)
    keyword_class = (
        when(contains_any(lower_name, rules.fact_keywords), labels.FACT_CLASS)
        .when(
            contains_any(lower_name, rules.dimension_keywords), labels.DIMENSION_CLASS
        )
        .otherwise(labels.OTHER_CLASS)
    )
    return coalesce(map_lookup(table_name, rules.class_overrides), keyword_class)


def get_matching_rule(table_name: Column, rules: Rules) -> Column:
    """Return the rule applied by :func:`table_class`: ``override``, the first matching keyword, or null."""
    lower_name = lower(table_name)
    matching_rule = when(table_name.isin(*rules.class_overrides), "override")
    for keyword in (*rules.fact_keywords, *rules.dimension_keywords):
        matching_rule = matching_rule.when(lower_name.contains(keyword), keyword)
    return matching_rule


def classify_relationship(from_table: Column, to_table: Column, rules: Rules) -> Column:
    """Classify a relationship as technical if either table is a generated calendar, otherwise as business."""
    is_technical = is_generated_calendar(from_table, rules) | is_generated_calendar(
        to_table, rules
    )
    return when(is_technical, labels.TECHNICAL_RELATIONSHIP).otherwise(
        labels.BUSINESS_RELATIONSHIP
    )


def canonicalize_class(label: Text) -> Column:
    """Uppercase a manually entered class label and normalize its whitespace. Returns null if blank."""
    return empty_to_null(upper(normalize_whitespace(label)))


def get_entity_kind(canonical_class: Column) -> Column:
    """Map a canonical class to its entity kind."""
    return (
        when(canonical_class.isNull(), labels.UNKNOWN_KIND)
        .when(canonical_class.contains(labels.FACT_CLASS), labels.FACT)
        .when(canonical_class.contains(labels.DIMENSION_CLASS), labels.DIMENSION)
        .otherwise(labels.OTHER_KIND)
    )


def normalize_type_label(source_type: Text) -> Column:
    """Lowercase a source type and normalize its whitespace. Returns null if blank."""
    return empty_to_null(lower(normalize_whitespace(source_type)))


def is_mapped_type(label: Column, rules: Rules) -> Column:
    """Check whether a label from :func:`normalize_type_label` has a type mapping. Never returns null."""
    return coalesce(label.isin(*rules.canonical_types), lit(False))


def canonicalize_type(label: Column, rules: Rules) -> Column:
    """Map a label from :func:`normalize_type_label` to its warehouse type. Unmapped labels pass through."""
    return coalesce(map_lookup(label, rules.canonical_types), label)
