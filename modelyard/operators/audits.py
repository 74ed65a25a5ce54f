"""Four data quality audits for a catalog. Each audit returns the rows that violate its rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    left,
    lit,
    lower,
    ltrim,
    struct,
    to_json,
    when,
)

from modelyard import labels
from modelyard.functions.classes import canonicalize_class, is_generated_calendar
from modelyard.functions.text import WHITESPACE
from modelyard.operators.catalog import Catalog, classify_relationships
from modelyard.operators.entities import business_links
from modelyard.operators.frames import tagged_union, union_all
from modelyard.operators.grain import LINK_ENDPOINTS, MODEL_KEY, TABLE_KEY
from modelyard.operators.joins import lookup
from modelyard.rules import DEFAULT_RULES, Rules

# Maps each rule to its violation count column in the audit summary.
RULE_COUNT_COLUMNS = {
    "dangling_relationship": "n_dangling",
    "invalid_measure": "n_invalid_measures",
    "fact_without_numbers": "n_facts_without_numbers",
    "uncatalogued_reference": "n_uncatalogued",
}


def dangling_relationships(
    relationships: DataFrame, tables: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the endpoints of distinct business relationships that reference a table missing from their model."""
    business_relationships = business_links(
        classify_relationships(relationships, rules)
    ).select(*MODEL_KEY, *LINK_ENDPOINTS)
    endpoints = business_relationships.selectExpr(
        "*", "stack(2, 'from', from_table, 'to', to_table) AS (side, table_name)"
    )
    return (
        lookup(endpoints, tables.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_anti")
        .drop("table_name")
        .distinct()
    )


def invalid_measures(measures: DataFrame) -> DataFrame:
    """Return measures whose formula is blank or still starts with an equals sign."""
    first_char = left(ltrim(coalesce("dax", lit("")), lit(WHITESPACE)), lit(1))
    problem = when(first_char == "=", "leading_equals").otherwise("blank")
    return measures.filter(first_char.isin("", "=")).select(
        *TABLE_KEY, "measure_name", "dax", problem.alias("problem")
    )


def facts_without_numbers(
    tables: DataFrame, columns: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return fact tables with no numeric columns, including those with no columns at all."""
    facts = tables.filter(
        canonicalize_class("table_class") == labels.FACT_CLASS
    ).selectExpr(*TABLE_KEY, "true AS is_fact")
    is_numeric = lower("source_type").isin(*rules.numeric_source_types)
    return (
        union_all(
            [
                facts,
                columns.select(
                    *TABLE_KEY, "column_name", is_numeric.alias("is_numeric")
                ),
            ]
        )
        .groupBy(*TABLE_KEY)
        .agg(
            bool_or("is_fact").alias("is_fact"),
            count_if("is_numeric").alias("n_numeric"),
            count_distinct("column_name").alias("n_columns"),
        )
        .filter("is_fact AND n_numeric = 0")
        .select(*TABLE_KEY, "n_columns")
    )


def uncatalogued_references(
    tables: DataFrame, columns: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return tables referenced by columns or relationships but missing from their model's table list."""
    references = {
        "list": tables.select(*TABLE_KEY),
        "column": columns.select(*TABLE_KEY),
        "end": relationships.selectExpr(
            *MODEL_KEY, "explode(array(from_table, to_table)) AS table_name"
        ),
    }
    return (
        tagged_union(references, "mention")
        .filter("table_name IS NOT NULL")
        .groupBy(*TABLE_KEY)
        .agg(
            expr("bool_or(mention = 'list') AS listed"),
            expr("count_if(mention = 'column') AS n_column_rows"),
            expr("count_if(mention = 'end') AS n_relationship_ends"),
        )
        .filter("NOT listed")
        .drop("listed")
    )


def find_violations(catalog: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run all four audits and return ``area, model, rule, finding`` rows, with ``finding`` serialized as JSON.

    Generated calendars are intentionally excluded from the catalog, so references to them are not violations.
    """
    uncatalogued = uncatalogued_references(
        catalog.tables, catalog.columns, catalog.relationships
    )
    findings = (
        dangling_relationships(catalog.relationships, catalog.tables, rules),
        invalid_measures(catalog.measures),
        facts_without_numbers(catalog.tables, catalog.columns, rules),
        uncatalogued.filter(~is_generated_calendar(col("table_name"), rules)),
    )

    def serialize_findings(df: DataFrame) -> DataFrame:
        detail_columns = (name for name in df.columns if name not in MODEL_KEY)
        return df.select(*MODEL_KEY, to_json(struct(*detail_columns)).alias("finding"))

    return tagged_union(
        dict(zip(RULE_COUNT_COLUMNS, map(serialize_findings, findings))), "rule"
    )


def summarize_violations(catalog: Catalog, violations: DataFrame) -> DataFrame:
    """Return each model's violation counts by rule, pass/fail status and catalog row count."""
    combined = union_all(
        [
            *catalog.map(lambda df: df.select(*MODEL_KEY)),
            violations.select(*MODEL_KEY, "rule"),
        ]
    )
    return combined.groupBy(*MODEL_KEY).agg(
        *(
            count_if(col("rule") == rule).alias(name)
            for rule, name in RULE_COUNT_COLUMNS.items()
        ),
        expr("count(rule) = 0 AS passed"),
        expr("count_if(rule IS NULL) AS n_catalog_rows"),
    )
