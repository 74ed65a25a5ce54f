"""Derive lineage from references in DAX formulas. DAX is case-insensitive, so names are lowercased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower

from modelyard.functions import dax
from modelyard.functions.names import extract_declared_name
from modelyard.operators import graphs
from modelyard.operators.grain import LINK_ENDPOINTS, MODEL_KEY, TABLE_KEY
from modelyard.operators.joins import with_membership_flag, lookup
from modelyard.scratch import checkpoint

_COLUMN_KEY = (*MODEL_KEY, "ref_table", "ref_name")


def measure_references(measures: DataFrame, columns: DataFrame) -> DataFrame:
    """Classify each formula reference as a ``measure`` or ``column`` of the same model, or as ``unresolved``."""
    known_columns = columns.select(
        *MODEL_KEY,
        lower("table_name").alias("ref_table"),
        _normalize_declared_name("column_name").alias("ref_name"),
    )
    resolved = with_membership_flag(
        _extract_references(measures), known_columns, _COLUMN_KEY, "is_column"
    )
    return resolved.selectExpr(
        *MODEL_KEY,
        "measure",
        "CASE WHEN is_measure THEN 'measure' WHEN is_column THEN 'column' ELSE 'unresolved' END AS ref_kind",
        "if(is_measure, NULL, ref_table) AS ref_table",
        "ref_name",
    ).distinct()


def unused_columns(
    columns: DataFrame, measures: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return columns not referenced by any formula or relationship in their model, flagging entirely unused tables."""
    endpoints_sql = ", ".join(f"lower({endpoint})" for endpoint in LINK_ENDPOINTS)
    relationship_refs = relationships.selectExpr(
        *MODEL_KEY, f"stack(2, {endpoints_sql}) AS (ref_table, ref_name)"
    )
    formula_refs = (
        _extract_references(measures).filter("NOT is_measure").select(*_COLUMN_KEY)
    )
    normalized_columns = (
        columns.select(*TABLE_KEY, "column_name")
        .distinct()
        .withColumns(
            {
                "ref_table": lower("table_name"),
                "ref_name": _normalize_declared_name("column_name"),
            }
        )
    )
    usage = checkpoint(
        with_membership_flag(
            normalized_columns,
            formula_refs.unionByName(relationship_refs),
            _COLUMN_KEY,
            "used",
        ).drop("ref_table")
    )
    return with_membership_flag(
        usage.filter("NOT used"), usage.filter("used"), TABLE_KEY, "table_used"
    ).selectExpr(
        *TABLE_KEY,
        "column_name",
        "ref_name AS plain_name",
        "NOT table_used AS table_unused",
    )


def column_lineage(references: DataFrame) -> DataFrame:
    """Return each measure's direct and transitive column dependencies with the minimum hop count."""
    references = checkpoint(references.filter("ref_kind != 'unresolved'"))
    measure_edges = references.filter("ref_kind = 'measure'").selectExpr(
        *MODEL_KEY, "measure AS source", "ref_name AS target"
    )
    column_refs = references.filter("ref_kind = 'column'").selectExpr(
        *MODEL_KEY, "measure", "ref_table", "ref_name AS ref_column"
    )
    transitive_refs = lookup(
        graphs.shortest_paths(measure_edges, MODEL_KEY),
        column_refs.withColumnRenamed("measure", "target"),
        [*MODEL_KEY, "target"],
        "inner",
    ).selectExpr(
        *MODEL_KEY, "source AS measure", "ref_table", "ref_column", "hops + 1 AS hops"
    )
    return (
        transitive_refs.unionByName(column_refs.withColumn("hops", lit(1)))
        .groupBy(*column_refs.columns)
        .agg(F.min("hops").alias("hops"))
    )


def _extract_references(measures: DataFrame) -> DataFrame:
    """Return one row per reference. Unqualified names resolve to a matching measure, else a column of the formula's table."""
    reference = col("reference")
    references = (
        measures.withColumn("measure", _normalize_declared_name("measure_name"))
        .select(
            *TABLE_KEY,
            "measure",
            explode(dax.extract_references("dax")).alias("reference"),
        )
        .withColumns(
            {
                "named_table": dax.get_referenced_table(reference),
                "ref_name": lower(dax.get_referenced_name(reference)),
            }
        )
    )
    measure_names = measures.select(
        *MODEL_KEY, _normalize_declared_name("measure_name").alias("ref_name")
    )
    return with_membership_flag(
        references, measure_names, [*MODEL_KEY, "ref_name"], "names_measure"
    ).selectExpr(
        *MODEL_KEY,
        "measure",
        "lower(coalesce(named_table, table_name)) AS ref_table",
        "ref_name",
        "names_measure AND named_table IS NULL AS is_measure",
    )


def _normalize_declared_name(header_col: str) -> Column:
    return lower(extract_declared_name(col(header_col)))
