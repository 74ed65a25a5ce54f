"""Bronze layer: exported rows with contract field names, lineage and unmodified values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    transform,
    when,
)

from modelyard.functions import cells
from modelyard.functions.names import (
    build_bronze_object_name,
    canonicalize_name,
    lineage_key,
)
from modelyard.operators.exports import (
    deduplicate_rows,
    build_salted_join,
    estimate_task_count,
)
from modelyard.operators.frames import union_all
from modelyard.operators.grain import SNAPSHOT_KEY, TABLE_KEY
from modelyard.operators.joins import lookup
from modelyard.scratch import checkpoint

LANDED = "landed"
QUARANTINED = "quarantined"
REJECTIONS = ("unknown_table", "malformed", "colliding")


def validate_exports(exports: DataFrame, tables: DataFrame) -> DataFrame:
    """Validate each distinct row and assign it a ``zone``.

    Landed rows have their cells renamed to the contract names. Quarantined rows keep their original cells
    and get a ``reason``: the table is not in the catalog, a cell is missing or unnamed, or two
    cells map to the same field.
    """
    unknown_table, malformed, colliding = REJECTIONS
    reason = (
        when(isnull("catalogued"), unknown_table)
        .when(
            expr("cells IS NULL OR size(cells) = 0 OR size(fields) < size(cells)"),
            malformed,
        )
        .when(cells.has_duplicate_fields(col("fields")), colliding)
    )
    catalog_tables = tables.selectExpr(*TABLE_KEY, "true AS catalogued").distinct()
    return (
        build_salted_join(exports, TABLE_KEY, estimate_task_count(exports))
        .lookup(exports, catalog_tables, once=True)
        .withColumn("fields", cells.canonicalize_cells("cells"))
        .withColumn("reason", reason)
        .select(
            "row_id",
            *SNAPSHOT_KEY,
            build_bronze_object_name(canonicalize_name("table_name")).alias(
                "bronze_object"
            ),
            lineage_key("model", "table_name").alias("lineage_key"),
            expr("if(reason IS NULL, fields, cells) AS cells"),
            "reason",
            when(isnull("reason"), LANDED).otherwise(QUARANTINED).alias("zone"),
        )
    )


def landed_cells(validated_rows: DataFrame) -> DataFrame:
    """Explode the landed rows into one row per cell."""
    return (
        validated_rows.filter(col("zone") == LANDED)
        .select("*", inline("cells"))
        .selectExpr(
            "row_id",
            "field_name AS bronze_field",
            "area",
            "bronze_object",
            "lineage_key",
            "snapshot_at",
            "raw_value",
        )
    )


def load_report(validated_rows: DataFrame) -> DataFrame:
    """Count each snapshot's landed rows, and its rejected rows by reason."""
    return validated_rows.groupBy(*SNAPSHOT_KEY).agg(
        expr("count_if(reason IS NULL) AS n_landed"),
        *(
            expr(f"count_if(reason = '{reason}') AS n_{reason}")
            for reason in REJECTIONS
        ),
    )


def count_keys(keyed_rows: DataFrame) -> DataFrame:
    """Count the rows with a non-null ``key_value`` and the distinct key values in each snapshot."""
    rows_per_key = (
        keyed_rows.filter("key_value IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "key_value")
        .count()
    )
    return rows_per_key.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("count").alias("n_keyed"), count("*").alias("n_keys")
    )


def reconcile_row_counts(
    validated_rows: DataFrame,
    table_plans: DataFrame,
    key_counts: DataFrame,
    refined_rows: DataFrame,
) -> DataFrame:
    """Reconcile row counts per bronze snapshot, attributing each dropped row to the first step that dropped it.

    ``key_counts`` is the result of :func:`count_keys` on the landed rows of planned tables.
    """
    exported = validated_rows.selectExpr(
        *SNAPSHOT_KEY, "1 AS n_exported", f"int(zone != '{LANDED}') AS n_quarantined"
    )
    loaded = refined_rows.selectExpr(
        *SNAPSHOT_KEY,
        "1 AS n_loaded",
        "size(values) AS n_values",
        "size(failed_attributes) AS n_failed_casts",
    )
    counts = union_all([exported, key_counts, loaded])
    totals = counts.groupBy(*SNAPSHOT_KEY).agg(
        *(F.sum(name).alias(name) for name in counts.drop(*SNAPSHOT_KEY).columns)
    )
    return (
        lookup(
            totals.filter("n_exported > 0").fillna(0),
            table_plans.select(*TABLE_KEY, "pk_attribute"),
            TABLE_KEY,
        )
        .withColumn(
            "n_unplanned",
            expr("if(pk_attribute IS NULL, n_exported - n_quarantined, 0)"),
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "n_exported",
            "n_quarantined",
            "n_unplanned",
            "n_exported - n_quarantined - n_unplanned - n_keyed AS n_keyless",
            "n_keyed - n_keys AS n_duplicates",
            "n_keys - n_loaded AS n_not_kept",
            "n_loaded",
            "n_values",
            "n_failed_casts",
        )
    )


def contract_drift(exports: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Detect schema drift per snapshot: fields that are ``unexpected``, ``missing`` or ``partial`` (in only some rows)."""
    # Group rows by their field list first, so names are canonicalized once per distinct list instead of per cell.
    row_headers = deduplicate_rows(
        exports.selectExpr("row_id", *SNAPSHOT_KEY, "cells.field_name AS header")
    )
    header_counts = checkpoint(row_headers.groupBy(*SNAPSHOT_KEY, "header").count())
    row_counts = header_counts.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("count").alias("n_rows")
    )
    field_names = array_distinct(transform(array_compact("header"), canonicalize_name))
    actual_fields = header_counts.select(
        *SNAPSHOT_KEY, "count", explode(field_names).alias("bronze_field")
    )
    expected_fields = lookup(
        row_counts,
        contract_fields.select(*TABLE_KEY, "bronze_field").distinct(),
        TABLE_KEY,
        "inner",
    )
    comparison = (
        union_all([actual_fields, expected_fields.withColumn("promised", lit(True))])
        .groupBy(*SNAPSHOT_KEY, "bronze_field")
        .agg(
            expr("count(promised) > 0 AS promised"),
            expr("coalesce(sum(count), 0) AS n_rows_with_field"),
        )
    )
    drift_type = (
        when(~col("promised"), "unexpected")
        .when(expr("n_rows_with_field = 0"), "missing")
        .when(expr("n_rows_with_field < n_rows"), "partial")
    )
    return (
        lookup(comparison, row_counts, SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "bronze_field",
            drift_type.alias("problem"),
            "n_rows",
            "n_rows_with_field",
        )
        .filter("problem IS NOT NULL")
    )
