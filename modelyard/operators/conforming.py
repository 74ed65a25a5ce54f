"""Build the refined layer: cast exported text to each entity's types and partition it according to its load plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    map_from_arrays,
    md5,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from modelyard import labels
from modelyard.functions import casts, cells, periods
from modelyard.functions.names import canonicalize_name
from modelyard.operators.exports import (
    repartition_by_entity,
    build_salted_join,
    estimate_task_count,
    with_entity,
)
from modelyard.operators.grain import ATTRIBUTE_KEY, ENTITY_KEY, SNAPSHOT_KEY
from modelyard.operators.joins import lookup, disable_broadcast

UNPARTITIONED = "unpartitioned"
NOT_TEMPORAL = "not_temporal"

_ROW_COLUMNS = ("row_id", *SNAPSHOT_KEY, "entity")
_AREA_TABLE_KEY = ("area", "table_name")


def cast_rows(exports: DataFrame, target_types: DataFrame) -> DataFrame:
    """Cast each exported row into per-attribute ``values``, listing cast failures in ``failed_attributes``.

    Fields missing from the entity's schema are dropped. A failed cast yields null and keeps the row. The output
    is repartitioned by entity across all sources, and any other input columns are preserved.

    Rows are never exploded into cells. Nearly all rows in a snapshot share the same fields, so each distinct
    header is mapped to the schema once and values are then looked up by index. This avoids shuffling
    field names with every row.
    """

    def get_raw_value(mapping: Column) -> Column:
        return col("cells")[mapping["index"]]

    def cast_value(mapping: Column) -> Column:
        return casts.to_typed_value(
            get_raw_value(mapping),
            mapping["target_type"],
            mapping["attribute"].alias("attribute"),
        )

    def get_failed_attribute(mapping: Column, value: Column) -> Column:
        return when(
            casts.is_empty(value) & get_raw_value(mapping).isNotNull(),
            mapping["attribute"],
        )

    keyed_rows = exports.withColumn("header_id", _header_id(col("cells.field_name")))
    keyed_rows = keyed_rows.withColumn("cells", col("cells.raw_value"))
    header_mappings = _map_headers_to_attributes(exports, target_types)
    n_tasks = estimate_task_count(exports)
    mapped_rows = build_salted_join(exports, _AREA_TABLE_KEY, n_tasks).lookup(
        keyed_rows, header_mappings, also_on=["header_id"], once=True
    )
    return (
        repartition_by_entity(with_entity(mapped_rows), n_tasks)
        .withColumn("slots", coalesce("slots", array()))
        .withColumn("values", transform("slots", cast_value))
        .withColumn(
            "failed_attributes",
            array_compact(zip_with("slots", "values", get_failed_attribute)),
        )
        .drop("cells", "header_id", "slots")
    )


def _header_id(field_names: Column) -> Column:
    """Return a 128-bit hash of the field names, preserving the positions of null names."""
    return unhex(md5(to_json(field_names)))


def _map_headers_to_attributes(
    exports: DataFrame, target_types: DataFrame
) -> DataFrame:
    """Map each distinct header to its sorted attributes, each with its target type and first cell ``index``."""
    headers = exports.selectExpr(
        *_AREA_TABLE_KEY, "cells.field_name AS header"
    ).distinct()
    header_fields = (
        with_entity(headers.withColumn("header_id", _header_id(col("header"))))
        .selectExpr(
            *_AREA_TABLE_KEY,
            "header_id",
            "entity",
            "posexplode(header) AS (index, field_name)",
        )
        .withColumn("attribute", canonicalize_name("field_name"))
    )
    # Few catalog attributes are exported. The types are already partitioned by their aggregation, so this join does not reshuffle them.
    exported_types = target_types.join(
        disable_broadcast(header_fields.select(*ATTRIBUTE_KEY).distinct()),
        list(ATTRIBUTE_KEY),
        "left_semi",
    )
    return (
        lookup(header_fields, disable_broadcast(exported_types), ATTRIBUTE_KEY, "inner")
        .repartition(*_AREA_TABLE_KEY, "header_id")
        .groupBy(*_AREA_TABLE_KEY, "header_id", "attribute", "target_type")
        .agg(F.min("index").alias("index"))
        .groupBy(*_AREA_TABLE_KEY, "header_id")
        .agg(
            sort_array(collect_list(struct("attribute", "target_type", "index"))).alias(
                "slots"
            )
        )
    )


def entity_table(
    typed_rows: DataFrame, area: str, entity: str, schema: Mapping[str, str]
) -> DataFrame:
    """Project one entity from :func:`cast_rows` into a wide table. ``schema`` maps attributes to target types.

    Lineage columns are prefixed with an underscore, so they cannot collide with canonical names.
    """

    def extract_column(attribute: str, target_type: str) -> Column:
        value = try_element_at("by_attribute", lit(attribute))
        if target_type not in casts.VALUE_FIELD_BY_TYPE:
            return value["text_value"].alias(attribute)
        return (
            value[casts.VALUE_FIELD_BY_TYPE[target_type]]
            .cast(target_type)
            .alias(attribute)
        )

    lineage_columns = (
        col(name).alias(f"_{name}")
        for name in ("row_id", "model", "snapshot_at", "failed_attributes")
    )
    return (
        typed_rows.filter((col("area") == area) & (col("entity") == entity))
        .withColumn("by_attribute", map_from_arrays("values.attribute", "values"))
        .select(
            *(
                extract_column(attribute, target_type)
                for attribute, target_type in schema.items()
            ),
            *lineage_columns,
        )
    )


def partition_layouts(load_plans: DataFrame, target_types: DataFrame) -> DataFrame:
    """Resolve the effective partition ``layout`` for each entity.

    Load plans choose the partition column by name, so it may not have a date or timestamp type.
    """
    column_types = target_types.withColumnRenamed("attribute", "partition_column")
    layout = (
        when(isnull("partition_column"), UNPARTITIONED)
        .when(col("target_type").isin(*casts.TIME_TYPES), col("grain"))
        .otherwise(NOT_TEMPORAL)
    )
    typed_plans = load_plans.join(
        column_types, [*ENTITY_KEY, "partition_column"], "left"
    )
    return typed_plans.select(*ENTITY_KEY, "partition_column", layout.alias("layout"))


def with_partition_value(exports: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return distinct rows of planned entities with a month or quarter ``partition_value`` (null for other layouts)."""
    layout, timestamp = col("layout"), col("time")
    raw_timestamp = cells.get_attribute_value("cells", col("partition_column"))
    period = when(layout == labels.MONTHLY, periods.month(timestamp)).when(
        layout == labels.QUARTERLY, periods.quarter(timestamp)
    )
    entity_rows = with_entity(exports)
    return (
        build_salted_join(entity_rows, ENTITY_KEY, estimate_task_count(exports))
        .lookup(entity_rows, layouts, "inner", once=True)
        .withColumn(
            "time", when(layout.isin(labels.MONTHLY, labels.QUARTERLY), raw_timestamp)
        )
        .withColumn("time", casts.parse_timestamp(timestamp))
        .select(
            *_ROW_COLUMNS,
            "cells",
            "partition_column",
            "layout",
            period.alias("partition_value"),
        )
    )
