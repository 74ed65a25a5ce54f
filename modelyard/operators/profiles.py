"""Approximate distinct counts and medians using bounded-size sketches that merge before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from modelyard.functions import casts
from modelyard.functions.names import canonicalize_name
from modelyard.operators.exports import (
    repartition_by_entity,
    deduplicate_rows,
    with_entity,
)
from modelyard.operators.grain import ENTITY_KEY
from modelyard.scratch import checkpoint

# A theta sketch keeps the 2^14 lowest hashes. It is exact up to that many values and has a standard
# error of 0.8 percent above that. Unlike a HyperLogLog estimate, it does not depend on row order.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of the median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def catalog_cardinalities(attributes: DataFrame) -> DataFrame:
    """Estimate distinct entities, attribute names and attributes per area, plus a grand total row with a null area."""
    metric_hashes = {
        "approx_entities": xxhash64("entity"),
        "approx_attribute_names": xxhash64("attribute"),
        "approx_attributes": xxhash64("entity", "attribute"),
    }
    sketches = (
        _hll_sketch(value_hash).alias(name)
        for name, value_hash in metric_hashes.items()
    )
    per_area = checkpoint(
        attributes.groupBy("area").agg(count("*").alias("n_rows"), *sketches)
    )
    overall = per_area.agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(
            theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name)
            for name in metric_hashes
        ),
    )
    return per_area.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: theta_sketch_estimate(name) for name in metric_hashes}
    )


def field_profiles(exports: DataFrame) -> DataFrame:
    """Profile each exported attribute: null and numeric counts, max length, and approximate distinct count and median."""
    value = col("raw_value")
    # Deduplication spreads a table's rows across partitions. Without repartitioning by entity, every task
    # would shuffle a sketch for each field of each small table.
    return (
        repartition_by_entity(with_entity(deduplicate_rows(exports)))
        .select(*ENTITY_KEY, inline("cells"))
        .filter("field_name IS NOT NULL")
        .withColumn("number", when(casts.is_number(value), value.try_cast("double")))
        .groupBy(*ENTITY_KEY, canonicalize_name("field_name").alias("attribute"))
        .agg(
            count("*").alias("n_cells"),
            count_if(value.isNull()).alias("n_nulls"),
            count("number").alias("n_numbers"),
            F.max(length(value)).alias("max_length"),
            theta_sketch_estimate(
                _hll_sketch(when(value.isNotNull(), xxhash64(value)))
            ).alias("approx_distinct"),
            percentile_approx("number", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        )
    )


def _hll_sketch(value_hash: Column) -> Column:
    """Aggregate hashes into a theta sketch. Values must be hashed first because sketches ignore empty strings."""
    return theta_sketch_agg(value_hash, SKETCH_SIZE_LOG2)
