"""Jobs that derive lineage and dependencies from measure formulas and relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import lineage, topology
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run


def measure_references(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the columns and measures referenced by each formula, including unresolved references."""
    inputs = Inputs(spark, data_dir, run)
    return lineage.measure_references(
        inputs.table("dict_measures"), inputs.table("dict_columns")
    )


def unused_columns(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find columns not referenced by any measure or relationship, as candidates to omit from the warehouse."""
    inputs = Inputs(spark, data_dir, run)
    return lineage.unused_columns(
        *map(inputs.table, ("dict_columns", "dict_measures", "dict_relationships"))
    )


def measure_column_lineage(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Resolve each measure's column dependencies, including transitive ones through other measures."""
    return lineage.column_lineage(measure_references(spark, data_dir, run))


def table_reachability(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find the tables reachable from each table through relationships and flag ambiguous shortest paths."""
    return topology.reachability(Inputs(spark, data_dir, run).links)


def entity_subject_groups(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group each area's entities into connected components that can migrate to the warehouse independently."""
    inputs = Inputs(spark, data_dir, run)
    return topology.subject_groups(inputs.entities, inputs.links)


def entity_load_order(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Topologically sort each area's entities so that parents load before children, keeping cycles together."""
    inputs = Inputs(spark, data_dir, run)
    return topology.load_order(inputs.entities, inputs.links)
