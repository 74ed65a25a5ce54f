"""Warehouse design views computed directly from the data dictionary tables. Nothing is persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import catalog, entities, keys, policies, profiles, targets
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run


def reclassify_tables(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify each catalog table using the naming rules and flag mismatches with its manual label."""
    inputs = Inputs(spark, data_dir, run)
    return catalog.compare_classes(
        inputs.table("dict_tables"), inputs.table("dict_columns"), run.rules
    )


def classify_columns(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Add the manually assigned table class to each catalog column, for filtering by fact or dimension."""
    inputs = Inputs(spark, data_dir, run)
    return catalog.attach_table_class(
        inputs.table("dict_columns"), inputs.table("dict_tables")
    )


def canonical_type_usage(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Map each source type in use to its canonical type and identify types with no mapping in the rules."""
    return catalog.type_usage(
        Inputs(spark, data_dir, run).table("dict_columns"), run.rules
    )


def build_entities(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build one entity, with its kind, per distinct table and class."""
    return Inputs(spark, data_dir, run).entities.distinct()


def build_attributes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build one typed attribute per distinct column and flag key candidates by name."""
    return Inputs(spark, data_dir, run).distinct_attributes


def build_entity_links(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build one link between the attributes of two entities per distinct relationship."""
    return Inputs(spark, data_dir, run).links.distinct()


def infer_primary_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Infer one primary key per entity from attribute names across all models in the area."""
    return Inputs(spark, data_dir, run).primary_keys


def infer_foreign_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Derive a foreign key from each link, referencing the parent's inferred primary key."""
    inputs = Inputs(spark, data_dir, run)
    return keys.foreign_keys(inputs.links, inputs.primary_keys)


def bronze_objects(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the bronze object name and lineage key for each catalog table."""
    return targets.bronze_objects(Inputs(spark, data_dir, run).tables)


def entity_blueprint(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return one row per entity with its keys, partitioning and history policy."""
    inputs = Inputs(spark, data_dir, run)
    designs = policies.designs(inputs.entities, inputs.attributes, run.rules)
    return policies.blueprint(designs, keys.foreign_key_links(inputs.links))


def silver_table_schemas(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Merge each entity's columns from all models into one ordered and typed table schema."""
    return targets.silver_schemas(Inputs(spark, data_dir, run).attributes)


def fact_dimension_matrix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the fact-to-dimension bus matrix, showing which dimensions must be conformed within an area."""
    inputs = Inputs(spark, data_dir, run)
    return entities.fact_dimension_matrix(inputs.entities, inputs.links)


def approx_catalog_cardinalities(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return approximate distinct counts of entities and attributes, per area and overall."""
    return profiles.catalog_cardinalities(Inputs(spark, data_dir, run).attributes)
