"""Jobs that detect drift between the stored data dictionaries and the current models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import catalog, drift, entities, extraction, inventory
from modelyard.operators.grain import MODEL_KEY
from modelyard.operators.joins import lookup
from modelyard.plans.inputs import Inputs
from modelyard.rules import Rules
from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import materialize


def diff_catalog_versions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare each model's stored data dictionary with a fresh extraction and return the rows that differ."""
    inputs = Inputs(spark, data_dir, run)
    parsed_files = materialize(inputs.parsed_files.drop("n_measure_headers"))
    common_models = (
        catalog.count_rows_per_model(inputs.dictionaries)
        .select(*MODEL_KEY)
        .intersect(parsed_files.select(*MODEL_KEY).distinct())
    )
    differences = drift.diff_catalogs(
        inputs.dictionaries, extraction.build_catalog(parsed_files, run.rules)
    )
    return lookup(differences, common_models, MODEL_KEY, "inner")


def column_drift(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report attribute additions, removals and type changes since a model was catalogued, with affected links."""
    inputs = Inputs(spark, data_dir, run)
    current_attributes = _attributes(
        extraction.columns(inputs.parsed_files, run.rules), run.rules
    )
    return drift.attribute_drift(inputs.attributes, current_attributes, inputs.links)


def design_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report entities whose key or partition column would change if the catalog were refreshed."""
    inputs = Inputs(spark, data_dir, run)
    model_files = inputs.table("model_files")
    refresh_plan = inventory.build_refresh_plan(
        inputs.sources, inputs.signed_folders, model_files
    )
    models_to_refresh = materialize(refresh_plan.filter("refresh").select(*MODEL_KEY))
    extracted_columns = extraction.columns(
        extraction.parse_models(model_files, models_to_refresh, run.rules), run.rules
    )
    merged_columns = catalog.replace_models(
        inputs.table("dict_columns"), extracted_columns, models_to_refresh
    )
    return drift.design_changes(
        inputs.attributes, _attributes(merged_columns, run.rules), run.rules
    )


def _attributes(columns: DataFrame, rules: Rules) -> DataFrame:
    return entities.as_attributes(catalog.normalize_columns(columns, rules), rules)
