"""Data quality jobs that detect errors and conflicts in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import audits, conflicts
from modelyard.operators.catalog import Catalog
from modelyard.operators.grain import MODEL_KEY
from modelyard.operators.joins import lookup
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run
from modelyard.sinks.workspace import Workspace
from modelyard.sources import schemas
from modelyard.sources.store import StoreLayout, DatasetSpec

_VIOLATION_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in audits.RULE_COUNT_COLUMNS.values()
)

QUALITY_GATE = StoreLayout(
    "quality_gate",
    {
        "violations": DatasetSpec(f"{schemas.MODEL}, rule string, finding string"),
        "verdicts": DatasetSpec(
            f"{schemas.MODEL}, {_VIOLATION_COUNTS_SCHEMA}, passed boolean, n_catalog_rows bigint"
        ),
        **{
            name: DatasetSpec(
                f"{schemas.INPUT_TABLES[f'dict_{name}']}, zone string",
                partition_by=("zone",),
                sort_by=MODEL_KEY,
            )
            for name in Catalog._fields
        },
    },
)


def dangling_relationships(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find business relationships that reference a table missing from their model."""
    inputs = Inputs(spark, data_dir, run)
    return audits.dangling_relationships(
        inputs.table("dict_relationships"), inputs.table("dict_tables"), run.rules
    )


def invalid_measures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find measures whose formula is blank or still starts with an equals sign."""
    return audits.invalid_measures(Inputs(spark, data_dir, run).table("dict_measures"))


def facts_without_numbers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find fact tables with no numeric columns."""
    inputs = Inputs(spark, data_dir, run)
    return audits.facts_without_numbers(
        inputs.table("dict_tables"), inputs.table("dict_columns"), run.rules
    )


def uncatalogued_references(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find tables referenced by columns or relationships but missing from their model's table list."""
    inputs = Inputs(spark, data_dir, run)
    return audits.uncatalogued_references(
        *map(inputs.table, ("dict_tables", "dict_columns", "dict_relationships"))
    )


def catalog_quality_gate(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Audit every model, publish rows from passing models, quarantine the rest and return per-model results.

    Each catalog row is written once, to the ``published`` or ``quarantined`` zone partition of its relation.
    """
    catalog = Inputs(spark, data_dir, run).dictionaries
    workspace = Workspace(spark, run)
    with workspace.store(QUALITY_GATE).new_version(
        workspace.run_id, workspace.scope()
    ) as draft:
        draft.replace(violations=audits.find_violations(catalog, run.rules))
        draft.replace(
            verdicts=audits.summarize_violations(catalog, draft.read("violations"))
        )
        model_zones = draft.read("verdicts").selectExpr(
            *MODEL_KEY, "if(passed, 'published', 'quarantined') AS zone"
        )
        draft.replace(
            **catalog.map(lambda df: lookup(df, model_zones, MODEL_KEY))._asdict()
        )
    return workspace.read(QUALITY_GATE, "verdicts")


def name_collisions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find distinct raw names that normalize to the same canonical name and would collide in the warehouse."""
    inputs = Inputs(spark, data_dir, run)
    return conflicts.name_collisions(
        *map(inputs.table, ("dict_tables", "dict_columns", "dict_measures"))
    )


def attribute_type_conflicts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find attributes with conflicting data types across an area's models and report the most common type."""
    return conflicts.type_conflicts(Inputs(spark, data_dir, run).attributes)


def foreign_key_mismatches(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find inferred foreign keys that do not reference the declared target column or have mismatched types."""
    inputs = Inputs(spark, data_dir, run)
    return conflicts.foreign_key_mismatches(inputs.attributes, inputs.links)


def measure_definition_conflicts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find measures with the same name but different formulas within an area."""
    return conflicts.formula_conflicts(
        Inputs(spark, data_dir, run).table("dict_measures")
    )
