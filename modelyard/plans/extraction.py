"""Jobs that extract and persist metadata from the definition files of unpacked models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelyard import labels
from modelyard.operators import catalog, extraction, inventory
from modelyard.operators.frames import tagged_union
from modelyard.operators.grain import MODEL_KEY
from modelyard.operators.joins import with_membership_flag
from modelyard.plans.inputs import AreaError, Inputs
from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import materialize
from modelyard.sinks import dictionaries
from modelyard.sinks.dictionaries import DICTIONARIES, SIGNATURES
from modelyard.sinks.workspace import Workspace


def extract_tables(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract and classify the tables of all unpacked models, excluding auto-generated tables."""
    return extraction.tables(Inputs(spark, data_dir, run).parsed_files, run.rules)


def extract_columns(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract every typed column with its table class."""
    return extraction.columns(Inputs(spark, data_dir, run).parsed_files, run.rules)


def extract_measures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract measures whose formula ends with a closing parenthesis, in data dictionary format."""
    return extraction.measures(Inputs(spark, data_dir, run).parsed_files)


def extract_relationships(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract the relationships of all models and classify each as business or technical."""
    return extraction.relationships(
        Inputs(spark, data_dir, run).parsed_files, run.rules
    )


def recover_full_measures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract every measure's full formula, including single-line and nested ones the data dictionaries miss."""
    return extraction.extract_full_measures(
        Inputs(spark, data_dir, run).table("model_files")
    )


def area_run_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count successful models, extracted rows and dropped measures per area."""
    inputs = Inputs(spark, data_dir, run)
    return extraction.build_run_report(inputs.status, inputs.parsed_files)


def extract_area_catalogs(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract and persist the data dictionary of every source model, and report each model's outcome.

    An invalid model is recorded with its failure reason and does not block the others.

    Raises:
        AreaError: If the requested area is unknown or has no settings.
    """
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    areas = inputs.table("area_settings")
    configured_areas = areas.filter("config_json IS NOT NULL")
    if run.area is not None and configured_areas.isEmpty():
        raise AreaError(
            f"Area {run.area!r} {'is unknown' if areas.isEmpty() else 'has no settings'}"
        )

    outcomes = materialize(
        with_membership_flag(
            inputs.status, configured_areas, ["area"], "configured"
        ).selectExpr(
            *MODEL_KEY,
            "ok AND configured AS ok",
            "if(configured, reason, 'no_settings') AS reason",
        )
    )
    version = dictionaries.extract_models(
        workspace, outcomes, inputs.table("model_files")
    )
    return _report_outcomes(outcomes, dictionaries.stored_catalog(workspace, version))


def refresh_catalog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Incrementally extract new and changed models, merge them into the stored catalog and return it in full.

    The first run in an output directory bootstraps from the data dictionary tables and folder signatures.
    Signatures are saved last, so the same models are extracted again after an interrupted run. The version's
    ``outcomes`` dataset lists the models that failed or must be unpacked again.
    """
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    if not workspace.store(DICTIONARIES).newest():
        dictionaries.import_dictionaries(workspace, inputs.of_all_areas().dictionaries)

    refresh_plan = _plan_refresh(inputs, workspace)
    outcomes = refresh_plan.filter("action != 'skip' OR NOT ok").selectExpr(
        *MODEL_KEY,
        "refresh AS ok",
        "coalesce(reason, if(refresh, NULL, 'unpack_again')) AS reason",
    )
    dictionaries.extract_models(workspace, outcomes, inputs.table("model_files"))
    dictionaries.upsert_signatures(workspace, refresh_plan.filter("refresh"))

    merged_catalog = catalog.flatten(dictionaries.stored_catalog(workspace))
    return with_membership_flag(
        merged_catalog, refresh_plan.filter("refresh"), MODEL_KEY, "refreshed"
    )


def save_signatures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert signatures to mark models ready for extraction as processed, and return all stored signatures.

    Runs only the last step of :func:`refresh_catalog`, for catalogs that are persisted by other means.
    """
    workspace = Workspace(spark, run)
    refresh_plan = _plan_refresh(Inputs(spark, data_dir, run), workspace)
    dictionaries.upsert_signatures(workspace, refresh_plan.filter("refresh"))
    return workspace.read(SIGNATURES, "signatures")


def _plan_refresh(inputs: Inputs, workspace: Workspace) -> DataFrame:
    if not workspace.store(SIGNATURES).newest():
        dictionaries.import_signatures(workspace, inputs.of_all_areas().signed_folders)
    signed_folders = inventory.with_stored_signatures(
        inputs.table("model_folders"), workspace.read(SIGNATURES, "signatures")
    )
    return materialize(
        inventory.build_refresh_plan(
            inputs.sources, signed_folders, inputs.table("model_files")
        )
    )


def _report_outcomes(outcomes: DataFrame, stored_catalog: catalog.Catalog) -> DataFrame:
    count_conditions = {
        f"n_{name}": f"relation = '{name}'" for name in stored_catalog._fields
    }
    count_conditions["n_facts"] = (
        f"relation = 'tables' AND table_class = '{labels.FACT_CLASS}'"
    )
    count_conditions["n_business_links"] = (
        f"rel_class = '{labels.BUSINESS_RELATIONSHIP}'"
    )
    counts = (
        tagged_union(stored_catalog._asdict(), "relation")
        .groupBy(*MODEL_KEY)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return outcomes.join(counts, list(MODEL_KEY), "left").selectExpr(
        *outcomes.columns,
        *(f"if(ok, coalesce({name}, 0), NULL) AS {name}" for name in count_conditions),
    )
