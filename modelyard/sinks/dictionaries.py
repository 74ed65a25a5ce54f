"""Read and write each model's data dictionary and source signature."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modelyard.functions.periods import moment
from modelyard.operators import extraction
from modelyard.operators.catalog import (
    Catalog,
    classify_relationships,
    with_classified_columns,
)
from modelyard.operators.grain import MODEL_KEY
from modelyard.reporting import log_every_row, log_rows
from modelyard.scratch import materialize
from modelyard.sinks.workspace import Workspace
from modelyard.sources import schemas
from modelyard.sources.store import StoreLayout, DatasetSpec, Version
from modelyard.sources.tables import conform_to_schema, get_table_path

logger = logging.getLogger(__name__)

EXTRACTED_RELATIONS = {
    "tables": DatasetSpec(
        f"{schemas.INPUT_TABLES['dict_tables']}, file_name string", sort_by=MODEL_KEY
    ),
    "columns": DatasetSpec(
        f"{schemas.INPUT_TABLES['dict_columns']}, table_class string", sort_by=MODEL_KEY
    ),
    "measures": DatasetSpec(schemas.INPUT_TABLES["dict_measures"], sort_by=MODEL_KEY),
    "relationships": DatasetSpec(
        f"{schemas.INPUT_TABLES['dict_relationships']}, rel_class string",
        sort_by=MODEL_KEY,
    ),
}

# `outcomes` is an append-only log: each version records which models were extracted and why others were skipped.
DICTIONARIES = StoreLayout(
    "dictionaries",
    {
        **EXTRACTED_RELATIONS,
        "outcomes": DatasetSpec(f"{schemas.MODEL}, ok boolean, reason string"),
        "area_totals": DatasetSpec("area string, n_ok bigint, n_failed bigint"),
    },
    key_schema=schemas.MODEL,
    incremental=True,
)

SIGNATURES = StoreLayout(
    "signatures",
    {
        "signatures": DatasetSpec(
            f"{schemas.MODEL}, file_name string, file_path string, size_bytes bigint, mtime_ns bigint, "
            "extracted_at timestamp_ntz, origin string"
        )
    },
    key_schema=schemas.MODEL,
    incremental=True,
)


def import_dictionaries(workspace: Workspace, catalog: Catalog) -> None:
    """Bootstrap the store from existing data dictionaries."""
    relationships_df = classify_relationships(
        catalog.relationships, workspace.run.rules
    )
    relations = (
        with_classified_columns(catalog)
        ._replace(relationships=relationships_df)
        ._asdict()
    )
    workspace.store(DICTIONARIES).publish(
        workspace.run_id,
        {
            name: conform_to_schema(df, EXTRACTED_RELATIONS[name].schema)
            for name, df in relations.items()
        },
    )


def extract_models(
    workspace: Workspace, outcomes_df: DataFrame, files_df: DataFrame
) -> Version:
    """Overwrite the data dictionaries of models marked ``ok`` in ``outcomes_df``, in a single version.

    ``outcomes_df`` is evaluated several times and should be cheap to read. Other models are left unchanged.
    """
    store = workspace.store(DICTIONARIES)
    rules = workspace.run.rules
    valid_models_df = outcomes_df.filter("ok")
    totals_df = outcomes_df.groupBy("area").agg(
        expr("count_if(ok) AS n_ok"), expr("count_if(NOT ok) AS n_failed")
    )
    with store.new_version(workspace.run_id, scope=valid_models_df) as pending:
        pending.append(outcomes=outcomes_df, area_totals=totals_df)
        parsed_df = materialize(
            extraction.parse_models(files_df, valid_models_df, rules).drop(
                "n_measure_headers"
            )
        )
        pending.replace(**extraction.build_catalog(parsed_df, rules)._asdict())
        log_every_row(
            logger, logging.INFO, "Models per area", pending.read("area_totals")
        )
        failed_df = pending.read("outcomes").filter("NOT ok").drop("ok")
        log_rows(
            logger,
            logging.WARNING,
            "Models not extracted",
            failed_df,
            pending.path("outcomes"),
        )
    return store.version_of(workspace.run_id)


def stored_catalog(workspace: Workspace, version: Version | None = None) -> Catalog:
    """Read the current data dictionaries for the run's area, or only those written by ``version``."""
    if version is None:
        return Catalog(
            *(workspace.read(DICTIONARIES, name) for name in Catalog._fields)
        )
    return Catalog(
        *(
            workspace.store(DICTIONARIES).read_version(name, version)
            for name in Catalog._fields
        )
    )


def export_dictionaries(workspace: Workspace, data_dir: str) -> bool:
    """Export the current dictionaries as the four input tables for audits and views. Return False if none exist."""
    if not workspace.store(DICTIONARIES).newest():
        logger.warning(
            "No %s version in %s; nothing is exported",
            DICTIONARIES.name,
            workspace.root,
        )
        return False
    for name, df in stored_catalog(workspace)._asdict().items():
        conform_to_schema(df, schemas.INPUT_TABLES[f"dict_{name}"]).write.parquet(
            get_table_path(data_dir, f"dict_{name}")
        )
    return True


def import_signatures(workspace: Workspace, signed_folders: DataFrame) -> None:
    """Bootstrap the signature store from the valid signatures in the unpacked model folders."""
    valid_df = signed_folders.filter("signature_state = 'valid'").selectExpr(
        *MODEL_KEY, "signature.*", "'kept' AS origin"
    )
    workspace.store(SIGNATURES).publish(workspace.run_id, {"signatures": valid_df})


def upsert_signatures(workspace: Workspace, refreshed_df: DataFrame) -> None:
    """Upsert the source signatures of newly extracted models so the next run skips them."""
    signatures_df = refreshed_df.withColumns(
        {
            "extracted_at": moment(workspace.run.run_time),
            "origin": expr("if(was_signed, 'updated', 'inserted')"),
        }
    )
    workspace.store(SIGNATURES).publish(
        workspace.run_id, {"signatures": signatures_df}, scope=refreshed_df
    )
