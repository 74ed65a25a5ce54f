"""Tests for model change detection and for persisting dictionaries and signatures."""

import logging
from datetime import datetime

import pytest

from modelyard import Run
from modelyard.plans.extraction import (
    extract_area_catalogs,
    refresh_catalog,
    save_signatures,
)
from modelyard.plans.inputs import AreaError
from modelyard.plans.inventory import (
    detect_model_changes,
    load_signatures,
    resolve_area_settings,
)
from modelyard.sinks.dictionaries import DICTIONARIES, SIGNATURES, stored_catalog
from modelyard.sinks.workspace import Workspace
from tests.corpus import (
    DEPOTS,
    TWO_AREA_MODELS,
    MODEL_WITHOUT_RELATIONSHIPS,
    make_signature,
    make_folder_tables,
)
from tests.support import to_multiset, simulate_crash_on_publish, write_tables

OLD_MEASURES = [
    (area, model, "T", "old", "1")
    for area, model in [*TWO_AREA_MODELS, ("north", "gone")]
]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        **make_folder_tables(TWO_AREA_MODELS),
        dict_measures=OLD_MEASURES
    )


@pytest.fixture
def run(tmp_path):
    return Run(output_dir=str(tmp_path / "output"))


def test_model_states_map_to_expected_actions(spark, tmp_path):
    folders = {
        "incomplete": (True, False, 100, None, None),
        "current": (True, True, 1, None, make_signature("A", "current")),
        "adopted": (True, True, 1, 100, "{"),
        "stale": (True, True, 100, 99, None),
        "unpacked since": (
            True,
            True,
            100,
            None,
            make_signature("a", "unpacked since", 50),
        ),
        "not unpacked since": (True, True, 99, None, "{}"),
    }
    tables = make_folder_tables({("a", model): {} for model in [*folders, "new"]})
    tables["model_folders"] = [
        ("a", model, *folder) for model, folder in folders.items()
    ]
    changes_df = detect_model_changes(spark, write_tables(tmp_path, **tables))
    assert {row.model: (row.state, row.action) for row in changes_df.collect()} == {
        "new": ("new", "unpack"),
        "incomplete": ("incomplete", "unpack"),
        "current": ("current", "skip"),
        "adopted": ("adopted", "extract"),
        "stale": ("stale", "unpack"),
        "unpacked since": ("changed", "extract"),
        "not unpacked since": ("changed", "unpack"),
    }


def test_logs_warnings_for_corrupt_records(spark, tmp_path, caplog):
    # Synthetic truncated JSON.
    input_dir = write_tables(
        tmp_path,
        area_settings=[("a", "{")],
        model_folders=[("a", "m", True, True, 1, None, "{")],
    )
    assert (
        resolve_area_settings(spark, input_dir, base_dir="/bi/").first().input_path
        == "/bi/a/PBIXs"
    )
    assert load_signatures(spark, input_dir).first().signature_state == "corrupt"
    assert "Invalid settings, using the defaults: area=a" in caplog.text
    assert "Corrupt signatures: area=a model=m" in caplog.text


def test_rejects_unknown_or_unconfigured_area(spark, tmp_path):
    input_dir = write_tables(tmp_path, area_settings=[("bare", None)])
    with pytest.raises(AreaError, match="unknown"):
        extract_area_catalogs(spark, input_dir, Run(area="nowhere"))
    with pytest.raises(AreaError, match="no settings"):
        extract_area_catalogs(spark, input_dir, Run(area="bare"))


def test_extraction_recovers_from_crash_and_retains_rows_of_failed_model(
    spark, data_dir, run, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "modelyard")

    def read_stored_tables():
        return to_multiset(
            stored_catalog(Workspace(spark, run)).tables.select("model", "table_name")
        )

    with simulate_crash_on_publish(DICTIONARIES.name, 1):
        extract_area_catalogs(spark, data_dir, run)
    assert not read_stored_tables()

    extract_area_catalogs(spark, data_dir, run)
    assert read_stored_tables() == to_multiset(
        [("fares", "Usos Diarios"), ("fares", "Ruta"), ("depots", "Patios")]
    )
    assert "area=007 n_ok=1 n_failed=1" in caplog.text
    assert "model=broken reason=no_relationships" in caplog.text

    updated_dir = write_tables(
        tmp_path / "later",
        **make_folder_tables(
            {("007", "fares"): DEPOTS, ("north", "depots"): MODEL_WITHOUT_RELATIONSHIPS}
        )
    )
    extract_area_catalogs(spark, updated_dir, run)
    assert read_stored_tables() == to_multiset(
        [("fares", "Patios"), ("depots", "Patios")]
    )


def test_refresh_resumes_after_crash_before_publishing_signatures(spark, data_dir, run):
    workspace = Workspace(spark, run)
    with simulate_crash_on_publish(SIGNATURES.name, 2):
        refresh_catalog(spark, data_dir, run)
    assert workspace.read(SIGNATURES, "signatures").isEmpty()

    merged_df = refresh_catalog(spark, data_dir, run)
    measures_df = merged_df.filter("relation = 'measures'").select(
        "model", "item_name", "refreshed"
    )
    assert to_multiset(measures_df) == to_multiset(
        [("fares", "Recaudo", True), ("broken", "old", False), ("gone", "old", False)]
    )

    rerun_df = refresh_catalog(spark, data_dir, run)
    assert to_multiset(rerun_df.drop("refreshed")) == to_multiset(
        merged_df.drop("refreshed")
    )
    store = workspace.store(DICTIONARIES)
    assert store.versions()[-1].rows["columns"] == 0
    assert store.read_version("outcomes", store.versions()[-1]).collect() == [
        ("007", "broken", False, "no_relationships")
    ]


def test_save_signatures_is_idempotent(spark, data_dir, run):
    first_result = to_multiset(save_signatures(spark, data_dir, run))
    assert {(row[1], row[-1]) for row in first_result} == {
        ("fares", "inserted"),
        ("depots", "inserted"),
    }
    assert (
        to_multiset(
            save_signatures(
                spark,
                data_dir,
                Run(output_dir=run.output_dir, run_time=datetime(2030, 1, 1)),
            )
        )
        == first_result
    )
