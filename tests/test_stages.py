"""Tests for persisted design stages, run individually, per area, end to end and after an interruption."""

import csv
import json
from dataclasses import replace

import pytest

from modelyard import Run
from modelyard.operators import catalog
from modelyard.plans import design
from modelyard.plans.inputs import Inputs
from modelyard.plans.quality import QUALITY_GATE, catalog_quality_gate
from modelyard.sinks.workspace import Workspace
from tests.support import to_multiset, write_tables

BLUEPRINT = [
    (
        *("007", "usos_diarios", "fact", 1, "id_ruta", "bigint", "alta", 2),
        *("particion_tiempo", "fecha", "mensual", "append_only"),
    ),
    (
        *("007", "ruta", "dimension", 1, "id_ruta", "bigint", "alta", 0),
        *("particion_tiempo_liviana", "vigente_desde", "trimestral", "scd2"),
    ),
    (
        "north",
        "patios",
        "referencia",
        1,
        "estado",
        "string",
        "media",
        0,
        "sin_particion",
        None,
        None,
        "scd1",
    ),
]


@pytest.fixture
def run(tmp_path):
    return Run(output_dir=str(tmp_path / "output"))


def dictionaries(data_dir, column_name, areas=("a", "b")):
    return write_tables(
        data_dir,
        dict_tables=[(area, "m", "Bus", "HECHO") for area in areas],
        dict_columns=[(area, "m", "Bus", column_name, "string") for area in areas],
    )


def test_infers_primary_key_by_name_with_type_from_first_model(spark, tmp_path):
    columns = [
        ("z", "codigo", "text"),
        ("z", "Id Bus", "text"),
        ("z", "bus_id", "int64"),
        ("m", "Bus ID", None),
        ("m", "bus id", "text"),
    ]
    data_dir = write_tables(
        tmp_path,
        dict_columns=[
            ("a", model, "Bus", name, source_type)
            for model, name, source_type in columns
        ],
    )
    assert design.infer_primary_keys(spark, data_dir).collect() == [
        ("a", "bus", "bus_id", "string", "alta")
    ]


def test_unions_separate_catalogs_by_column_name(spark, tmp_path):
    full_catalog = Inputs(spark, dictionaries(tmp_path, "Id"), Run()).dictionaries
    partial_catalog = full_catalog._replace(
        tables=full_catalog.tables.select("table_name", "model", "area")
    )
    assert to_multiset(
        catalog.union_catalogs([full_catalog, partial_catalog]).tables.select(
            "table_class"
        )
    ) == {("HECHO",): 2, (None,): 2}


def test_quality_gate_publishes_or_quarantines_rows_by_model(spark, small_dir, run):
    passed_by_model = {
        (row.area, row.model): row.passed
        for row in catalog_quality_gate(spark, small_dir, run).collect()
    }
    assert set(passed_by_model.values()) == {True, False}
    workspace = Workspace(spark, run)
    for name, df in Inputs(spark, small_dir, run).dictionaries._asdict().items():
        expected = [
            (*row, "published" if passed_by_model[row[:2]] else "quarantined")
            for row in df.collect()
        ]
        assert to_multiset(workspace.read(QUALITY_GATE, name)) == to_multiset(expected)
    models_with_violations = {
        row[:2] for row in workspace.read(QUALITY_GATE, "violations").collect()
    }
    assert models_with_violations == {
        model for model, has_passed in passed_by_model.items() if not has_passed
    }


def write_three_areas(data_dir):
    """Write three areas: one with an active and an orphaned model, one with only a measure, one with only an orphan."""
    active = ("007", "m")
    orphan = ("007", "gone")
    measure_only = ("Año/2", "m")
    return write_tables(
        data_dir,
        source_files=[
            (area, f"{model}.pbix", "/", 1, 1) for area, model in (active, measure_only)
        ],
        dict_tables=[
            (*active, "Bus", "HECHO"),
            (*active, "Bus", "OTRO"),
            (*orphan, "Old", None),
            ("lost", "m", "T", None),
        ],
        dict_columns=[
            (*active, "Bus", "Id", "int64"),
            (*active, "Ruta", 'a,"b"\nc', None),
            (*orphan, "Old", "Id", None),
        ],
        dict_measures=[(*measure_only, "T", "Total", "1")],
        dict_relationships=[(*active, "Ruta", "Id", "Bus", "Id")],
    )
