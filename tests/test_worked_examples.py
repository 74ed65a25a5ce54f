"""Test jobs against manually calculated expected rows. All input is synthetic, including the malformed JSON."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from modelyard.jobs import JOBS
from tests.corpus import DEPOTS, TWO_AREA_MODELS, make_folder_tables
from tests.support import to_multiset, write_tables

M, N = ("a", "m"), ("a", "n")


def make_timestamp(day):
    return datetime(2025, 1, day)


def make_route_change(change_id, change_day, operator, received):
    return (
        change_id,
        1,
        make_timestamp(change_day),
        "line",
        "bus",
        operator,
        "open",
        None,
        make_timestamp(received),
    )


def make_payment(usage_id, usage_day, passengers, received, route_id=1):
    return (
        usage_id,
        route_id,
        5,
        make_timestamp(usage_day),
        passengers,
        Decimal(2),
        make_timestamp(received),
    )


CATALOG = {
    "source_files": [
        ("a", "m.pbix", "/a/m.pbix", 1, 1),
        ("a", "old/n.pbix", "/a/old/n.pbix", 1, 1),
    ],
    "dict_tables": [
        (*M, "Viajes", " hecho "),
        (*M, "Viajes", "OTRO"),
        (*M, "Ruta", "DIMENSION"),
        (*M, "Ruta", " "),
        (*N, "RUTA", "HECHO"),
        (*N, "ruta", None),
    ],
    "dict_columns": [
        (*M, "Viajes", "Linea", "string"),
        (*M, "Viajes", "Valor", "currency"),
        (*M, "Ruta", "'Id Ruta'", "int64"),
        (*M, "Ruta", "Nombre", "string"),
        (*N, "RUTA", "id_ruta", "Double"),
        (*N, "Año", "Mes", None),
    ],
    "dict_measures": [
        (*M, "Viajes", "Total", "SUM(Viajes[Valor])"),
        (*M, "Viajes", "Doble", " = [Total] * 2"),
        (*N, "RUTA", "TOTAL", "1"),
        (*N, "RUTA", "Vacía", "\t"),
    ],
    "dict_relationships": [
        (*M, "Viajes", "Linea", "Ruta", "Nombre"),
        (*N, "Viajes", "x", "RUTA", None),
        (*N, "RUTA", "id_ruta", "LocalDateTable_1", "Date"),
    ],
}

REVISED_CATALOG = {
    **make_folder_tables({M: DEPOTS}),
    "dict_tables": [(*M, "Patios", "OTRO")] * 2,
    "dict_columns": [(*M, "Patios", "Nombre", "int64"), (*M, "Patios", "Id", "int64")],
}

EXPORTS = {
    "dict_columns": [
        (*M, "Bus", "Id", None),
        (*M, "Bus", "Patio", None),
        (*M, "Patio", "Id", None),
        (*M, "Patio", "Sede", None),
    ],
    "dict_relationships": [(*M, "Bus", "Patio", "Patio", "Id")],
    "table_exports": [
        (1, *M, "Bus", make_timestamp(1), [("Id", "1"), ("Patio", "gone")]),
        (2, *M, "Bus", make_timestamp(1), [("Id", "2")]),
        (
            3,
            *M,
            "Bus",
            make_timestamp(2),
            [("Id", "1"), ("Patio", "07"), ("Color", "red")],
        ),
        (4, *M, "Bus", make_timestamp(2), [("ID", "3"), ("Patio", "7")]),
        (5, *M, "Patio", make_timestamp(1), [("Id", "7")]),
    ],
}

FEEDS = {
    "route_changes": [
        make_route_change(1, 10, "B", received=1),
        make_route_change(2, 5, "A", received=2),
        make_route_change(3, 10, "C", received=3),
    ],
    "route_usage": [
        make_payment(1, 4, 1, 20),
        make_payment(2, 5, 1, 20),
        make_payment(2, 5, 9, 21),
        make_payment(3, 10, None, 22),
    ],
}

FOLDERS = {
    "area_settings": [
        ("a", '{"paths":{"log_file":{"k":1,"k":2},"output":"y"},"area_id":"ID"}')
    ],
    "model_folders": [
        (
            *M,
            True,
            True,
            1,
            None,
            '{"pbix_size":{"z":{"a":1,"a":2}},"pbix_name":"x","pbix_mtime_ns":5}',
        )
    ],
    "output_files": [
        (
            "a",
            "PBIXs_output/consolidado/Diccionario_Consolidado_1.xlsx",
            1,
            make_timestamp(2),
        ),
        (
            "a",
            "PBIXs_output/normalizado/Diccionario_Normalizado_1.xlsx",
            1,
            make_timestamp(1),
        ),
        (
            "a",
            "PBIXs_output/silver/entidades/11_EntidadesCanonicas_1.xlsx",
            1,
            make_timestamp(3),
        ),
    ],
}

EXAMPLES = {
    "dangling_relationships": (CATALOG, [(*N, "Viajes", "x", "RUTA", None, "from")]),
    "invalid_measures": (
        CATALOG,
        [
            (*M, "Viajes", "Doble", " = [Total] * 2", "leading_equals"),
            (*N, "RUTA", "Vacía", "\t", "blank"),
        ],
    ),
    "facts_without_numbers": (CATALOG, [(*M, "Viajes", 2)]),
    "uncatalogued_references": (
        CATALOG,
        [(*N, "Año", 1, 0), (*N, "Viajes", 0, 1), (*N, "LocalDateTable_1", 0, 1)],
    ),
    "orphan_models": (CATALOG, [(*N, 2, 2, 2, 2)]),
    "classify_columns": (
        CATALOG,
        [
            (*M, "Viajes", "Linea", "string", " hecho ", True),
            (*M, "Viajes", "Valor", "currency", " hecho ", True),
            (*M, "Ruta", "'Id Ruta'", "int64", "DIMENSION", False),
            (*M, "Ruta", "Nombre", "string", "DIMENSION", False),
            (*N, "RUTA", "id_ruta", "Double", "HECHO", False),
            (*N, "Año", "Mes", None, None, False),
        ],
    ),
    "bronze_objects": (
        {"dict_tables": [(*M, "Año 2", "HECHO"), (*M, "Año 2", None), (*M, "%", None)]},
        [
            (*M, "Año 2", "bronze_a_o_2", "snapshot", "m::Año 2"),
            (*M, "%", "bronze_%", "snapshot", "m::%"),
        ],
    ),
    "fact_dimension_matrix": (CATALOG, [("a", "viajes", "ruta", 1, 1, 1, False)]),
    "unused_columns": (
        CATALOG,
        [(*M, "Ruta", "'Id Ruta'", "id ruta", False), (*N, "Año", "Mes", "mes", True)],
    ),
    "measure_column_lineage": (
        CATALOG,
        [(*M, "total", "viajes", "valor", 1), (*M, "doble", "viajes", "valor", 2)],
    ),
    "name_collisions": (CATALOG, [(*N, "table", None, "ruta", 2, "RUTA | ruta")]),
    "attribute_type_conflicts": (
        CATALOG,
        [
            ("a", "ruta", "id_ruta", "bigint", 1, "m", True),
            ("a", "ruta", "id_ruta", "double", 1, "n", False),
        ],
    ),
    "foreign_key_mismatches": (
        CATALOG,
        [
            (
                "a",
                "viajes",
                "linea",
                "ruta",
                "nombre",
                "id_ruta",
                "string",
                "string",
                True,
                False,
                1,
            )
        ],
    ),
    "measure_definition_conflicts": (
        CATALOG,
        [("a", "total", 1, "1", 1), ("a", "total", 2, "sum(viajes[valor])", 1)],
    ),
    "area_run_report": (
        make_folder_tables(TWO_AREA_MODELS),
        [
            ("007", 2, 1, 1, 2, 5, 1, 2, 1, 0, 0),
            ("north", 1, 1, 0, 1, 2, 0, 0, 0, 0, 0),
        ],
    ),
    "diff_catalog_versions": (
        REVISED_CATALOG,
        [
            (*M, "tables", "Patios", None, None, None, None, "expected", 1),
            (*M, "columns", "Patios", "Nombre", "int64", None, None, "expected", 1),
            (*M, "columns", "Patios", "Id", "int64", None, None, "expected", 1),
            (*M, "columns", "Patios", "Nombre", "string", None, None, "actual", 1),
            (*M, "columns", "Patios", "Estado", "string", None, None, "actual", 1),
        ],
    ),
    "column_drift": (
        {
            **REVISED_CATALOG,
            "dict_relationships": [(*M, "Bus", "Patio", "PATIOS", "id")],
        },
        [
            (*M, "patios", "nombre", "retyped", "bigint", "string", 0),
            (*M, "patios", "id", "removed", "bigint", None, 1),
            (*M, "patios", "estado", "added", None, "string", 0),
        ],
    ),
    "design_changes": (
        REVISED_CATALOG,
        [("a", "patios", "changed", "id", "estado", None, None)],
    ),
    "snapshot_changes": (
        EXPORTS,
        [
            (*M, "Bus", make_timestamp(1), "1", "insert", None),
            (*M, "Bus", make_timestamp(1), "2", "insert", None),
            (*M, "Bus", make_timestamp(2), "1", "update", "color,patio"),
            (*M, "Bus", make_timestamp(2), "2", "delete", None),
            (*M, "Bus", make_timestamp(2), "3", "insert", None),
            (*M, "Patio", make_timestamp(1), "7", "insert", None),
        ],
    ),
    "bronze_contract_drift": (
        EXPORTS,
        [
            (*M, "Bus", make_timestamp(1), "patio", "partial", 2, 1),
            (*M, "Bus", make_timestamp(2), "color", "unexpected", 2, 1),
            (*M, "Patio", make_timestamp(1), "sede", "missing", 1, 0),
        ],
    ),
    "check_foreign_keys": (EXPORTS, [(*M, "bus", "patio", "patio", "07", "id", 1)]),
    "load_append_only": (
        FEEDS,
        [(*FEEDS["route_usage"][index], "2025-01") for index in (0, 1, 3)],
    ),
    "load_scd1": (
        FEEDS,
        [(1, 3, make_timestamp(10), "line", "bus", "C", "open", None)],
    ),
    "usage_by_route_version": (
        FEEDS,
        [
            ("2025-01", False, None, None, 1, 1, 1, Decimal(2)),
            ("2025-01", True, "A", "bus", 1, 1, 1, Decimal(2)),
            ("2025-01", True, "C", "bus", 1, 1, 0, Decimal(2)),
        ],
    ),
    "load_signatures": (FOLDERS, [(*M, "valid", "x", None, None, 5, None)]),
    "resolve_area_settings": (
        FOLDERS,
        [
            (
                "a",
                "ok",
                "ID",
                False,
                *(
                    f"/srv/bi/a/{name}"
                    for name in (
                        "PBIXs",
                        "PBIXs_descompuestos",
                        "y",
                        "proceso_pbix.log",
                    )
                ),
                True,
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently in a thread pool, since one small job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in selected_jobs
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: to_multiset(JOBS[job](spark, input_dirs[job])), name
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name][1])
