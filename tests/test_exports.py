"""Tests for landing, casting, partitioning and validating exported rows."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from modelyard import Run, labels, sql_text
from modelyard.operators import conforming, key_checks, key_discovery, snapshots
from modelyard.operators.exports import from_table
from modelyard.plans import warehouse
from modelyard.sinks.warehouse import BRONZE, CONFORMED, REFINED, land_snapshots
from modelyard.sinks.workspace import Workspace
from modelyard.sources.schemas import INPUT_TABLES
from tests.support import (
    to_multiset,
    create_df,
    run_duckdb_query,
    simulate_crash_on_publish,
    write_tables,
)

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)


@pytest.fixture
def run(tmp_path):
    return Run(output_dir=str(tmp_path / "output"))


def make_export_row(row_id, cells, table="Bus", model="m", snapshot_at=MAY):
    return (
        row_id,
        "a",
        model,
        table,
        snapshot_at,
        list(cells.items()) if isinstance(cells, dict) else cells,
    )


def test_converts_table_to_snapshot(spark):
    source_df = create_df(
        spark, "id int, `Cod. Bus` string, alta date", [(7, None, date(2025, 1, 2))]
    )
    exported_df = from_table(source_df, "a", "m", "Bus", MAY, source_df["id"])
    assert exported_df.collect() == [
        make_export_row(7, {"id": "7", "Cod. Bus": None, "alta": "2025-01-02"})
    ]
    assert exported_df.dtypes == create_df(spark, "table_exports", []).dtypes


def test_reloading_snapshot_overwrites_only_that_snapshot(spark, run):
    store = Workspace(spark, run).store(BRONZE)
    tables_df = create_df(spark, "dict_tables", [("a", "m", "Bus", None)])

    def land_rows(*rows):
        land_snapshots(store, create_df(spark, "table_exports", rows), tables_df, "run")

    land_rows(
        make_export_row(1, {"Id Bus": " 1"}),
        make_export_row(2, {"Id Bus": "2"}, snapshot_at=JUNE),
    )
    land_rows(
        make_export_row(3, {"Id": "1", "ID": "2"}, snapshot_at=JUNE),
        make_export_row(4, [None], snapshot_at=JUNE),
        make_export_row(5, {"Id": "1"}, table="bus"),
    )
    assert store.read("rows").orderBy("row_id").select(
        "row_id", "zone", "reason", "cells"
    ).collect() == [
        (1, "landed", None, [("id_bus", " 1")]),
        (3, "quarantined", "colliding", [("Id", "1"), ("ID", "2")]),
        (4, "quarantined", "malformed", [None]),
        (5, "quarantined", "unknown_table", [("Id", "1")]),
    ]


def test_conforms_entity_sources_into_one_typed_table(spark, run, tmp_path):
    columns = [
        ("a", "m", "Bus", "Alta", "date"),
        ("a", "m", "Bus", "Sillas", "int8"),
        ("a", "n", "BUS", "Valor", "decimal"),
    ]
    max_precision_value = "1234567890123456789012345678.0123456789"
    exports = [
        make_export_row(
            1,
            {
                "Sillas": "40",
                "Alta": "2025-01-02 10:00:00",
                "SILLAS": "1",
                "Extra": "x",
            },
        ),
        make_export_row(
            2, {"valor": max_precision_value, "sillas": "400"}, table="BUS", model="n"
        ),
        make_export_row(3, None),
    ]
    warehouse.conform_entity_values(
        spark, write_tables(tmp_path, dict_columns=columns, table_exports=exports), run
    )
    schema = {"alta": "date", "sillas": "tinyint", "valor": "decimal(38,10)"}
    entity_df = conforming.entity_table(
        Workspace(spark, run).read(CONFORMED, "rows"), "a", "bus", schema
    )
    assert entity_df.dtypes[:3] == list(schema.items())
    assert entity_df.orderBy("_row_id").select(
        *schema, "_failed_attributes"
    ).collect() == [
        (date(2025, 1, 2), 40, None, []),
        (None, None, Decimal(max_precision_value), ["sillas"]),
        (None, None, None, []),
    ]


def test_values_stay_aligned_with_missing_and_unnamed_cells(spark):
    rows = [
        *[make_export_row(1, [None, (None, "5"), ("Sillas", "40"), ("Nota", None)])]
        * 2,
        make_export_row(2, [("Nota", ""), ("SILLAS", None), ("Sillas", "41")]),
        make_export_row(3, []),
        make_export_row(4, None),
        make_export_row(5, {"Sillas": "42"}, "Unknown"),
    ]
    target_types_df = create_df(
        spark,
        "area string, entity string, attribute string, target_type string",
        [
            ("a", "bus", "sillas", "int"),
            ("a", "bus", "nota", "string"),
            ("a", "bus", "unused", "int"),
        ],
    )
    typed_df = conforming.cast_rows(
        create_df(spark, "table_exports", rows), target_types_df
    ).orderBy("row_id")
    assert typed_df.select(
        "values.attribute", "values.int_value", "values.text_value", "failed_attributes"
    ).collect() == [
        (["nota", "sillas"], [None, 40], [None, None], []),
        (["nota", "sillas"], [None, None], ["", None], []),
        *[([], [], [], [])] * 3,
    ]


def test_partitions_by_period_and_overwrites_on_rerun(spark, run, tmp_path, caplog):
    catalog = {
        "dict_tables": [("a", "m", "Bus", "HECHO"), ("a", "m", "Aviso", "OTRO")],
        "dict_columns": [
            ("a", "m", "Bus", "Fecha", "date"),
            ("a", "m", "Aviso", "Mensaje Mes", "string"),
        ],
    }
    first_exports = [make_export_row(1, {"Fecha": "2024-12-31"})]
    second_exports = [
        make_export_row(2, {"Fecha": "2025-03-01"}),
        make_export_row(3, {"Fecha": "soon"}),
        make_export_row(4, {"Mensaje Mes": "x"}, "Aviso"),
    ]
    for name, exports in (("first", first_exports), ("second", second_exports)):
        report_df = warehouse.write_partitioned_entities(
            spark, write_tables(tmp_path / name, **catalog, table_exports=exports), run
        )
    assert to_multiset(
        report_df.select("entity", "layout", "partition_value")
    ) == to_multiset(
        [
            ("bus", "mensual", "2025-03"),
            ("bus", "mensual", "unknown"),
            ("aviso", "not_temporal", None),
        ]
    )
    (march_partition,) = Path(run.output_dir).rglob("partition_value=2025-03")
    assert spark.read.parquet(str(march_partition)).select("row_id").collect() == [(2,)]
    assert "entity=aviso partition_column=mensaje_mes" in caplog.text


def test_loaded_table_retains_history_after_removal_from_catalog(
    spark, run, tmp_path, caplog
):
    catalog = {
        "dict_tables": [("a", "m", "Bus", "DIMENSION")],
        "dict_columns": [
            ("a", "m", "Bus", name, "string") for name in ("Id", "Version")
        ],
    }
    first_dir = write_tables(
        tmp_path / "first",
        **catalog,
        table_exports=[make_export_row(1, {"Id": "7", "Version": "a"})],
    )
    later_exports = [
        make_export_row(2, {"Id": "7", "Version": "b"}, snapshot_at=JUNE),
        make_export_row(3, {"Id": "1"}, "Stray"),
    ]
    for data_dir in (
        first_dir,
        write_tables(tmp_path / "second", table_exports=later_exports),
    ):
        history_df = warehouse.load_entities_by_plan(
            spark, data_dir, replace(run, batches=1)
        )
    assert to_multiset(
        history_df.select("row_id", "valid_from", "valid_to")
    ) == to_multiset([(1, MAY, JUNE), (2, JUNE, None)])
    assert (
        "Exported tables without a plan: area=a model=m table_name=Stray" in caplog.text
    )


def test_key_checks_support_arbitrary_tables(spark):
    df = create_df(
        spark,
        "id int, name string",
        [(1, "a"), (1, "a"), (2, "b"), (2, None), (3, None), (None, "c")],
    )
    assert key_checks.key_report(df, "id", compared=["name"]).first().asDict() == {
        "n_rows": 6,
        "n_null_keys": 1,
        "n_distinct_keys": 3,
        "n_duplicated_keys": 2,
        "n_conflicting_keys": 1,
        "key_holds": False,
    }
    parent_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    assert to_multiset(key_checks.orphan_keys(df, parent_df, ["id"])) == to_multiset(
        [(2, 2), (3, 1)]
    )


def test_finds_composite_key_in_last_fields_of_wide_table(spark):
    non_key_fields = [f"f{i:02d}" for i in range(80)]
    key_pairs = list(enumerate(product("01", "012")))
    rows = [
        *(
            make_export_row(
                row_id,
                {
                    **dict.fromkeys(non_key_fields, "x" if row_id < 4 else "y"),
                    "p": p,
                    "q": q,
                },
                "Wide",
            )
            for row_id, (p, q) in key_pairs
        ),
        *(
            make_export_row(
                10 + row_id, {"p": p, "q": q if row_id else None, "r": p}, "Keyless"
            )
            for row_id, (p, q) in key_pairs
        ),
        make_export_row(20, {"p": "1", "q": "2"}, "Twins"),
        make_export_row(21, {"q": "2", "p": "1"}, "Twins"),
    ]
    keys_df = key_discovery.find_unique_keys(create_df(spark, "table_exports", rows))
    expected = [
        ("Wide", 6, 0, "p", "q"),
        ("Keyless", 6, 0, None, None),
        ("Twins", 2, 0, None, None),
    ]
    assert to_multiset(keys_df.drop("area", "model")) == to_multiset(expected)


def test_foreign_key_requires_90_percent_inclusion_in_unique_field(spark):
    rows = [
        *(make_export_row(i, {"id": str(i), "kind": str(i % 9)}) for i in range(10)),
        *(
            make_export_row(
                20 + i, {"near": str(i % 10 + 1), "far": str(i % 10 + 2)}, "Trips"
            )
            for i in range(12)
        ),
    ]
    dependencies_df = key_discovery.find_inclusion_dependencies(
        create_df(spark, "table_exports", rows)
    )
    assert dependencies_df.collect() == [
        ("a", "m", "Trips", "near", "Bus", "id", 10, 9, 0.9)
    ]


def test_foreign_key_discovery_ignores_duplicates_nulls_and_older_snapshots(spark):
    buses = [make_export_row(i, {"id": str(i), "twin": str(i)}) for i in range(4)]
    rows = [
        *buses * 2,
        *(
            make_export_row(10 + i, {"bus": str(i % 3), "few": str(i % 2)}, "Trips")
            for i in range(6)
        ),
        make_export_row(
            16, [("bus", None), ("bus", "99"), (None, "98"), None], "Trips"
        ),
        make_export_row(17, None, "Trips"),
        make_export_row(18, {"bus": "97"}, "Trips", snapshot_at=datetime(2025, 4, 1)),
        *(make_export_row(20 + i, {"id": str(i)}, "Gaps") for i in range(3)),
        make_export_row(23, [], "Gaps"),
        *(make_export_row(30 + i, {"id": str(i)}, model="other") for i in range(4)),
    ]
    dependencies_df = key_discovery.find_inclusion_dependencies(
        create_df(spark, "table_exports", rows)
    )
    assert to_multiset(dependencies_df) == to_multiset(
        ("a", "m", *child, "Bus", parent_field, 3, 3, 1.0)
        for child in [("Trips", "bus"), ("Gaps", "id")]
        for parent_field in ("id", "twin")
    )


VERSIONED_BUS = {
    "dict_tables": [("a", "m", "Bus", "DIMENSION"), ("a", "m", "Stray", None)],
    "dict_columns": [
        ("a", "m", "Bus", "Id", "int64"),
        ("a", "m", "Bus", "Version", "string"),
    ],
}
JULY = datetime(2025, 7, 1)


def test_late_arriving_snapshot_splits_validity_interval(spark, run, tmp_path):
    version_a, version_b = ({"Id": "7", "Version": version} for version in "AB")
    export_batches = {
        "early": [
            make_export_row(1, version_a),
            make_export_row(3, version_a, snapshot_at=JULY),
        ],
        "late": [make_export_row(2, version_b, snapshot_at=JUNE)],
    }
    for name, exports in export_batches.items():
        data_dir = write_tables(tmp_path / name, **VERSIONED_BUS, table_exports=exports)
        history_df = warehouse.load_entities_by_plan(
            spark, data_dir, replace(run, batches=1)
        )
    assert to_multiset(
        history_df.select("row_id", "valid_from", "valid_to")
    ) == to_multiset([(1, MAY, JUNE), (2, JUNE, JULY), (3, JULY, None)])


def test_end_to_end_load_reconciles_row_counts_and_resumes_after_crash(
    spark, run, tmp_path
):
    exports = [
        make_export_row(1, {"Id": "7", "Version": "superseded"}),
        *[make_export_row(2, {"Id": "7", "Version": "A"})] * 2,
        make_export_row(3, {"Id": "N/D", "Version": None, "Extra": "x"}),
        make_export_row(4, {"Version": "no key"}),
        make_export_row(5, None),
        make_export_row(6, {"ID": "7", "version": "A"}, snapshot_at=JUNE),
        make_export_row(7, {"Id": "N/D", "Version": "B"}, snapshot_at=JUNE),
        make_export_row(8, {"Id": "1"}, "Stray"),
        make_export_row(9, {"Id": "1"}, "Unknown"),
    ]
    data_dir = write_tables(tmp_path, **VERSIONED_BUS, table_exports=exports)
    run = replace(run, run_id="may")
    with simulate_crash_on_publish(REFINED.name, 1):
        warehouse.load_warehouse_end_to_end(spark, data_dir, run)
    assert to_multiset(
        warehouse.load_warehouse_end_to_end(spark, data_dir, run).drop("area", "model")
    ) == to_multiset(
        [
            ("Bus", MAY, 5, 1, 0, 1, 1, 0, 2, 4, 1),
            ("Bus", JUNE, 2, 0, 0, 0, 0, 1, 1, 2, 1),
            ("Stray", MAY, 1, 0, 1, 0, 0, 0, 0, 0, 0),
            ("Unknown", MAY, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        ]
    )
    workspace = Workspace(spark, run)
    assert len(workspace.store(BRONZE).versions()) == 1
    assert workspace.read(REFINED, "quarantine").select(
        "row_id", "reason"
    ).collect() == [(4, "no_key")]
    refined_df = (
        workspace.read(REFINED, "rows")
        .orderBy("row_id")
        .select("row_id", "lineage_key", "valid_to", "failed_attributes")
    )
    assert refined_df.collect() == [
        (2, "m::Bus", None, []),
        (3, "m::Bus", JUNE, ["id"]),
        (7, "m::Bus", None, ["id"]),
    ]


def test_refined_layer_without_key_counts_is_rebuilt_then_reused(spark, run, tmp_path):
    exports = [
        make_export_row(1, {"Id": "7"}),
        make_export_row(2, {"Id": "7"}),
        make_export_row(3, {"Id": None}),
    ]
    data_dir = write_tables(tmp_path, **VERSIONED_BUS, table_exports=exports)
    run = replace(run, run_id="may")
    Workspace(spark, run).store(REFINED).publish(
        "may", {"rows": Workspace(spark, run).read(REFINED, "rows")}
    )
    for _ in range(2):
        reconciliation_df = warehouse.load_warehouse_end_to_end(spark, data_dir, run)
        assert reconciliation_df.drop("area", "model").collect() == [
            ("Bus", MAY, 3, 0, 0, 1, 1, 0, 1, 1, 0)
        ]
    assert len(Workspace(spark, run).store(REFINED).versions()) == 2


def test_history_strategies_handle_duplicates_and_missing_keys(spark):
    rows = [
        make_export_row(1, {"id": "7", "note": "superseded"}),
        *[make_export_row(2, {"id": "7", "note": None})] * 2,
        make_export_row(3, {"id": "8"}),
        make_export_row(4, {"id": None}),
        make_export_row(5, None),
        make_export_row(6, [], snapshot_at=JUNE),
        make_export_row(7, {"id": "7"}, snapshot_at=JUNE),
        make_export_row(8, {"note": "", "id": "7"}, snapshot_at=JULY),
        make_export_row(9, {"id": ""}, snapshot_at=JULY),
    ]
    expected_ids = {
        labels.APPEND_ONLY: [2, 3, 9],
        labels.SCD_TYPE_1: [3, 8, 9],
        labels.SCD_TYPE_2: [2, 3, 8, 9],
        labels.NO_HISTORY: [8, 9],
        None: [8, 9],
    }
    plan_schema = (
        "history_strategy string, pk_attribute string, last_snapshot_at timestamp_ntz"
    )
    planned_df = create_df(
        spark,
        f"{INPUT_TABLES['table_exports']}, {plan_schema}",
        [
            (*row[:3], str(strategy), *row[4:], strategy, "id", JULY)
            for row in rows
            for strategy in expected_ids
        ],
    )
    history_df = snapshots.apply_history(snapshots.normalize_cells(planned_df))
    assert to_multiset(
        history_df.select("history_strategy", "row_id", "valid_to")
    ) == to_multiset(
        (
            strategy,
            row_id,
            JULY if (strategy, row_id) == (labels.SCD_TYPE_2, 2) else None,
        )
        for strategy, row_ids in expected_ids.items()
        for row_id in row_ids
    )


def test_end_to_end_load_matches_composed_reference_sql(spark, small_dir):
    def build_query_on_landed_rows(query_name):
        cells_sql = sql_text.build_query("land_bronze_snapshots")
        landed_sql = (
            f"SELECT * FROM main.table_exports SEMI JOIN ({cells_sql}) USING (row_id)"
        )
        return f"(WITH table_exports AS ({landed_sql}) SELECT * FROM ({sql_text.build_query(query_name)}))"

    _, expected = run_duckdb_query(
        small_dir,
        f"""SELECT kept.area, model, table_name, valid_from,
            count(DISTINCT row_id), count(attribute), count(*) FILTER (cast_failed)
        FROM {build_query_on_landed_rows("load_entities_by_plan")} AS kept
        LEFT JOIN {build_query_on_landed_rows("conform_entity_values")} USING (row_id)
        GROUP BY ALL""",
    )
    actual = (
        warehouse.load_warehouse_end_to_end(spark, small_dir)
        .filter("n_loaded > 0")
        .collect()
    )
    assert expected and to_multiset(
        (*row[:4], *row[-3:]) for row in actual
    ) == to_multiset(expected)
