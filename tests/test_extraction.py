import pytest

from modelyard.operators import extraction
from tests.corpus import FARES, TWO_AREA_MODELS, make_folder_tables
from tests.support import to_multiset, get_executed_plan, create_df


def create_model_files_df(spark, files):
    return create_df(
        spark,
        "model_files",
        [("a", "m", path, content) for path, content in files.items()],
    )


def create_table_file_df(spark, content):
    return create_model_files_df(spark, {"Model/tables/T.tmdl": content})


def test_builds_catalog_from_complete_model(spark):
    catalog = extraction.build_catalog(
        extraction.parse_files(create_model_files_df(spark, FARES))
    ).map(lambda df: df.drop("area", "model"))
    assert to_multiset(catalog.tables.drop("file_name")) == to_multiset(
        [("Usos Diarios", "HECHO"), ("Ruta", "DIMENSION")]
    )
    assert catalog.columns.count() == 5
    assert catalog.measures.collect() == [
        ("Usos Diarios", "Recaudo", "SUMX('Usos Diarios', [Importe])")
    ]
    assert catalog.relationships.collect() == [
        ("Usos Diarios", "Id Ruta", "Ruta", "Id Ruta", "negocio"),
        ("Usos Diarios", "Fecha", "LocalDateTable_7", "Date", "tecnica"),
    ]


def test_derives_table_names_from_file_names(spark):
    file_names = [
        "_Medidas.tmdl",
        "A b.tmdl.tmdl",
        "DateTableTemplate_1.tmdl",
        "x.TMDL",
        "old/x.tmdl",
        "notes.txt",
    ]
    parsed_df = extraction.parse_files(
        create_model_files_df(
            spark, {f"Model/tables/{name}": None for name in file_names}
        )
    )
    assert to_multiset(
        extraction.tables(parsed_df).select("table_name")
    ) == to_multiset([("_Medidas",), ("A b",)])


# The TMDL snippets below are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "content, expected",
    [
        ("column a\ncolumn b\ndataType: string\ndataType: int64", [("b", "string")]),
        ("column 'Net column Total' = 1\r\ndataType:", [("'Net Total' = 1", "")]),
        ("column a\nmeasure m\ndataType: double", [("a", "double")]),
        ("column a\ncolumn b dataType: x\n", []),
    ],
)
def test_extracts_columns(spark, content, expected):
    columns_df = extraction.columns(
        extraction.parse_files(create_table_file_df(spark, content))
    )
    assert columns_df.select("column_name", "source_type").collect() == expected


@pytest.mark.parametrize(
    "content, recorded, in_full",
    [
        ("measure m = f(x)", [], [("m", "f(x)")]),
        ("measure m\nexpression: = f(x)", [], [("m", "f(x)")]),
        (
            "measure m =\r\nIF(\r\n\r\nf(x)\r\n, 1)",
            [("m =", "IF(  f(x)")],
            [("m", "IF( f(x) , 1)")],
        ),
        ("measure m = 1\nformatString: (0)", [("m = 1", "")], [("m", "1")]),
        (
            "measure a\nmeasure 'b''s' = ```\ng(y)\n```",
            [("'b''s' = ```", "g(y)")],
            [("a", None), ("b's", "g(y)")],
        ),
    ],
)
def test_extracts_recorded_and_full_measures(spark, content, recorded, in_full):
    files_df = create_table_file_df(spark, content)
    assert (
        extraction.measures(extraction.parse_files(files_df))
        .select("measure_name", "dax")
        .collect()
        == recorded
    )
    assert (
        extraction.extract_full_measures(files_df)
        .select("measure_name", "dax")
        .collect()
        == in_full
    )


def test_drops_incomplete_relationships(spark):
    content = "toColumn: a.b\nfromColumn: c.d\nfromColumn:\ntoColumn: e.f\nfromColumn: g\ntoColumn:\ntoColumn: h.i"
    relationships_df = extraction.relationships(
        extraction.parse_files(
            create_model_files_df(spark, {"Model/relationships.tmdl": content})
        )
    )
    assert relationships_df.collect() == [("a", "m", "g", "", "", "", "negocio")]


def test_parses_large_file_without_truncation(spark):
    block = "column c\n dataType: int64\nmeasure m\n f(x)\n"
    parsed_df = extraction.parse_files(
        create_table_file_df(
            spark, f"measure long\nx{' ' * 500_000}y)\n" + block * 30_000
        )
    )
    sizes_df = parsed_df.selectExpr(
        "size(columns)", "size(measures)", "length(measures[0].dax)"
    )
    assert sizes_df.collect() == [(30_000, 30_001, 500_003)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_broadcasts_model_list_only_within_size_limit(
    spark, many_tasks, max_broadcast_bytes
):
    files_df = create_df(
        spark, "model_files", make_folder_tables(TWO_AREA_MODELS)["model_files"]
    )
    requested_models_df = create_df(
        spark, "area string, model string", [("north", "depots"), ("north", "gone")]
    )
    parsed_df = extraction.parse_models(
        files_df, requested_models_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert to_multiset(parsed_df.select("model")) == {("depots",): 2}
    assert ("Broadcast" in get_executed_plan(parsed_df)) == bool(max_broadcast_bytes)
