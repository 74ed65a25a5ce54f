import re
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit, struct, transform

from modelyard.functions import casts, classes, dax, names, strict_json, text, tmdl
from modelyard.rules import DEFAULT_RULES, Rules
from tests.support import evaluate_expression


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_canonicalize_name_does_not_fold_accents_or_split_camel_case(spark):
    expected = {
        "Año": "a_o",
        "IdRuta": "idruta",
        " 01  Usos--X_": "01_usos_x",
        "%": "%",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, names.canonicalize_name, expected)


def test_fold_name_matches_unicode_decomposition_for_all_characters(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point)) != "Cs"
    )
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", all_chars).lower())
    assert (
        evaluate_expression(spark, names.fold_name, [all_chars])[all_chars] == expected
    )


def test_key_candidate_requires_keyword_as_first_or_last_token(spark):
    expected = {
        "id": True,
        "codigo_bus": True,
        "bus_clave": True,
        "idruta": False,
        "a_id_b": False,
        None: False,
    }
    assert_evaluates_to(
        spark, lambda name: names.is_key_candidate(name, DEFAULT_RULES), expected
    )


def test_extract_declared_name_strips_quotes_and_formulas(spark):
    assert_evaluates_to(
        spark,
        names.extract_declared_name,
        {
            "'it''s = x' = 1": "it's = x",
            "a = b = c": "a",
            "a=b": "a=b",
            "'open": "'open",
        },
    )


def test_classify_table_checks_overrides_then_facts_then_dimensions(spark):
    expected = {
        "ACTCDE": ["DIMENSION", "override"],
        "actcde": ["OTRO", None],
        "Flota por Ruta": ["HECHO", "flota"],
        "Clientes": ["HECHO", "ie"],
        "MiCalendario": ["DIMENSION", "calendario"],
        "Tipologías": ["OTRO", None],
    }
    rules = DEFAULT_RULES
    assert_evaluates_to(
        spark,
        lambda name: array(
            classes.table_class(name, rules), classes.get_matching_rule(name, rules)
        ),
        expected,
    )


def test_rules_can_be_overridden_or_cleared(spark):
    rules = Rules.from_json(
        '{"class_overrides": {}, "fact_keywords": ["c++"], "dimension_keywords": []}'
    )
    expected = {
        "C++ jobs": ["HECHO", "c++"],
        "cc": ["OTRO", None],
        "ACTCDE": ["OTRO", None],
    }
    assert_evaluates_to(
        spark,
        lambda name: array(
            classes.table_class(name, rules), classes.get_matching_rule(name, rules)
        ),
        expected,
    )


def test_column_references_split_at_first_bracket_or_last_dot(spark):
    expected = {
        "'Dos Zonas'[Id]": ["Dos Zonas", "Id"],
        "T..[a[b]": ["T", "a[b"],
        "Zona . 'Id Zona'": ["Zona", "Id Zona"],
        "T.'a.b'": ["T.'a", "b'"],
        "'Sin Columna'": ["'Sin Columna'", ""],
        "'.'": ["'", "'"],
    }
    assert_evaluates_to(
        spark, lambda reference: array(*tmdl.split_reference(reference)), expected
    )


def test_clean_formula_truncates_at_first_marker(spark):
    expected = {
        "= = MAX(a[b]) dataType x annotation": "MAX(a[b])",
        '"see column 2"': '"see',
        "formatString: (0)": "",
    }
    assert_evaluates_to(spark, tmdl.clean_formula, expected)


def test_formula_references_skip_string_literals(spark):
    def parse_references(formula):
        return transform(
            dax.extract_references(formula),
            lambda ref: array(
                dax.get_referenced_table(ref), dax.get_referenced_name(ref)
            ),
        )

    expected = {
        "\"[no]\" & 'a[''s'[x] + Año_1[y] + T [a \"b\"]": [
            ["a['s", "x"],
            ["Año_1", "y"],
            [None, 'a "b"'],
        ],
        "a" * 300_000 + " '" + "b''" * 100_000 + "'[z]": [["b'" * 100_000, "z"]],
    }
    assert_evaluates_to(spark, parse_references, expected)


def test_is_object_accepts_only_single_valid_json_object(spark):
    # Synthetic invalid documents.
    invalid_documents = [
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "b"',
        None,
    ]
    assert_evaluates_to(
        spark,
        strict_json.is_object,
        {
            " {}\n": True,
            '{"a": [1, {}]}': True,
            **dict.fromkeys(invalid_documents, False),
        },
    )


def test_json_members_preserve_types_and_use_last_duplicate_key(spark):
    def parse_typed_member(document):
        members = strict_json.parse_members(document, ["a"])
        return struct(
            strict_json.get_string_member(members, "a"),
            strict_json.get_integer_member(members, "a"),
        )

    expected = {
        '{"a": "7"}': ("7", None),
        '{"a": 9223372036854775807}': (None, 2**63 - 1),
        '{"a": 9223372036854775808}': (None, None),
        '{"a": 7.0}': (None, None),
        '{"A": 7}': (None, None),
        '{"a": 1, "a": "x\\ty"}': ("x\ty", None),
        '{"a": "x", "a": {"b": 1, "b": 2}}': (None, None),
        '{"a": {"b": 1, "b": 2}, "a": "\'\\"\\\\"}': ("'\"\\", None),
        '{"\\u0061": ""}': ("", None),
        '{"a": 1e2}': (None, None),
        '{"a": true}': (None, None),
    }
    assert_evaluates_to(spark, parse_typed_member, expected)


@pytest.mark.parametrize(
    "target_type, accepted, rejected",
    [
        ("tinyint", {" -128 ": -128, "+007": 7}, ["128", "1.0", "1\n", "", "٣"]),
        ("double", {"-1.50": -1.5}, ["1e3", ".5", "1.", "NaN", "12,5", "9" * 400]),
        ("decimal(18,4)", {"1.00005": Decimal("1.0001")}, ["99999999999999.99995"]),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1"]),
        (
            "date",
            {"2024-02-29T10:00:00": datetime(2024, 2, 29)},
            ["2025-02-30", "2025-1-1", "0000-01-01"],
        ),
        (
            "timestamp",
            {"2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5)},
            ["2025-01-02 24:00:00"],
        ),
        ("geo", {" x ": " x "}, []),
    ],
)
def test_casts_are_strict(spark, target_type, accepted, rejected):
    def cast(raw_value):
        return casts.to_typed_value(raw_value, lit(target_type))[
            casts.VALUE_FIELD_BY_TYPE.get(target_type, "text_value")
        ]

    assert_evaluates_to(spark, cast, {**accepted, **dict.fromkeys(rejected)})
