"""Strict casts of exported strings to a target type that is specified per row.

Spark's built-in casts accept ``1e3``, ``yes`` and ``2025-3``. These are invalid in an export, so each
string is validated against the expected format of its type before casting.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, trim, when

INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
DECIMAL_TYPES = ("decimal(38,10)", "decimal(18,4)")
TIME_TYPES = ("timestamp", "date")

# A typed value has one field per type family.
VALUE_FIELDS = {
    "int_value": "bigint",
    "number_value": "double",
    "decimal_value": "decimal(38,10)",
    "bool_value": "boolean",
    "time_value": "timestamp_ntz",
    "text_value": "string",
}

# The field that stores each canonical type losslessly. Other types are stored as text.
VALUE_FIELD_BY_TYPE = {
    **dict.fromkeys(INTEGER_TYPES, "int_value"),
    **dict.fromkeys(DECIMAL_TYPES, "decimal_value"),
    **dict.fromkeys(TIME_TYPES, "time_value"),
    "double": "number_value",
    "boolean": "bool_value",
}

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def is_number(text: Column) -> Column:
    """Check whether the text consists of ASCII digits with an optional sign and optional fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def parse_timestamp(raw_value: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    text = trim(raw_value)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_typed_value(
    raw_value: Column, target_type: Column, *leading_fields: Column
) -> Column:
    """Cast a raw value into a struct of ``leading_fields``, ``target_type`` and the :data:`VALUE_FIELDS`.

    Only the field for the target type's family is populated, and only if the cast succeeds. Decimals are
    stored twice: exactly in ``decimal_value`` and as a double in ``number_value``.
    """
    text = trim(raw_value)
    null_fields = {
        name: expr(f"CAST(NULL AS {data_type}) AS {name}")
        for name, data_type in VALUE_FIELDS.items()
    }
    leading_fields = (*leading_fields, target_type.alias("target_type"))

    def build_struct(**values: Column) -> Column:
        populated_fields = {
            name: value.cast(VALUE_FIELDS[name]).alias(name)
            for name, value in values.items()
        }
        return struct(*leading_fields, *(null_fields | populated_fields).values())

    integer_text = when(text.rlike(_INTEGER_PATTERN), text)
    number_text = when(is_number(text), text)
    finite_text = when(
        is_number(text) & (F.abs(text.try_cast("double")) < float("inf")), text
    )
    struct_by_type = {
        "timestamp": build_struct(time_value=parse_timestamp(raw_value)),
        "date": build_struct(time_value=parse_timestamp(raw_value).cast("date")),
        "double": build_struct(number_value=finite_text),
        "boolean": build_struct(
            bool_value=when(text.rlike(r"(?i)^(?:true|false)\z"), text)
        ),
    }
    for name in INTEGER_TYPES:
        struct_by_type[name] = build_struct(int_value=integer_text.try_cast(name))
    for name in DECIMAL_TYPES:
        struct_by_type[name] = build_struct(
            decimal_value=number_text.try_cast(name),
            number_value=number_text.try_cast(name),
        )

    case_expr = when(
        ~target_type.isin(*struct_by_type), build_struct(text_value=raw_value)
    )
    for name, value in struct_by_type.items():
        case_expr = case_expr.when(target_type == name, value)
    return case_expr


def is_empty(value: Column) -> Column:
    """Check whether all value fields of a :func:`to_typed_value` struct are null."""
    return reduce(and_, (value[name].isNull() for name in VALUE_FIELDS))
