"""Extract column and measure references from DAX formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
)

from modelyard.functions.names import QUOTED_NAME_PATTERN, extract_leading_quoted_name
from modelyard.functions.text import Text, empty_to_null

_STRING_LITERAL_PATTERN = r'"[^"]*+"'
_UNQUOTED_TABLE_PATTERN = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]++"
_BRACKETED_NAME_PATTERN = r"\[([^\[\]]*+)\]"


def extract_references(formula: Text) -> Column:
    """Extract the distinct ``'T'[C]``, ``T[C]`` and ``[C]`` references from a formula, skipping string literals."""
    pattern = f"{_STRING_LITERAL_PATTERN}|((?:{QUOTED_NAME_PATTERN}|{_UNQUOTED_TABLE_PATTERN})?{_BRACKETED_NAME_PATTERN})"
    return array_distinct(
        array_remove(regexp_extract_all(formula, lit(pattern), 1), "")
    )


def get_referenced_table(reference: Column) -> Column:
    """Return the unquoted table name of a reference, or null if the reference is unqualified."""
    return coalesce(
        extract_leading_quoted_name(reference),
        empty_to_null(substring_index(reference, "[", 1)),
    )


def get_referenced_name(reference: Column) -> Column:
    """Return the column or measure name inside the brackets of a reference."""
    return regexp_extract(reference, rf"{_BRACKETED_NAME_PATTERN}\z", 1)
