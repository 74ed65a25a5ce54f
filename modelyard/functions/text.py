"""Unicode-aware whitespace and substring helpers, for cases where Spark's defaults only handle ASCII."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    replace,
    trim,
    try_element_at,
)

Text = Column | str

_MAX_WHITESPACE_CODE_POINT = 0x3000

# Includes tabs, line breaks, no-break spaces and the separators U+001C to U+001F, but not the byte-order mark.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)
_WHITESPACE_PATTERN = r"[\x1c-\x1f\p{IsWhite_Space}]+"


def strip(text: Text) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_whitespace(text: Text) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def remove_whitespace(text: Text) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, _WHITESPACE_PATTERN, "")


def remove_literal(text: Text, literal: str) -> Column:
    """Remove every occurrence of a literal."""
    return replace(text, lit(literal))


def empty_to_null(text: Text) -> Column:
    """Convert empty strings to null. Other values, including whitespace-only strings, are unchanged."""
    return nullif(text, lit(""))


def build_alternation_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals. With no literals, it never matches."""
    return f"(?:{'|'.join(map(re.escape, literals)) or '(?!)'})"


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return text.rlike(build_alternation_pattern(substrings))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes."""
    return text.rlike(f"^{build_alternation_pattern(prefixes)}")


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small mapping, returning null if the key is missing."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), text
    )
