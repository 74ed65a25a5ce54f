"""Canonical forms of table, column and measure names."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

from modelyard.functions.text import Text, build_alternation_pattern, empty_to_null
from modelyard.rules import Rules

# A single-quoted name, in which a quote is escaped by doubling it.
QUOTED_NAME_PATTERN = r"'((?:[^']++|'')*+)'"

# No code point at or above this value decomposes into an ASCII letter or digit.
_END_OF_ACCENTED_LETTERS = 0x2200


def to_snake_case(name: Text) -> Column:
    """Lowercase the name and join its ``a-z0-9`` tokens with underscores. The result may be empty.

    Accents are not folded and camel case is not split: ``Año`` becomes ``a_o`` and ``IdRuta`` becomes ``idruta``.
    """
    return array_join(regexp_extract_all(lower(name), lit(r"\p{Alnum}+"), 0), "_")


def to_identifier(name: Text) -> Column:
    """Convert a name with :func:`to_snake_case`, returning null if the result is empty."""
    return empty_to_null(to_snake_case(name))


def identifier_or_raw(identifier: Text, raw_name: Text) -> Column:
    """Return the identifier, falling back to the raw name if it is null.

    Joining on the result makes Spark infer a not-null filter. In this form, the filter simplifies to a check
    on the raw name and is pushed down to the scan; a plain ``coalesce`` would re-evaluate the regex.
    """
    return when(isnotnull(raw_name), coalesce(identifier, raw_name, lit("")))


def canonicalize_name(name: Text) -> Column:
    """Return the canonical name used to match a table or column across models."""
    return identifier_or_raw(to_identifier(name), name)


def build_bronze_object_name(entity: Text) -> Column:
    """Build the name of the bronze-layer object that an entity's tables are loaded into."""
    return concat(lit("bronze_"), entity)


def lineage_key(model: Text, table_name: Text) -> Column:
    """Build the lineage key that traces ingested rows back to their source model and table."""
    return concat(model, lit("::"), table_name)


def is_key_candidate(attribute: Column, rules: Rules) -> Column:
    """Check whether the first or last token of a canonical name marks it as a key. Never returns null."""
    key_pattern = build_alternation_pattern(rules.key_words)
    return coalesce(
        attribute.rlike(rf"^{key_pattern}(?:_|\z)|_{key_pattern}\z"), lit(False)
    )


def extract_leading_quoted_name(text: Column) -> Column:
    """Extract and unescape the single-quoted name at the start of the text. Returns null if there is none."""
    escaped_name = regexp_extract(text, f"^{QUOTED_NAME_PATTERN}", 1)
    return when(
        text.rlike(f"^{QUOTED_NAME_PATTERN}"),
        replace(escaped_name, lit("''"), lit("'")),
    )


def extract_declared_name(header: Column) -> Column:
    """Extract the name from a column or measure header, without quotes or the ``= formula`` suffix."""
    return coalesce(
        extract_leading_quoted_name(header), substring_index(header, " =", 1)
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return all characters that decompose into an ASCII letter plus combining marks, and their base letters."""
    base_by_character = {
        character: re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", character))
        for character in map(chr, range(0x80, _END_OF_ACCENTED_LETTERS))
    }
    accented = [character for character, base in base_by_character.items() if base]
    return "".join(accented), "".join(
        base_by_character[character] for character in accented
    )


def strip_accents(name: Text) -> Column:
    """Replace each accented Latin letter with its base letter."""
    return translate(name, *_build_accent_table())


def fold_name(name: Text) -> Column:
    """Strip accents, lowercase and keep only ASCII letters and digits: ``Vehículos`` becomes ``vehiculos``."""
    return regexp_replace(lower(strip_accents(name)), "[^a-z0-9]+", "")
