"""Strict parsing of JSON objects.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value and coerces
numbers to strings. Settings and signatures that are malformed in these ways must fail validation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    substr,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Members are parsed as text, which never fails. Prefixing every JSON string with a marker preserves type information.
_MARKER = "'"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null.

    The text is parsed as the first element of an array, followed by a sentinel containing the text's digest.
    The sentinel is parsed as the second element only if the text is a single complete value.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"end_of_text":"'), digest, lit('"}]'))
    items = from_json(
        wrapped, "array<struct<end_of_text: string>>", _STRICT_JSON_OPTIONS
    )
    return get(items, 0).isNotNull() & get(items, 1)["end_of_text"].eqNullSafe(digest)


def parse_members(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given members of a JSON object for use with the accessors below.

    Returns null if the text fails :func:`is_object`. For duplicate keys, the last value is used.
    """
    marked_json = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_MARKER}$1')
    return when(
        is_object(text),
        from_json(
            marked_json,
            ", ".join(f"`{_MARKER}{key}` string" for key in keys),
            _STRICT_JSON_OPTIONS,
        ),
    )


def get_string_member(parsed: Column, key: str) -> Column:
    """Return the member if it is a JSON string, otherwise null."""
    member = parsed[_MARKER + key]
    return when(member.startswith(_MARKER), substr(member, lit(2)))


def get_integer_member(parsed: Column, key: str) -> Column:
    """Return the member if it is a JSON integer that fits in 64 bits, otherwise null."""
    return parsed[_MARKER + key].try_cast("bigint")


def get_nested_json(parsed: Column, key: str) -> Column:
    """Return the JSON text of a non-string member, for further parsing with :func:`parse_members`."""
    member = parsed[_MARKER + key]
    return when(
        ~member.startswith(_MARKER),
        regexp_replace(member, f'"{_MARKER}{_STRING_TAIL_PATTERN}', '"$1'),
    )
