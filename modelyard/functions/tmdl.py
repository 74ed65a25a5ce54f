"""Parse the objects in a model definition (TMDL) file into arrays.

Each file stays in a single row, so line order is preserved without a shuffle. Each parser filters to the
lines that start or end an object and then compares only adjacent ones, which is linear in the file size.
Cheap substring checks run first, because most lines are irrelevant.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    flatten,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from modelyard.functions.arrays import between, map_adjacent, let
from modelyard.functions.names import QUOTED_NAME_PATTERN, extract_leading_quoted_name
from modelyard.functions.text import (
    WHITESPACE,
    Text,
    build_alternation_pattern,
    starts_with_any,
    strip,
    remove_literal,
)

# Locations of the definition files in an extracted model.
MODEL_FOLDER = "Model"
TABLES_FOLDER = "Model/tables"
RELATIONSHIPS_FILE = "Model/relationships.tmdl"
SUFFIX = ".tmdl"

# TMDL keywords.
COLUMN = "column "
MEASURE = "measure "
DATA_TYPE = "dataType:"
EXPRESSION = "expression:"
FROM_COLUMN = "fromColumn:"
TO_COLUMN = "toColumn:"
CODE_FENCE = "```"

# Metadata keywords that terminate a formula wherever they occur in the text.
METADATA_MARKERS = (
    "changedProperty",
    "annotation",
    "column ",
    "formatString",
    "dataType",
)

# Line prefixes that terminate a formula in parse_full_measures.
BLOCK_STARTS = (
    "measure ",
    "column ",
    "partition ",
    "annotation ",
    "changedProperty",
    "formatString:",
    "dataType:",
    "lineageTag:",
)


def is_table_file(rel_path: Column) -> Column:
    """Check whether a model-relative path is a definition file directly under the tables folder."""
    is_direct_child = substring_index(rel_path, "/", 3) == rel_path
    return (
        rel_path.startswith(f"{TABLES_FOLDER}/")
        & rel_path.endswith(SUFFIX)
        & is_direct_child
    )


def is_relationships_file(rel_path: Column) -> Column:
    """Check whether a model-relative path is the relationships file."""
    return rel_path == RELATIONSHIPS_FILE


def file_name(rel_path: Text) -> Column:
    """Return the last segment of a path."""
    return substring_index(rel_path, "/", -1)


def table_name(rel_path: Text) -> Column:
    """Derive the table name from the file name, ignoring any name declared in the file."""
    return remove_literal(file_name(rel_path), SUFFIX)


def split_lines(content: Text) -> Column:
    """Split the content into lines on CRLF, CR and LF only."""
    return split(regexp_replace(content, "\r\n?", "\n"), "\n")


def columns(content: Text) -> Column:
    """Parse columns into ``array<struct<column_name, source_type>>``, pairing each header with the next data type.

    The name keeps its quotes and any formula. A header with no data type before the next header is dropped.
    """

    def parse_column(header: Column, next_line: Column) -> Column:
        column = struct(
            strip(remove_literal(header, COLUMN)).alias("column_name"),
            _extract_value_after(next_line, DATA_TYPE).alias("source_type"),
        )
        return when(header.startswith(COLUMN) & ~next_line.startswith(COLUMN), column)

    candidate_lines = _find_keyword_lines(content, COLUMN, DATA_TYPE)
    boundary_lines = F.filter(
        candidate_lines, lambda line: line.startswith(COLUMN) | line.contains(DATA_TYPE)
    )
    return map_adjacent(boundary_lines, parse_column)


def count_measure_headers(content: Text) -> Column:
    """Count the measures declared in the file, including those that :func:`measures` cannot parse."""
    return array_size(
        F.filter(
            _find_keyword_lines(content, MEASURE), lambda line: line.startswith(MEASURE)
        )
    )


def measures(content: Text) -> Column:
    """Parse measures into ``array<struct<measure_name, dax>>``, reading each up to the first line ending in ``)``.

    Neither the header nor an ``expression:`` line terminates a measure, and parentheses are not balanced.
    Single-line measures are therefore dropped and nested ones truncated; :func:`parse_full_measures` keeps them.
    """

    def mark_boundary(line: Column, index: Column) -> Column:
        is_start = line.contains(MEASURE) & strip(line).startswith(MEASURE)
        is_end = (
            line.contains(")") & ~line.contains(EXPRESSION) & strip(line).endswith(")")
        )
        return when(is_start, _make_marker(index, lit(True))).when(
            is_end, _make_marker(index, lit(False))
        )

    def clean_line(line: Column) -> Column:
        return when(
            line.contains(EXPRESSION), _extract_value_after(line, EXPRESSION)
        ).otherwise(strip(line))

    def parse_terminated_measures(text: Column) -> Column:
        def parse_measure(start: Column, end: Column) -> Column:
            formula_lines = transform(
                between(text, start["at"] + 1, end["at"] + 1), clean_line
            )
            measure = struct(
                strip(remove_literal(strip(text[start["at"]]), MEASURE)).alias(
                    "measure_name"
                ),
                clean_formula(array_join(formula_lines, " ")).alias("dax"),
            )
            return when(start["opens"] & ~end["opens"], measure)

        return map_adjacent(
            array_compact(transform(text, mark_boundary)), parse_measure
        )

    return let(split_lines(content), parse_terminated_measures)


def parse_full_measures(content: Text) -> Column:
    """Parse all measures into ``array<struct<measure_name, dax>>``, each with its full formula or null if missing."""

    def mark_boundary(line: Column, index: Column) -> Column:
        return when(
            starts_with_any(line, BLOCK_STARTS),
            _make_marker(index, line.startswith(MEASURE)),
        )

    def parse_all_measures(text: Column) -> Column:
        def parse_measure(start: Column, next_start: Column) -> Column:
            body = between(
                text, start["at"] + 1, coalesce(next_start["at"], size(text))
            )
            header = _strip_keyword_prefix(text[start["at"]], MEASURE)
            return when(
                start["opens"],
                let(header, lambda bound: _parse_full_measure(bound, body)),
            )

        return map_adjacent(
            array_compact(transform(text, mark_boundary)), parse_measure
        )

    return let(transform(split_lines(content), strip), parse_all_measures)


def relationships(content: Text) -> Column:
    """Parse the two column references of each complete relationship into ``array<struct<child, parent>>``."""

    def parse_relationship(from_line: Column, to_line: Column) -> Column:
        is_complete = (
            from_line.startswith(FROM_COLUMN)
            & (from_line != FROM_COLUMN)
            & to_line.startswith(TO_COLUMN)
        )
        child = _strip_keyword_prefix(from_line, FROM_COLUMN)
        parent = _strip_keyword_prefix(to_line, TO_COLUMN)
        return when(is_complete, struct(child.alias("child"), parent.alias("parent")))

    candidate_lines = _find_keyword_lines(content, FROM_COLUMN, TO_COLUMN)
    boundary_lines = F.filter(
        candidate_lines,
        lambda line: line.startswith(FROM_COLUMN) | line.startswith(TO_COLUMN),
    )
    return map_adjacent(boundary_lines, parse_relationship)


def split_reference(reference: Column) -> tuple[Column, Column]:
    """Split ``'T'[C]`` or ``T.C`` into table and column. Other text is treated as a table with an empty column name."""
    is_bracketed = reference.contains("[") & reference.endswith("]")
    is_dotted = reference.contains(".")
    table = (
        when(is_bracketed, unquote(rtrim(substring_index(reference, "[", 1), lit("."))))
        .when(is_dotted, unquote(regexp_extract(reference, r"(?s)^(.*)\.", 1)))
        .otherwise(reference)
    )
    column = (
        when(is_bracketed, unquote(regexp_extract(reference, r"(?s)\[(.*)\]\z", 1)))
        .when(is_dotted, unquote(substring_index(reference, ".", -1)))
        .otherwise("")
    )
    return table, column


def unquote(text: Text) -> Column:
    """Trim whitespace, then remove one pair of enclosing single quotes."""
    return regexp_replace(strip(text), r"(?s)^'(.*)'\z", "$1")


def clean_formula(text: Text) -> Column:
    """Truncate a formula at the first metadata marker, even inside quotes, then trim whitespace and leading ``=``."""
    return _strip_leading_equals(
        strip(
            regexp_replace(
                text, f"(?s){build_alternation_pattern(METADATA_MARKERS)}.*", ""
            )
        )
    )


def _parse_full_measure(header: Column, body: Column) -> Column:
    def clean_line(line: Column) -> Column:
        return strip(
            remove_literal(regexp_replace(line, f"^{EXPRESSION}", ""), CODE_FENCE)
        )

    name = coalesce(
        extract_leading_quoted_name(header), strip(substring_index(header, "=", 1))
    )
    inline_formula = strip(
        regexp_replace(header, f"^(?:{QUOTED_NAME_PATTERN}|[^=]*)", "")
    )
    formula_lines = array_remove(
        transform(concat(array(inline_formula), body), clean_line), ""
    )
    formula = let(
        _strip_leading_equals(array_join(formula_lines, " ")),
        lambda text: when(text != "", text),
    )
    return struct(name.alias("measure_name"), formula.alias("dax"))


def _find_keyword_lines(content: Text, *keywords: str) -> Column:
    """Return the trimmed lines that contain any keyword, using the same separators as :func:`split_lines`.

    Splitting on a single character is several times faster than on a regex, so the content is split on LF
    first, and only the few matching chunks are then split on CR.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, keywords))

    chunks = F.filter(split(content, "\n"), has_keyword)
    return transform(
        F.filter(
            flatten(transform(chunks, lambda chunk: split(chunk, "\r"))), has_keyword
        ),
        strip,
    )


def _make_marker(index: Column, starts_measure: Column) -> Column:
    return struct(index.alias("at"), starts_measure.alias("opens"))


def _extract_value_after(line: Column, keyword: str) -> Column:
    return strip(split_part(line, lit(keyword), lit(2)))


def _strip_keyword_prefix(line: Column, keyword: str) -> Column:
    return strip(substr(line, lit(len(keyword) + 1)))


def _strip_leading_equals(text: Column) -> Column:
    return ltrim(text, lit(f"={WHITESPACE}"))
