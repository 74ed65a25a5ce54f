"""Expressions over the cells of an exported row: ``array<struct<field_name, raw_value>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    coalesce,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from modelyard.functions.arrays import let
from modelyard.functions.names import to_snake_case
from modelyard.functions.text import Text

_CELL_SCHEMA = "struct<field_name: string, raw_value: string>"


def filter_named_cells(cells: Text) -> Column:
    """Return the cells with a non-null field name."""
    return F.filter(cells, lambda cell: cell["field_name"].isNotNull())


def canonicalize_cells(cells: Text) -> Column:
    """Canonicalize field names and drop unnamed cells, leaving values unchanged."""

    def rename_cell(cell: Column, snake_name: Column) -> Column:
        return struct(
            _canonicalize_field(cell, snake_name).alias("field_name"),
            cell["raw_value"].alias("raw_value"),
        )

    return filter_named_cells(
        zip_with(
            cells,
            transform(cells, lambda cell: to_snake_case(cell["field_name"])),
            rename_cell,
        )
    )


def get_attribute_value(cells: Text, attribute: Column) -> Column:
    """Return the value of the first cell with the given canonical name, or null. Later names are not evaluated."""

    def keep_first_match(acc: Column, cell: Column) -> Column:
        is_match = let(
            to_snake_case(cell["field_name"]),
            lambda name: _canonicalize_field(cell, name) == attribute,
        )
        return coalesce(acc, when(is_match, cell))

    return aggregate(cells, lit(None).cast(_CELL_SCHEMA), keep_first_match)["raw_value"]


def has_duplicate_fields(cells: Column) -> Column:
    """Check whether any field name occurs more than once."""
    return size(array_distinct(cells["field_name"])) < size(cells)


def deduplicate_fields(cells: Column) -> Column:
    """Deduplicate named cells by field name, keeping the first occurrence."""

    def keep_first_occurrences(bound: Column) -> Column:
        def is_first(cell: Column, index: Column) -> Column:
            return array_position(bound["field_name"], cell["field_name"]) == index + 1

        return when(has_duplicate_fields(bound), F.filter(bound, is_first)).otherwise(
            bound
        )

    return let(cells, keep_first_occurrences)


def get_field_value(cells: Text, field_name: Column) -> Column:
    """Return the value of the first cell with the given field name, or null if there is none."""
    return get(F.filter(cells, lambda cell: cell["field_name"] == field_name), 0)[
        "raw_value"
    ]


def normalize_content(cells: Text) -> Column:
    """Normalize cells for comparison: canonicalize field names, deduplicate, drop null values and sort."""
    return sort_array(
        F.filter(
            deduplicate_fields(canonicalize_cells(cells)),
            lambda cell: cell["raw_value"].isNotNull(),
        )
    )


def diff_fields(old_content: Text, new_content: Text) -> Column:
    """Return the sorted names of the fields that differ between two :func:`normalize_content` results."""
    old_map = map_from_entries(old_content)
    new_map = map_from_entries(new_content)
    equal_by_field = map_zip_with(
        old_map,
        new_map,
        lambda _, old_value, new_value: old_value.eqNullSafe(new_value),
    )
    return sort_array(
        map_keys(map_filter(equal_by_field, lambda _, is_equal: ~is_equal))
    )


def select_fields(cells: Text, field_names: Text) -> Column:
    """Return a map of the requested fields to their non-null values. Cells must have unique field names."""
    requested = map_from_arrays(field_names, field_names)
    selected = map_zip_with(
        map_from_entries(cells),
        requested,
        lambda _, value, name: when(name.isNotNull(), value),
    )
    return map_filter(selected, lambda _, value: value.isNotNull())


def _canonicalize_field(cell: Column, snake_name: Column) -> Column:
    """Return ``snake_name``, falling back to the raw field name if it is empty.

    Spark does not eliminate common subexpressions inside a lambda, so the expensive ``snake_name`` is
    computed by the caller.
    """
    return when(snake_name == "", cell["field_name"]).otherwise(snake_name)
