"""Helpers for expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    sequence,
    size,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it and wherever the optimizer inlines it."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_adjacent(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return the non-null results of ``func(item, next_item)``. For the last item, ``next_item`` is null."""
    return let(
        items,
        lambda bound: array_compact(
            zip_with(bound, F.slice(bound, 2, size(bound)), func)
        ),
    )


def between(items: Column, start: Column, stop: Column) -> Column:
    """Return the items from index ``start`` (inclusive) to ``stop`` (exclusive).

    Unlike ``slice`` inside a lambda, this does not copy the whole array on every call.
    """
    sliced = transform(sequence(start, stop - 1), lambda index: items[index])
    return when(start < stop, sliced).otherwise(array())
