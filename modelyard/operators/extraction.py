"""Parse the definition files of unpacked models into a catalog.

File content makes up most of the corpus, so it is never shuffled. :func:`parse_files` parses each file into
arrays of objects in the task that reads it. Spark prunes the arrays that a job does not use;
a job that needs several materializes the parsed rows once instead of rereading the content.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from modelyard.functions import classes, tmdl
from modelyard.operators.catalog import Catalog, classify_relationships, classify_tables
from modelyard.operators.frames import unnest
from modelyard.operators.grain import LINK_ENDPOINTS, MODEL_KEY, TABLE_KEY
from modelyard.operators.joins import lookup
from modelyard.rules import DEFAULT_RULES, Rules

# Broadcast threshold for the model list, and the per-row overhead added to the size of its names.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def parse_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace each file's content with arrays of its ``columns``, ``measures`` and ``relationships``.

    ``table_name`` is null unless the file defines a table. ``listed`` is true for non-technical tables.
    Only those produce a table row and columns, while measures are extracted from all tables.
    """
    path = col("rel_path")
    is_listed = coalesce(
        ~classes.is_technical_table(col("table_name"), rules), lit(False)
    )
    return (
        files.withColumn(
            "table_name", when(tmdl.is_table_file(path), tmdl.table_name(path))
        )
        .withColumns({"listed": is_listed, "unreadable": isnull("content")})
        .withColumns(_file_parse_expressions())
        .drop("content")
    )


def parse_models(
    files: DataFrame,
    models: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply :func:`parse_files` to the given ``models`` only, which must be distinct.

    A small model list is broadcast, so other models' files are not parsed. A large one is joined after
    parsing, because joining it first would shuffle all file content.
    """
    models = models.select(*MODEL_KEY)
    (n_bytes,) = models.selectExpr(
        f"sum(octet_length(area || model) + {_ROW_OVERHEAD_BYTES})"
    ).first()
    if (n_bytes or 0) <= max_broadcast_bytes:
        return parse_files(
            files.join(broadcast(models), list(MODEL_KEY), "left_semi"), rules
        )
    return lookup(parse_files(files, rules), models, MODEL_KEY, "inner")


@cache
def _file_parse_expressions() -> dict[str, Column]:
    """Build the parse expressions. Cached because building them takes longer than running a small batch."""
    has_measures = col("table_name").isNotNull() & col("content").contains(tmdl.MEASURE)
    return {
        "columns": when(col("listed"), tmdl.columns("content")),
        "measures": when(has_measures, tmdl.measures("content")),
        "n_measure_headers": when(has_measures, tmdl.count_measure_headers("content")),
        "relationships": when(
            tmdl.is_relationships_file(col("rel_path")), tmdl.relationships("content")
        ),
    }


def tables(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one classified row per non-technical table file, regardless of its content."""
    listed = _table_files(parsed).filter("listed")
    return classify_tables(
        listed.select(
            *MODEL_KEY, tmdl.file_name("rel_path").alias("file_name"), "table_name"
        ),
        rules,
    )


def columns(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per typed column. The table class depends only on the table name, so no join is needed."""
    exploded = unnest(
        classify_tables(_table_files(parsed).filter("listed"), rules),
        "columns",
        *TABLE_KEY,
        "table_class",
    )
    return exploded.select(*TABLE_KEY, "column_name", "source_type", "table_class")


def measures(parsed: DataFrame) -> DataFrame:
    """Return one row per properly terminated measure, with its cleaned formula."""
    return unnest(_table_files(parsed), "measures", *TABLE_KEY)


def relationships(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one classified row per relationship that has both endpoints."""
    exploded = unnest(
        parsed.filter(tmdl.is_relationships_file(col("rel_path"))),
        "relationships",
        *MODEL_KEY,
    )
    return classify_relationships(
        exploded.select(*MODEL_KEY, *_link_endpoint_columns()), rules
    )


@cache
def _link_endpoint_columns() -> tuple[Column, ...]:
    parts = (*tmdl.split_reference(col("child")), *tmdl.split_reference(col("parent")))
    return tuple(part.alias(name) for part, name in zip(parts, LINK_ENDPOINTS))


def build_catalog(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> Catalog:
    """Build a catalog of the tables, columns, measures and relationships in the parsed files."""
    return Catalog(
        tables(parsed, rules),
        columns(parsed, rules),
        measures(parsed),
        relationships(parsed, rules),
    )


def extract_full_measures(files: DataFrame) -> DataFrame:
    """Extract every declared measure with its plain name and full formula."""
    measure_files = _table_files(files).filter(col("content").contains(tmdl.MEASURE))
    parsed = measure_files.withColumns(
        {
            "table_name": tmdl.table_name("rel_path"),
            "measures": tmdl.parse_full_measures("content"),
        }
    )
    return unnest(parsed, "measures", *TABLE_KEY)


def build_run_report(status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count successful and failed models, extracted objects and dropped measures per area."""
    file_metrics = {
        "n_tables": "int(listed)",
        "n_columns": "array_size(columns)",
        "n_measures": "array_size(measures)",
        "n_relationships": "array_size(relationships)",
        "n_measure_headers": "n_measure_headers",
        "n_measures_lost": "n_measure_headers - array_size(measures)",
        "n_blank_formulas": "array_size(filter(measures, found -> found.dax = ''))",
    }
    model_totals = parsed.groupBy(*MODEL_KEY).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in file_metrics.items())
    )
    return (
        status.join(model_totals, list(MODEL_KEY), "left")
        .groupBy("area")
        .agg(
            count("*").alias("n_sources"),
            count_if("ok").alias("n_ok"),
            count_if(~col("ok")).alias("n_failed"),
            *(
                F.expr(f"coalesce(sum({name}) FILTER (WHERE ok), 0) AS {name}")
                for name in file_metrics
            ),
        )
    )


def _table_files(files: DataFrame) -> DataFrame:
    return files.filter(tmdl.is_table_file(col("rel_path")))
