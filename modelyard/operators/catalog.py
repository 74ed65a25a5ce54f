"""Merge the four relations of a corpus's metadata catalog across models and canonicalize their names."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, upper

from modelyard.functions import classes
from modelyard.functions.names import to_identifier
from modelyard.functions.text import empty_to_null, strip
from modelyard.operators.frames import tagged_union, union_all
from modelyard.operators.grain import LINK_ENDPOINTS, MODEL_KEY, TABLE_KEY
from modelyard.operators.joins import lookup
from modelyard.rules import DEFAULT_RULES, Rules


class Catalog(NamedTuple):
    """Metadata for a set of models. Every row includes its ``area`` and ``model``."""

    tables: DataFrame
    columns: DataFrame
    measures: DataFrame
    relationships: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Catalog:
        """Apply a transformation to all four relations."""
        return Catalog(*map(transform, self))


# The flat layout combines all four relations in one table. These are its columns and their source mappings.
FLAT_COLUMNS = ("table_name", "item_name", "detail", "to_table", "to_column")
_FLAT_MAPPING = {
    "tables": ("table_name", None, "table_class", None, None),
    "columns": ("table_name", "column_name", "source_type", None, None),
    "measures": ("table_name", "measure_name", "dax", None, None),
    "relationships": ("from_table", "from_column", None, "to_table", "to_column"),
}
_FLAT_CANONICAL_COLUMNS = (
    "table_canon",
    "item_canon",
    "detail_canon",
    "to_table_canon",
    "to_column_canon",
)
_FLAT_CANONICAL_MAPPING = {
    "tables": ("table_canon", None, "class_canon", None, None),
    "columns": ("table_canon", "column_canon", "type_canon", None, None),
    "measures": ("table_canon", "measure_canon", None, None, None),
    "relationships": (
        "from_table_canon",
        "from_column_canon",
        "rel_class",
        "to_table_canon",
        "to_column_canon",
    ),
}


def flatten(catalog: Catalog, normalized: bool = False) -> DataFrame:
    """Union all catalog rows into one DataFrame, tagged by ``relation``. Unused and empty values are null."""
    target_columns = FLAT_COLUMNS + (_FLAT_CANONICAL_COLUMNS if normalized else ())

    def flatten_relation(relation: str, df: DataFrame) -> DataFrame:
        source_columns = _FLAT_MAPPING[relation] + _FLAT_CANONICAL_MAPPING[relation]
        value_exprs = (
            f"nullif({source}, '')" if source else "string(NULL)"
            for source in source_columns
        )
        select_exprs = (
            f"{value} AS {target}" for value, target in zip(value_exprs, target_columns)
        )
        return df.selectExpr(*MODEL_KEY, f"'{relation}' AS relation", *select_exprs)

    return union_all(
        flatten_relation(relation, df) for relation, df in catalog._asdict().items()
    )


def count_rows_per_model(catalog: Catalog) -> DataFrame:
    """Return ``n_tables``, ``n_columns``, ``n_measures`` and ``n_relationships`` for each model with any rows."""
    tagged = tagged_union(
        catalog.map(lambda df: df.select(*MODEL_KEY))._asdict(), "relation"
    )
    return tagged.groupBy(*MODEL_KEY).agg(
        *(
            expr(f"count_if(relation = '{name}') AS n_{name}")
            for name in Catalog._fields
        )
    )


def classify_tables(tables: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set ``table_class`` using the naming rules."""
    return tables.withColumn(
        "table_class", classes.table_class(col("table_name"), rules)
    )


def classify_relationships(
    relationships: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set ``rel_class`` to technical for links to a generated calendar, and to business otherwise."""
    rel_class = classes.classify_relationship(col("from_table"), col("to_table"), rules)
    return relationships.withColumn("rel_class", rel_class)


def attach_table_class(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Join each table's stored class onto its columns without adding or dropping rows.

    Blank labels are ignored, and unlabeled tables get a null class. If a table has several labels, the first in
    canonical sort order is used, and ``class_conflict`` flags differences beyond case and whitespace.
    """
    table_classes = (
        tables.withColumn("class_canon", classes.canonicalize_class("table_class"))
        .groupBy(*TABLE_KEY)
        .agg(
            expr(
                "min(if(class_canon IS NULL, NULL, struct(class_canon, table_class))).table_class AS table_class"
            ),
            expr("min(class_canon) != max(class_canon) AS class_conflict"),
        )
    )
    return lookup(columns, table_classes, TABLE_KEY).fillna(False, ["class_conflict"])


def with_classified_columns(catalog: Catalog) -> Catalog:
    """Add ``table_class`` to the columns relation if missing. Newly extracted catalogs already include it."""
    if "table_class" in catalog.columns.columns:
        return catalog
    return catalog._replace(
        columns=attach_table_class(catalog.columns, catalog.tables).drop(
            "class_conflict"
        )
    )


def compare_classes(
    tables: DataFrame, columns: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each stored class with the rule-derived class, and count the columns that would inherit it."""
    table_name = col("table_name")
    column_counts = columns.groupBy(*TABLE_KEY).agg(
        count_distinct("column_name").alias("n_columns")
    )
    classified = lookup(tables.distinct(), column_counts, TABLE_KEY).withColumn(
        "rule_class", classes.table_class(table_name, rules)
    )
    return classified.select(
        *TABLE_KEY,
        "table_class",
        "rule_class",
        classes.get_matching_rule(table_name, rules).alias("matched_by"),
        (empty_to_null(upper(strip("table_class"))) == col("rule_class")).alias(
            "agrees"
        ),
        coalesce("n_columns", lit(0)).alias("n_columns"),
    )


def union_catalogs(catalogs: Iterable[Catalog]) -> Catalog:
    """Union a small number of separately stored catalogs by column name."""
    return Catalog(*map(union_all, zip(*catalogs)))


def filter_by_models(catalog: Catalog, models: DataFrame) -> Catalog:
    """Filter the catalog to the given models."""
    model_keys = models.select(*MODEL_KEY)
    return catalog.map(lambda df: lookup(df, model_keys, MODEL_KEY, "left_semi"))


def replace_models(
    stored: DataFrame, extracted: DataFrame, models: DataFrame
) -> DataFrame:
    """Replace the stored rows of ``models`` with ``extracted``. Old rows are dropped even if a model has no new ones."""
    return lookup(
        stored, models.select(*MODEL_KEY), MODEL_KEY, "left_anti"
    ).unionByName(extracted.select(*stored.columns))


def consolidate(dictionaries: Catalog, sources: DataFrame) -> Catalog:
    """Keep models that still have a source, add table classes to their columns and convert empty strings to null."""

    def nullify_empty_strings(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: empty_to_null(name) for name in df.columns if name not in MODEL_KEY}
        )

    return filter_by_models(
        with_classified_columns(dictionaries.map(nullify_empty_strings)), sources
    )


def orphan_models(dictionaries: Catalog, sources: DataFrame) -> DataFrame:
    """Return row counts for models without a source, which :func:`consolidate` excludes."""
    return count_rows_per_model(dictionaries).join(
        sources, list(MODEL_KEY), "left_anti"
    )


def normalize_tables(tables: DataFrame) -> DataFrame:
    """Add ``table_canon`` and ``class_canon``."""
    return tables.withColumns(
        {
            "table_canon": to_identifier("table_name"),
            "class_canon": classes.canonicalize_class("table_class"),
        }
    )


def normalize_columns(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``table_canon``, ``column_canon`` and ``type_canon``."""
    return columns.withColumns(
        {
            "table_canon": to_identifier("table_name"),
            "column_canon": to_identifier("column_name"),
            "type_canon": classes.normalize_type_label("source_type"),
        }
    ).withColumn("type_canon", classes.canonicalize_type(col("type_canon"), rules))


def normalize_measures(measures: DataFrame) -> DataFrame:
    """Add ``table_canon`` and ``measure_canon``. Formulas are unchanged."""
    return measures.withColumns(
        {
            "table_canon": to_identifier("table_name"),
            "measure_canon": to_identifier("measure_name"),
        }
    )


def normalize_relationships(
    relationships: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``rel_class`` and a ``_canon`` version of each of the four endpoint columns."""
    normalized = relationships.withColumns(
        {f"{endpoint}_canon": to_identifier(endpoint) for endpoint in LINK_ENDPOINTS}
    )
    return classify_relationships(normalized, rules)


def normalize(catalog: Catalog, rules: Rules = DEFAULT_RULES) -> Catalog:
    """Add canonical names, classes and types to every row. No row is added, dropped or shuffled."""
    return Catalog(
        normalize_tables(catalog.tables),
        normalize_columns(catalog.columns, rules),
        normalize_measures(catalog.measures),
        normalize_relationships(catalog.relationships, rules),
    )


def type_usage(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each area's raw source types with their canonical types and usage counts."""
    usage = columns.groupBy("area", "source_type").agg(
        count("*").alias("n_rows"), count_distinct("model").alias("n_models")
    )
    type_label = classes.normalize_type_label("source_type")
    return usage.select(
        "area",
        "source_type",
        classes.canonicalize_type(type_label, rules).alias("type_canon"),
        classes.is_mapped_type(type_label, rules).alias("is_mapped"),
        "n_rows",
        "n_models",
    )
