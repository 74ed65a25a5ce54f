"""Input tables for a run and the derived DataFrames shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import catalog, entities, extraction, inventory, keys
from modelyard.operators.catalog import Catalog
from modelyard.run import Run
from modelyard.sources.tables import read_table, read_table_lenient


class AreaError(ValueError):
    """Raised when the requested area is unknown or has no settings."""


@dataclass(frozen=True)
class Inputs:
    """Lazy access to input data, filtered to the run's area. Tables are read only on demand."""

    spark: SparkSession
    data_dir: str
    run: Run

    def table(self, name: str) -> DataFrame:
        """Read an input table, filtered to the run's area."""
        return self.run.restrict(read_table(self.spark, self.data_dir, name))

    def of_all_areas(self) -> Inputs:
        """Return a copy of these inputs without the area filter."""
        return replace(self, run=replace(self.run, area=None))

    def require_source(self) -> None:
        """Raise :class:`AreaError` if the requested area has no sources, e.g. because its name is misspelled."""
        if self.run.area is not None and self.sources.isEmpty():
            raise AreaError(f"Area {self.run.area!r} has no source")

    @cached_property
    def sources(self) -> DataFrame:
        """One row per source model."""
        return inventory.sources(self.table("source_files"))

    @cached_property
    def signed_folders(self) -> DataFrame:
        """Unpacked model folders with their parsed signatures."""
        return inventory.read_signatures(self.table("model_folders"))

    @cached_property
    def status(self) -> DataFrame:
        """Validation status (``area, model, ok, reason``) of each source model."""
        sources = self.sources.select("area", "model")
        return inventory.status(
            sources, self.table("model_folders"), self.table("model_files")
        )

    @cached_property
    def parsed_files(self) -> DataFrame:
        """Model files with their parsed object definitions."""
        return extraction.parse_files(self.table("model_files"), self.run.rules)

    @cached_property
    def dictionaries(self) -> Catalog:
        """Per-model data dictionaries written by previous runs."""
        return Catalog(*(self.table(f"dict_{name}") for name in Catalog._fields))

    @cached_property
    def readable_dictionaries(self) -> Catalog:
        """Data dictionaries read leniently: a missing or corrupt relation logs a warning instead of failing."""
        relations = (
            read_table_lenient(self.spark, self.data_dir, f"dict_{name}")
            for name in Catalog._fields
        )
        return Catalog(*relations).map(self.run.restrict)

    @cached_property
    def tables(self) -> DataFrame:
        """Normalized tables from the data dictionaries."""
        return catalog.normalize_tables(self.table("dict_tables"))

    @cached_property
    def columns(self) -> DataFrame:
        """Normalized columns from the data dictionaries."""
        return catalog.normalize_columns(self.table("dict_columns"), self.run.rules)

    @cached_property
    def relationships(self) -> DataFrame:
        """Normalized relationships from the data dictionaries."""
        return catalog.normalize_relationships(
            self.table("dict_relationships"), self.run.rules
        )

    @cached_property
    def entities(self) -> DataFrame:
        """One entity row per ``dict_tables`` row, including duplicates."""
        return entities.as_entities(self.tables)

    @cached_property
    def attributes(self) -> DataFrame:
        """One attribute row per ``dict_columns`` row, including duplicates."""
        return entities.as_attributes(self.columns, self.run.rules)

    @cached_property
    def distinct_attributes(self) -> DataFrame:
        """One attribute row per distinct column row. Deduplicates first so that only raw columns are shuffled."""
        columns = catalog.normalize_columns(
            self.table("dict_columns").distinct(), self.run.rules
        )
        return entities.as_attributes(columns, self.run.rules)

    @cached_property
    def links(self) -> DataFrame:
        """One link row per ``dict_relationships`` row, including duplicates."""
        return entities.as_links(self.relationships)

    @cached_property
    def primary_keys(self) -> DataFrame:
        """Inferred primary key of each entity that has attributes."""
        return keys.primary_keys(self.attributes)
