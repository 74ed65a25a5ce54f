"""Manage a run's output directory and its versioned stores."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import new_scratch_path
from modelyard.sources.store import StoreLayout, VersionedStore


class Workspace:
    """Run configuration with the output directory and run ID resolved."""

    def __init__(self, spark: SparkSession, run: Run = DEFAULT_RUN) -> None:
        self.spark = spark
        self.run = run
        self.root = (run.output_dir or new_scratch_path(spark, "output")).rstrip("/")
        self.run_id = self.own(run.run_id or uuid.uuid4().hex[:12])
        self._stores: dict[str, VersionedStore] = {}

    def own(self, name: str) -> str:
        """Namespace ``name`` by the run's area, if set, so progress is tracked separately for each area."""
        return (
            name if self.run.area is None else f"{name}@{quote(self.run.area, safe='')}"
        )

    def store(self, layout: StoreLayout) -> VersionedStore:
        """Get or create the store for ``layout`` in this workspace."""
        if layout.name not in self._stores:
            self._stores[layout.name] = VersionedStore(self.spark, self.root, layout)
        return self._stores[layout.name]

    def scope(self) -> DataFrame | None:
        """Return the overwrite scope for the run's area, or None for all areas."""
        if self.run.area is None:
            return None
        return self.spark.sql("SELECT :area AS area", args={"area": self.run.area})

    def read(self, layout: StoreLayout, relation: str) -> DataFrame:
        """Read the current rows of a relation, filtered to the run's area."""
        return self.run.restrict(self.store(layout).read(relation))
