"""Run configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from modelyard.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Run:
    """Scope and output configuration for a job run.

    Attributes:
        area: Area to process, or ``None`` for all areas.
        output_dir: Directory for persisted results. Defaults to a new directory under
            ``spark.checkpoint.dir``.
        run_id: Identifier recorded with every stored version. Reuse it to resume a full build.
        run_time: Timestamp written to signatures and manifests. The default is fixed so that library
            calls are reproducible; the CLI passes the current time.
        batches: Number of batches to split the input table into for a load or stream replay.
        rules: Classification and design rules.
        topics: Number of main topics to cluster models into. The default scales with corpus size.
    """

    area: str | None = None
    output_dir: str | None = None
    run_id: str | None = None
    run_time: datetime = datetime(2026, 3, 1)
    batches: int = 3
    rules: Rules = DEFAULT_RULES
    topics: int | None = None

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError(f"batches must be at least 1, not {self.batches}")
        if self.topics is not None and self.topics < 1:
            raise ValueError(f"topics must be at least 1, not {self.topics}")

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this run's area, if set. A DataFrame without an ``area`` column is returned unchanged."""
        return (
            df
            if self.area is None or "area" not in df.columns
            else df.filter(df["area"] == self.area)
        )


DEFAULT_RUN = Run()
