"""Registry of jobs by name, for the CLI and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from modelyard.plans import (
    builds,
    data_checks,
    delivery,
    design,
    drift,
    duplicates,
    extraction,
    inventory,
    learning,
    lineage,
    quality,
    routes,
    warehouse,
)
from modelyard.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    inventory,
    extraction,
    builds,
    delivery,
    design,
    quality,
    drift,
    lineage,
    duplicates,
    warehouse,
    data_checks,
    routes,
    learning,
    streams,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's jobs: public functions whose first parameters are ``spark, data_dir, run``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:3]
        == ["spark", "data_dir", "run"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}
