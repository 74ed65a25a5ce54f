"""Reference SQL queries, in DuckDB's dialect, that define the expected output of each job.

The files are stored in ``sql`` directories next to the jobs and are named after them. They share no code with
the jobs, so tests can compare the two implementations. A file may select from input tables and from other files.
A ``{file_name}`` placeholder expands to that file's full query, which uses the table definitions in scope there.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("modelyard.plans", "modelyard.streaming")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z]+(?:_[a-z]+)+)\}")


@cache
def load_sql_definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    entries = (
        entry
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def build_query(name: str) -> str:
    """Build a self-contained query for a SQL file, including its dependencies as CTEs."""
    definitions = load_sql_definitions()
    dependencies: dict[str, list[str]] = {}
    stack = [name]
    while stack:
        current = stack.pop()
        dependencies[current] = [
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(definitions[current])
            if ref in definitions
        ]
        stack.extend(ref for ref in dependencies[current] if ref not in dependencies)
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    ctes = _PLACEHOLDER_PATTERN.sub(lambda match: f"({build_query(match[1])})", ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
