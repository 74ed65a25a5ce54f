"""DuckDB queries for the reports that can be fully expressed in SQL."""

from importlib.resources import files

BENCHMARK_OVERLAPS_SQL = (
    files("modelyard.llm").joinpath("sql/benchmark_overlaps.sql").read_text("utf-8")
)
