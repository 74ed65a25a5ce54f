"""Tests for reading directory trees from disk and for the CLI built on top of them."""

import json
import os

import pytest

from modelyard import cli
from modelyard.jobs import JOBS
from modelyard.plans.inventory import list_sources
from modelyard.sources.tables import read_table

MTIME_NS = 1_700_000_000_123_456_789


def write_file_with_fixed_mtime(path, content=b""):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(path, ns=(MTIME_NS, MTIME_NS))


def test_lists_sources_from_input_folders(spark, tmp_path, caplog):
    for name in ("v1.2.pbix", "old/x.pbix", "x.PBIX"):
        write_file_with_fixed_mtime(tmp_path / name, "abc")
    sources_df = list_sources(
        spark, "", input_folders={"a": str(tmp_path), "b": str(tmp_path / "gone")}
    )
    assert sources_df.collect() == [
        ("a", "v1.2", "v1.2.pbix", str(tmp_path / "v1.2.pbix"), 3, MTIME_NS)
    ]
    assert "Input folders are missing: area=b" in caplog.text


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    with pytest.raises(SystemExit):
        cli.main(["stage", "consolidate", "--output", "anywhere"])
