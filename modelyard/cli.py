"""Command-line interface for ``python -m modelyard``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from modelyard.jobs import JOBS
from modelyard.plans import delivery, stages
from modelyard.plans.inputs import AreaError, Inputs
from modelyard.plans.inventory import ingest_areas
from modelyard.rules import DEFAULT_RULES, Rules
from modelyard.run import DEFAULT_RUN, Run
from modelyard.session import build_session
from modelyard.sinks.dictionaries import export_dictionaries
from modelyard.sinks.workspace import Workspace

EXIT_NO_INPUT = 1
EXIT_INVALID_AREA = 3

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        arguments.command == "stage"
        and arguments.stage == "consolidate"
        and not arguments.data
    ):
        parser.error(
            "the stage consolidate needs --data, to know which models still have a source"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    try:
        return arguments.action(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except AreaError as error:
        print(error, file=sys.stderr)
        return EXIT_INVALID_AREA


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    ingest_areas(spark, arguments.areas, arguments.data, _build_run_options(arguments))
    return 0


def _export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    exported = export_dictionaries(
        Workspace(spark, _build_run_options(arguments)), arguments.data
    )
    return 0 if exported else EXIT_NO_INPUT


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = JOBS[arguments.job](
        spark, arguments.data, _build_run_options(arguments)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(_PREVIEW_ROWS)
    return 0


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> int:
    workspace = Workspace(spark, _build_run_options(arguments))
    if arguments.stage == "consolidate":
        version = stages.consolidate_stored(
            workspace, Inputs(spark, arguments.data, workspace.run).sources
        )
    elif arguments.stage == "package":
        version = delivery.package_stages(workspace)
    else:
        version = stages.STAGES[arguments.stage].run(workspace)
    return EXIT_NO_INPUT if version is None else 0


def _build_run_options(arguments: argparse.Namespace) -> Run:
    return Run(
        area=arguments.area,
        output_dir=arguments.output,
        run_id=arguments.run_id,
        run_time=arguments.run_time
        or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
        batches=arguments.batches,
        rules=(
            Rules.from_json(arguments.rules.read_text("utf-8"))
            if arguments.rules
            else DEFAULT_RULES
        ),
        topics=arguments.topics,
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--area", help="process this area only")
    common_parser.add_argument(
        "--run-id",
        help="recorded with what is stored; repeat it to resume a full build",
    )
    common_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamp of signatures and manifests (now, UTC)",
    )
    common_parser.add_argument(
        "--batches",
        type=int,
        default=DEFAULT_RUN.batches,
        help="deliveries per load or stream",
    )
    common_parser.add_argument(
        "--topics",
        type=int,
        help="main topics to cluster models into (grows with the corpus)",
    )
    common_parser.add_argument(
        "--rules", type=Path, help="JSON file that replaces some of the default rules"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="modelyard", description="Catalogue BI models and design a warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[common_parser],
        help="build the input tables from a folder of areas",
    )
    ingest_parser.add_argument("areas", help="folder with one folder per area")
    ingest_parser.add_argument(
        "--data", required=True, help="new folder for the input tables"
    )
    ingest_parser.set_defaults(action=_ingest, output=None)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on the input tables"
    )
    run_parser.add_argument(
        "job",
        choices=JOBS,
        metavar="job",
        help="one of those that the command jobs lists",
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="workspace for what the job stores")
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.set_defaults(action=_run_job)

    stage_parser = subparsers.add_parser(
        "stage",
        parents=[common_parser],
        help="run one design stage on what a workspace holds",
    )
    stage_parser.add_argument(
        "stage", choices=["consolidate", *stages.STAGES, "package"]
    )
    stage_parser.add_argument("--output", required=True, help="the workspace")
    stage_parser.add_argument(
        "--data", help="folder of the input tables; only consolidate needs it"
    )
    stage_parser.set_defaults(action=_run_stage)

    export_parser = subparsers.add_parser(
        "export",
        parents=[common_parser],
        help="write a workspace's dictionaries as input tables",
    )
    export_parser.add_argument("--output", required=True, help="the workspace")
    export_parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables that has no dictionaries yet",
    )
    export_parser.set_defaults(action=_export)
    return parser
