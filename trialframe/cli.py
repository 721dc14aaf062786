"""Command-line interface: ``trialframe list`` and ``trialframe run JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trialframe.jobs import Job, all_jobs
from trialframe.operators.mapping import SpecificationError
from trialframe.runtime import build_session
from trialframe.sources.schemas import SchemaError
from trialframe.sources.tables import write_table


def get_job_options(job: Job) -> dict[str, Any]:
    """Return the job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def parse_options(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` settings, decoding each value as JSON unless the option's default is a string."""
    defaults, options = get_job_options(job), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            options[name] = (
                value if isinstance(defaults[name], str) else json.loads(value)
            )
        except json.JSONDecodeError as error:
            raise ValueError(
                f"{name} takes a JSON value such as {json.dumps(defaults[name])}"
            ) from error
    return options


def run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options: Any
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, write its result as Parquet to ``<output_dir>/<job name>``."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    return write_table(job(spark, input_dir, **options), f"{output_dir}/{job.__name__}")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(
        prog="trialframe", description="Clinical-trial data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from 'trialframe list'"
    )
    run_parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the folder to write to; use it again to resume or refresh",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set one of the job's options",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            options = "".join(
                f" [{option}={json.dumps(default)}]"
                for option, default in get_job_options(job).items()
            )
            print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        options = parse_options(jobs[args.job], args.set)
    except ValueError as error:
        run_parser.error(str(error))
    try:
        result_df = run_job(
            build_session(), jobs[args.job], args.input, args.output, **options
        )
    except (FileNotFoundError, SchemaError, SpecificationError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.show:
        result_df.show(args.show, truncate=40)
