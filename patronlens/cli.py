"""Command-line interface: ``python -m patronlens JOB DATA_DIR OUTPUT_DIR [--option VALUE ...]``."""

import argparse
import inspect
import logging
import os
import tempfile
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from patronlens.execution import LOCAL_DIR_ENV_VAR
from patronlens.plans import (
    campaigns,
    clusters,
    customer_table,
    exploration,
    feeds,
    forecasting,
    ingest,
    market_baskets,
    quality,
    scoring,
    segmentation,
    trading_years,
    value,
)
from patronlens.session import build_session
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import SchemaError


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest,
    quality,
    exploration,
    segmentation,
    campaigns,
    value,
    forecasting,
    scoring,
    customer_table,
    trading_years,
    clusters,
    market_baskets,
    feeds,
)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="patronlens", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "output_dir",
            help="folder for the job's files; its table is published as 'result'",
        )
        subparser.add_argument(
            "--no-result", action="store_true", help="publish only the job's own files"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                arg_type = next(
                    t
                    for t in (int, float, str)
                    if parameter.annotation in (t, t | None)
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    no_result = options.pop("no_result")
    output_dir = options["output_dir"]
    if "output_dir" not in inspect.signature(jobs[job_name]).parameters:
        del options["output_dir"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patronlens").setLevel(logging.INFO)
    os.environ.setdefault(LOCAL_DIR_ENV_VAR, tempfile.gettempdir())
    spark = build_session(f"patronlens {job_name}")
    try:
        result_df = jobs[job_name](spark, **options)
    except (SchemaError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if not no_result:
        JobOutput(spark, output_dir).table("result", result_df).show()
