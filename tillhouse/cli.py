"""Run any job from the command line: ``python -m tillhouse JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.jobs import Job, get_all_jobs
from tillhouse.session import build_session
from tillhouse.sources.workspace import scratch_scope
from tillhouse.streaming.runner import MicroBatchConfig

# Passing the passphrase as an argument would expose it in process lists and shell history.
PASSPHRASE_ENV_VAR = "TILLHOUSE_PASSPHRASE"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job, master, output, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    parameters = inspect.signature(job).parameters
    if "passphrase" in parameters:
        options["passphrase"] = os.environ.get(PASSPHRASE_ENV_VAR)
    if "pace" in parameters:
        options["pace"] = MicroBatchConfig(
            options.pop("files_per_batch"), options.pop("every")
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master)
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(num_rows, truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives it"
    )
    common_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=25, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser("tillhouse", description="Run a Spark job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        hint, default = hints[name], parameter.default
        option = "--" + name.replace("_", "-")
        if name == "spark":
            continue
        if name == "passphrase":
            parser.epilog = f"The passphrase is read from ${PASSPHRASE_ENV_VAR}."
        elif hint is MicroBatchConfig:
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", help='keep running at an interval like "1 minute"'
            )
        elif default is parameter.empty:
            parser.add_argument(name)
        elif get_origin(hint) is Sequence:
            parser.add_argument(option, nargs="+", default=default)
        else:
            arg_type = (get_args(hint) or (hint,))[0]
            parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )
