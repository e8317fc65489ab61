"""Run a built-in job on a folder of input tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changequay.plans import (
    estimates,
    landed_files,
    landing,
    monitoring,
    publishing,
    recovery,
    replicas,
    schemas,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    landing,
    recovery,
    publishing,
    schemas,
    landed_files,
    replicas,
    monitoring,
    streams,
    estimates,
)
_PARSERS = {
    str: str,
    type(None): str,
    int: int,
    float: float,
    date: date.fromisoformat,
    dict: json.loads,
}


def discover_jobs() -> dict[str, Job]:
    """Return the built-in jobs by name. Each requires only a Spark session and the input folder."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. ``--help`` lists all jobs, and ``JOB --help`` lists that job's options."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="changequay.plans", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            parse = _PARSERS[type(param.default)]
            subparser.add_argument(
                flag, type=parse, default=param.default, help="default: %(default)s"
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    spark = SparkSession.builder.appName(f"changequay {name}").getOrCreate()
    jobs[name](spark, **options).write.parquet(output)
