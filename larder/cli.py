"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from larder.plans import (
    customers,
    demand,
    estimates,
    exploration,
    forecast_serving,
    forecast_studies,
    forecast_training,
    quality,
    recommendations,
    segments,
)
from larder.session import build_session
from larder.sources import exports
from larder.sources.versions import publish
from larder.streaming import demand as demand_streams
from larder.streaming import (
    forecast_refresh,
    live_answers,
    order_lines,
    purchases,
    responses,
    segment_updates,
)
from larder.streaming.feeds import Feed

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    exports,
    quality,
    demand,
    exploration,
    forecast_training,
    forecast_serving,
    forecast_studies,
    customers,
    segments,
    recommendations,
    estimates,
    demand_streams,
    order_lines,
    forecast_refresh,
    purchases,
    segment_updates,
    responses,
    live_answers,
)

_TEXT_OPTIONS = {
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    DataFrame: {"type": str, "metavar": "PARQUET"},
    Feed: {"type": str, "metavar": "FOLDER"},
    bool: {"action": "store_true"},
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name. A job is a public function that takes ``spark`` and returns a DataFrame."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in job.__annotations__
        and job.__annotations__["return"] is DataFrame
    }


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter for name, parameter in parameters.items() if name != "spark"
    }


def _value_type(parameter: inspect.Parameter) -> Any:
    value_type = parameter.annotation
    if isinstance(value_type, UnionType):
        (value_type,) = set(get_args(value_type)) - {NoneType}
    return value_type


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, kwargs = _value_type(parameter), {}
    if get_origin(value_type) is Sequence:
        (value_type,), kwargs["nargs"] = get_args(value_type), "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.name == "as_of" and isinstance(parameter.annotation, UnionType):
        kwargs["help"] = "default: the clock, unless the output has recorded a time"
    elif parameter.name == "as_of":
        kwargs |= {"default": datetime.now(timezone.utc), "help": "default: now"}
    elif parameter.default is not None:
        default_label = (
            " ".join(map(str, parameter.default))
            if "nargs" in kwargs
            else parameter.default
        )
        kwargs |= {"default": parameter.default, "help": f"default: {default_label}"}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, **kwargs, **_TEXT_OPTIONS.get(value_type, {"type": value_type})
    )
    if value_type is Feed:
        parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        parser.add_argument(
            "--file-format", default=Feed.file_format, help="parquet, orc or json"
        )
        parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "larder", description="Run one job and show its first rows."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job).values():
            _add_option(subparser, parameter)
        if "output" not in _get_job_parameters(job):
            subparser.add_argument(
                "--output", help="folder in which to publish the result"
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    job, job_kwargs = discover_jobs()[args.job], {}
    for name, parameter in _get_job_parameters(job).items():
        value = getattr(args, name)
        if _value_type(parameter) is Feed:
            value = Feed(value, args.files_per_batch, args.interval, args.file_format)
        elif _value_type(parameter) is DataFrame and value:
            value = spark.read.parquet(value)
        job_kwargs[name] = value
    result_df = job(spark, **job_kwargs)
    if args.output and "output" not in job_kwargs:
        return publish(result_df, args.output)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    run(build_session(f"larder {args.job}", spark_conf), args).show(truncate=40)
