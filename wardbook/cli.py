"""Command-line interface: `wardbook JOB SOURCE [options]`.

Each job is a function that takes a SparkSession. Its remaining parameters become the arguments of
the corresponding subcommand.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardbook.errors import MalformedFileError, MissingColumnsError
from wardbook.plans import (
    capacity,
    dashboard,
    doctors,
    exchange,
    finance,
    forecasts,
    generator,
    incremental,
    operations,
    patients,
    predictions,
    quality,
    repairs,
    samples,
    sketches,
    stays,
    wide_table,
)
from wardbook.plans.loads import database, single
from wardbook.session import build_session
from wardbook.sources.catalog import append_rows, open_database
from wardbook.sources.csv import write_csv
from wardbook.sources.jdbc import SqlDatabase
from wardbook.sources.tables import Source
from wardbook.streaming import payments, service, wards

_JOB_MODULES = (
    *(database, single, incremental, quality, repairs, samples, generator, exchange),
    *(finance, doctors, patients, operations, capacity, stays, wide_table, dashboard),
    *(sketches, forecasts, predictions, payments, wards, service),
)

_SOURCE_HELP = "a folder of Parquet or CSV tables, catalog:DATABASE, or a JDBC url"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public job-module functions that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    parameters = list(signature.parameters.values())
    return (
        signature.return_annotation == "DataFrame"
        and parameters[0].name == "spark"
        and all(
            parameter.kind is not parameter.VAR_POSITIONAL for parameter in parameters
        )
    )


def _get_argparse_options(type_hint: object) -> dict:
    candidate_types = [
        typing.get_origin(type_) or type_
        for type_ in (type_hint, *typing.get_args(type_hint))
    ]
    options_by_type = {
        str: {},
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        float: {"type": float},
        datetime: {"type": datetime.fromisoformat},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    return next(
        options_by_type[type_] for type_ in candidate_types if type_ in options_by_type
    )


def _add_command(subparsers: argparse.Action, name: str, job: Callable) -> None:
    docstring = inspect.getdoc(job)
    type_hints = typing.get_type_hints(job)
    subparser = subparsers.add_parser(
        name,
        help=docstring.partition("\n")[0],
        description=docstring,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = _get_argparse_options(type_hints[parameter.name])
        help_text = _SOURCE_HELP if parameter.name == "source" else None
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, help=help_text, **options)
        elif parameter.name == "target":
            # Required here because it defaults to scratch storage, which is deleted on exit.
            subparser.add_argument(
                "--target", required=True, help="where to store the result"
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = help_text or "default: %(default)s"
            subparser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )
    sink_group = subparser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--save", metavar="FOLDER", help="write the result instead of showing it"
    )
    sink_group.add_argument(
        "--append-to", metavar="TABLE", help="add the result to a catalog table"
    )
    subparser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Runs one hospital data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_command(subparsers, name, job)
    return parser


def _open(spark: SparkSession, source: str) -> Source:
    if source.startswith("catalog:"):
        return open_database(spark, source.removeprefix("catalog:"))
    if source.startswith("jdbc:"):
        return SqlDatabase(spark, source).tables()
    return source


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format, output_table = map(
        args.pop, ("job", "save", "format", "append_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)

    spark = spark or build_session()
    if args.get("source"):
        args["source"] = _open(spark, args["source"])
    try:
        result_df = discover_jobs()[job_name](spark, **args)
    except (FileNotFoundError, MalformedFileError, MissingColumnsError) as error:
        raise SystemExit(f"wardbook {job_name}: {error}") from error
    if output_table is not None:
        append_rows(result_df, output_table)
    elif output_path is None:
        result_df.show(100, truncate=40)
    elif file_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)
