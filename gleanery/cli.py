"""Command-line interface. Each job is a subcommand with arguments derived from its function signature."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from gleanery.catalog import get_file_jobs, get_table_jobs
from gleanery.workspace import temporary_stages

ARGUMENT_HELP = {
    "data_dir": "folder with the input tables, each named NAME.parquet",
    "source": "path or pattern of the input files",
    "target": "folder for the job's reports, tables and checkpoints",
    "settings": "folder with signal_refs.parquet and signal_exclusions.parquet",
    "models": "the target of the job that saved the model",
    "day": "the file's day as YYYY-MM-DD",
    "shop": "the shop whose offers these are",
    "min_count": "least number of occurrences to report",
    "min_length": "least number of characters of a value to report",
    "strip_https": "also leave secure links out of the words",
    "shop_b_source": "path or pattern of shop_b's files, where source names shop_a's",
    "min_occurs": "an alert needs more hits than this",
    "ratio": "how far a band reaches to either side, as a share of the nominal value",
    "every_seconds": "time between two looks for new files",
    "with_texts": "also export the cleaned texts",
    "view": "name of the SQL view",
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    converter = datetime.date.fromisoformat if arg_type is datetime.date else arg_type
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = ARGUMENT_HELP.get(parameter.name)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter, help=help_text)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        parser.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )


def _add_job(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        _add_argument(parser, parameter)
    if signature.return_annotation is not None:
        parser.add_argument(
            "--output",
            help="new Parquet folder for the result; without it the first rows are shown",
        )
    parser.set_defaults(job=job)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all file jobs and table jobs."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_file_jobs() | get_table_jobs()).items():
        description = inspect.getdoc(job).replace("`", "")
        _add_job(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected by ``argv`` in a Spark session configured by ``spark-submit`` or the environment."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    with temporary_stages(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        elif result_df is not None:
            result_df.show(truncate=60)
