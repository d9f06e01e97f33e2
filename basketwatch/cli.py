"""CLI entry point: ``python -m basketwatch JOB DATA_DIR [options]``. Keyword-only job parameters become options."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from basketwatch.catalog import Job, all_jobs
from basketwatch.ingest.importing import import_results
from basketwatch.reporting.dashboard import FilterSelection
from basketwatch.session import build_session


def moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def selection(text: str) -> FilterSelection:
    return FilterSelection(**json.loads(text))


DIR_OPTION_HELP = {
    "results_dir": "the folder below which collectors saved their files",
    "data_dir": "the folder of the tables",
}

# Maps a job parameter's type annotation to the argparse settings for its option.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    datetime: {"type": moment, "metavar": "ISO_TIME"},
    Sequence[datetime]: {"type": moment, "nargs": "*", "metavar": "ISO_TIME"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    FilterSelection: {"type": selection, "metavar": "JSON"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketwatch", description="Price intelligence for delivery platforms."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {"import_results": import_results, **all_jobs()}.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    for name, param in inspect.signature(job).parameters.items():
        if name in DIR_OPTION_HELP:
            subparser.add_argument(name, help=DIR_OPTION_HELP[name])
        elif param.kind is param.KEYWORD_ONLY:
            flag = "--" + name.replace("_", "-")
            kwargs = ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many of the sorted rows to print",
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new folder",
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, num_rows, output_path = (options.pop(name) for name in ("job", "show", "save"))
    spark = spark or build_session()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.orderBy(*result.columns).show(num_rows, truncate=False)
