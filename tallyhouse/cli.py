"""List the library's jobs, or run one of them on a folder of input tables."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.application import add_catalog_option, start_application
from tallyhouse.jobs import discover_jobs
from tallyhouse.sources.files import Location
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import Feed

_ARG_TYPE_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    spark = start_application(args.job, args.hive)
    result_df = _run(jobs[args.job], spark, args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: dict[str, Callable]) -> ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", help="new folder for the result (default: show a sample)"
        )
        add_catalog_option(subparser)
        if "warehouse" in parameters:
            subparser.add_argument(
                "--database", default="warehouse", help="default: %(default)s"
            )
            subparser.add_argument("--location", help="folder of the database's tables")
        if "feed" in parameters:
            subparser.add_argument(
                "--feed", help="landing folder (default: replay the input table)"
            )
            subparser.add_argument(
                "--poll-interval", help="keep running, such as '1 minute'"
            )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_ARG_TYPE_PARSERS[option.annotation],
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def _run(job: Callable, spark: SparkSession, args: Namespace) -> DataFrame:
    kwargs = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "database" in args:
        kwargs["warehouse"] = Warehouse(spark, args.database, args.location)
    if "feed" in args and args.feed:
        kwargs["feed"] = Feed(
            Location(spark, args.feed), poll_interval=args.poll_interval
        )
    return job(spark, args.data_dir, **kwargs)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's optional parameters that have a supported scalar type."""
    _, _, *optional = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in optional if parameter.annotation in _ARG_TYPE_PARSERS
    ]
