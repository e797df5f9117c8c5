"""CLI to load and query a warehouse from downloaded ZIPs, or run any job on a data directory."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from streetledger import __version__, defaults
from streetledger.jobs.catalogue import JOBS
from streetledger.plans import feed, searches
from streetledger.plans.geocoding import UnknownPostcodeError
from streetledger.plans.loading import MonthLoader, OutputMode, check_month
from streetledger.runtime import files
from streetledger.runtime.session import build_session
from streetledger.sinks.warehouse import Warehouse
from streetledger.sources.archives import StoredArchives
from streetledger.sources.saved_files import read_saved_responses

log = logging.getLogger("streetledger")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a month failed to load or a file or postcode was not found."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.action(build_session(args.master), args) or 0
    except (FileNotFoundError, UnknownPostcodeError) as error:
        log.error("%s", error)
        return 1


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).register(args.database, args.as_of)
    if args.query:
        spark.catalog.setCurrentDatabase(args.database)
        _print_rows(spark.sql(args.query), args.show)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    loader = MonthLoader.open(spark, args.warehouse, args.mode, args.header)
    archives = StoredArchives(spark, args.zips, args.suffix)
    if args.month:
        runs = loader.load_month(archives, args.month)
    elif args.latest:
        runs = loader.load_latest(archives)
    elif args.resume:
        runs, _ = loader.resume(archives, args.months)
    else:
        runs = loader.backfill(archives, args.months)
    for run in runs:
        print(run.target_month, run.status, run.records_written)
    return int(any(run.status == defaults.FAILED for run in runs))


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest = feed.merge_replies if args.merge else feed.append_replies
    responses = read_saved_responses(spark, args.replies, args.district)
    ingest(Warehouse(spark, args.warehouse).crimes, responses)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    if not files.glob_exists(spark, f"{args.warehouse}/crimes"):
        raise FileNotFoundError(f"No warehouse at {args.warehouse}")
    crimes = Warehouse(spark, args.warehouse, read_only=True).crimes.read()
    postcodes = spark.read.parquet(args.postcodes)
    search_args = crimes, postcodes, args.postcode, args.radius_m
    if args.command == "summary":
        _print_rows(searches.area_summary(*search_args, args.months, args.as_of), 1)
    else:
        _print_rows(
            searches.nearby_hotspots(*search_args, args.as_of), defaults.TOP_HOTSPOTS
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {
        name: getattr(args, name) for name in inspect.getfullargspec(job).kwonlyargs
    }
    result = job(spark, args.data_dir, **options)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        _print_rows(result, args.show)


def _print_rows(df: DataFrame, limit: int) -> None:
    as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    for (line,) in df.limit(limit).select(as_json).collect():
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streetledger", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_warehouse_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "warehouse", help="folder of the crimes table and audit log"
        )
        subparser.set_defaults(action=action)
        return subparser

    setup_parser = add_warehouse_command(
        "setup", _run_setup, "register the tables and views for SQL users"
    )
    setup_parser.add_argument("--database", default="streetledger")
    setup_parser.add_argument("--query", help="SQL to run on them afterwards")
    setup_parser.add_argument(
        "--show", type=int, default=20, help="rows of its result to print"
    )
    _add_load_options(
        add_warehouse_command("load", _load, "load street files from ZIP archives")
    )
    feed_parser = add_warehouse_command(
        "feed", _load_feed, "load saved replies of the JSON feed"
    )
    feed_parser.add_argument(
        "replies", nargs="+", help="JSON files, folders or glob patterns"
    )
    feed_parser.add_argument(
        "--district", required=True, help="that the calls asked for"
    )
    feed_parser.add_argument(
        "--merge", action="store_true", help="keep one version per incident"
    )
    summary_parser = add_warehouse_command(
        "summary", _run_search, "sum up the crimes near a postcode"
    )
    summary_parser.add_argument("--months", type=int, default=defaults.SEARCH_MONTHS)
    hotspots_parser = add_warehouse_command(
        "hotspots", _run_search, "list the busiest streets near a postcode"
    )
    for search_parser in (summary_parser, hotspots_parser):
        search_parser.add_argument(
            "postcodes", help="published postcodes, or the stored table of centres"
        )
        search_parser.add_argument("postcode")
        search_parser.add_argument(
            "--radius-m", type=int, default=defaults.SEARCH_RADIUS_M
        )
    for command_parser in (setup_parser, summary_parser, hotspots_parser):
        command_parser.add_argument(
            "--as-of", type=date.fromisoformat, help="default: today in UTC"
        )

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        help_text = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        _add_job_options(job_parser, job)
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "zips", nargs="+", help="ZIP files, folders of them or glob patterns"
    )
    parser.add_argument(
        "--months", type=int, default=defaults.BACKFILL_MONTHS, help="to backfill"
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--latest", action="store_true", help="load only the newest month"
    )
    group.add_argument("--month", type=check_month, help="load only this YYYY-MM")
    group.add_argument(
        "--resume", action="store_true", help="skip months already loaded"
    )
    parser.add_argument("--mode", choices=list(OutputMode), default=OutputMode.TABLE)
    parser.add_argument("--header", action=argparse.BooleanOptionalAction, default=True)
    parser.add_argument(
        "--suffix", default=defaults.STREET_FILE_SUFFIX, help="of the street files"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each keyword-only parameter of `job` as a command-line option."""
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print otherwise")
    for name, default in (job.__kwdefaults__ or {}).items():
        annotation = job.__annotations__[name]
        arg_type = next(iter(typing.get_args(annotation)), annotation)
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": date.fromisoformat if arg_type is date else arg_type}
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )
