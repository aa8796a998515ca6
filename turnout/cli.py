"""Command-line interface: ``python -m turnout LOG TAGS CITIES``."""

from __future__ import annotations

import argparse
import pkgutil
import posixpath
import sys
from collections.abc import Sequence
from typing import NoReturn

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from turnout.common.storage import output_folder
from turnout.common.validation import BadInputError
from turnout.plans import application
from turnout.session import build_session
from turnout.sources.tables import SCHEMAS

USAGE_EXIT_CODE = 1
BAD_INPUT_EXIT_CODE = 2


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(USAGE_EXIT_CODE, f"{self.prog}: {message}\n")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _ArgumentParser(
        prog="turnout",
        description="Report the tags of an activity log, their events and the top attendees.",
    )
    add = parser.add_argument
    add("log", help="text file or folder of the activity log")
    add("tags", help="text file or folder of the tag dictionary")
    add("cities", help="text file or folder of the city dictionary")
    add(
        "--catalog",
        help="Parquet event catalog (default: event_catalog.parquet beside the log)",
    )
    add(
        "--attendance",
        help="Parquet attendee lists (default: attendance.parquet beside the log)",
    )
    add(
        "--service",
        metavar="MODULE:FACTORY",
        help="ask the service that this function returns",
    )
    add(
        "--output",
        help="folder for the reports; name the same one to continue a stopped run",
    )
    add(
        "--lenient", action="store_true", help="quarantine bad lines instead of failing"
    )
    args = parser.parse_args(argv)
    if args.service and (args.catalog or args.attendance):
        parser.error("--service takes the place of --catalog and --attendance")
    return args


def _build_event_source(
    spark: SparkSession, args: argparse.Namespace
) -> application.EventSource:
    if args.service:
        return application.LiveService(pkgutil.resolve_name(args.service)())
    log_parent_dir = posixpath.dirname(args.log.rstrip("/"))
    tables = {"event_catalog": args.catalog, "attendance": args.attendance}
    for name, path in tables.items():
        default_path = posixpath.join(log_parent_dir, f"{name}.parquet")
        tables[name] = spark.read.schema(SCHEMAS[name]).parquet(path or default_path)
    return application.Snapshot(**tables)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    output = output_folder(spark, args.output)
    try:
        source = _build_event_source(spark, args)
        application.run(
            args.log, args.tags, args.cities, source, output, strict=not args.lenient
        )
    except BadInputError as error:
        print(
            f"turnout: {error}\nUse --lenient to set bad lines aside.", file=sys.stderr
        )
        return BAD_INPUT_EXIT_CODE
    except (AnalysisException, FileExistsError) as error:
        print(f"turnout: {error}", file=sys.stderr)
        return USAGE_EXIT_CODE
    print(f"The reports are in {(output / 'reports').path}")
    return 0
