"""Run one job by name: ``python -m turnout.plans JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from turnout.cli import BAD_INPUT_EXIT_CODE, USAGE_EXIT_CODE
from turnout.common.storage import Folder
from turnout.common.validation import BadInputError
from turnout.plans.listing import discover_jobs
from turnout.session import build_session


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0]


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="turnout.plans",
        description="Run one job over a folder of input tables.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}: {_get_job_summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=jobs, metavar="job")
    add_arg("data_dir", help="folder of the input tables")
    add_arg(
        "--output-dir",
        help="where the job keeps its tables, reports and stream checkpoint",
    )
    add_arg("--strict", action="store_true", help="fail on a bad input row")
    add_arg(
        "--since",
        type=_utc_time,
        help="first arrival time of the lines to merge (ISO 8601)",
    )
    add_arg(
        "--until",
        type=_utc_time,
        help="arrival time from which lines are left for a later merge",
    )
    add_arg(
        "--save",
        help="write the returned rows to this new Parquet folder instead of showing some",
    )
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save", None)
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{job.__name__} does not take --{name.replace('_', '-')}")

    spark = SparkSession.getActiveSession() or build_session(f"turnout {job.__name__}")
    try:
        result = job(spark, **options)
    except BadInputError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return BAD_INPUT_EXIT_CODE
    except FileExistsError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return USAGE_EXIT_CODE
    if save_path:
        Folder(spark, save_path).write_table(result)
    else:
        result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
