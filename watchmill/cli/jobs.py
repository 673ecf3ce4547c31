"""Entry point for schedulers: run one of the five batch jobs by number."""

import argparse
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import (
    binge_ranking,
    catalogue_cleaning,
    error_report,
    genre_ranking,
    warehouse_loading,
)
from watchmill.jobs.context import CHECKED_USERS, JobContext, Report
from watchmill.session import build_session


class Job(NamedTuple):
    """A batch job and its required path options."""

    name: str
    run: Callable[[JobContext], DataFrame]
    needs: tuple[str, ...]


class DispatchResult(NamedTuple):
    """The outcome of a ``dispatch`` call. ``status`` is ``done``, ``unknown_job`` or ``usage``."""

    argument: str
    job: str | None
    status: str
    exit_code: int
    result_rows: int | None


JOBS = {
    "1": Job("log_error_report", error_report.run, ("logs", "output")),
    "2": Job("catalogue_clean", catalogue_cleaning.run, ("catalogue", "output")),
    "3": Job("genre_watch_time", genre_ranking.run, ("logs", "catalogue", "output")),
    "4": Job("top_binge_users", binge_ranking.run, ("logs", "output")),
    "5": Job("warehouse_build", warehouse_loading.run, ("logs", "catalogue", "output")),
}

_LINE_SEPARATORS = {"any": None, "lf": "\n", "crlf": "\r\n"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill", description=__doc__)
    parser.add_argument(
        "number",
        nargs="?",
        help=", ".join(f"{number} {job.name}" for number, job in JOBS.items()),
    )
    parser.add_argument("--logs", help="text files of the server log")
    parser.add_argument("--catalogue", help="CSV files of the movie catalogue")
    parser.add_argument("--output", help="the folder below which the job writes")
    parser.add_argument(
        "--line-ends",
        choices=_LINE_SEPARATORS,
        default="any",
        help="what ends a line of input",
    )
    parser.add_argument(
        "--users",
        type=int,
        nargs="+",
        default=CHECKED_USERS,
        help="whose plays job 4 lists",
    )
    return parser


def dispatch(
    argv: Sequence[str],
    report: Report,
    get_session: Callable[[], SparkSession] = build_session,
) -> DispatchResult:
    """Run the job selected by ``argv``. Spark starts only for a known job with all its required options."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.number is None:
        report.say(parser.format_help())
        return DispatchResult("", None, "usage", 1, None)
    job = JOBS.get(args.number)
    if job is None:
        report.say(f"There is no job {args.number}; the jobs are {', '.join(JOBS)}.")
        return DispatchResult(args.number, None, "unknown_job", 0, None)
    missing_options = [f"--{name}" for name in job.needs if not getattr(args, name)]
    if missing_options:
        report.say(
            f"{parser.format_usage()}Job {args.number} needs {' and '.join(missing_options)}."
        )
        return DispatchResult(args.number, None, "usage", 1, None)

    context = JobContext(
        spark=get_session(),
        output=args.output,
        logs=args.logs,
        catalogue=args.catalogue,
        line_separator=_LINE_SEPARATORS[args.line_ends],
        report=report,
        checked_users=args.users,
    )
    row_count = job.run(context).count()
    report.say(f"{job.name} is done: {row_count} rows below {args.output}")
    return DispatchResult(args.number, job.name, "done", 0, row_count)


def main() -> int:
    """Run the CLI and return the exit code."""
    return dispatch(sys.argv[1:], Report(sys.stdout)).exit_code
