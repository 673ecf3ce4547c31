"""Run a streaming job over the folder in which log files arrive. It resumes where it last stopped."""

import argparse
import sys
from collections.abc import Sequence

from watchmill.session import build_session
from watchmill.sources.catalogue_csv import read_catalogue
from watchmill.streaming.errors import ErrorCounts, FailedStarts, OverloadAlerts
from watchmill.streaming.inbox import LogInbox
from watchmill.streaming.plays import DistinctPlays, GenreWatchTime, WarehouseIngest
from watchmill.streaming.users import BingeCounts, UserVisits

LOG_STREAMS = {
    "error_counts": ErrorCounts,
    "503_alerts": OverloadAlerts,
    "failed_starts": FailedStarts,
    "play_dedup": DistinctPlays,
    "binge_counts": BingeCounts,
    "user_visits": UserVisits,
}
CATALOGUE_STREAMS = {
    "warehouse_ingest": WarehouseIngest,
    "genre_watch_time": GenreWatchTime,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill-stream", description=__doc__)
    parser.add_argument("name", choices=[*LOG_STREAMS, *CATALOGUE_STREAMS])
    parser.add_argument(
        "--inbox", required=True, help="the folder in which log files arrive"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the job keeps its tables and state below this folder",
    )
    parser.add_argument(
        "--catalogue",
        help=f"CSV files of the catalogue, for {' and '.join(CATALOGUE_STREAMS)}",
    )
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        help="take a backlog in batches of so many files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.name in CATALOGUE_STREAMS and options.catalogue is None:
        parser.error(f"{options.name} needs --catalogue")

    spark = build_session()
    inbox = LogInbox(spark, options.inbox, options.files_per_batch)
    output_dir = f"{options.output.rstrip('/')}/{options.name}"
    if options.name in CATALOGUE_STREAMS:
        stream = CATALOGUE_STREAMS[options.name](
            inbox, output_dir, read_catalogue(spark, options.catalogue)
        )
    else:
        stream = LOG_STREAMS[options.name](inbox, output_dir)
    if options.every:
        stream.follow(options.every)
    else:
        stream.catch_up()
    return 0


if __name__ == "__main__":
    sys.exit(main())
