"""Keep the warehouse and the archive up to date. Every action can be run again after a stop."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from watchmill.functions.numbers import total
from watchmill.jobs import archiving, warehouse_loading
from watchmill.jobs.context import Report
from watchmill.operators.plays import parse_plays
from watchmill.session import build_session
from watchmill.sources.catalogue_csv import read_catalogue
from watchmill.sources.files import read_lines
from watchmill.sources.warehouse import Warehouse

_PATH_OPTION_HELP = {
    "logs": "text files of the server log",
    "catalogue": "CSV files of the movie catalogue",
    "warehouse": "the folder of the warehouse",
    "data": "the folder of the archive tables",
}


def _load(spark: SparkSession, options: argparse.Namespace, report: Report) -> None:
    lines = read_lines(spark, options.logs)
    movies = read_catalogue(spark, options.catalogue)
    added = warehouse_loading.load_delivery(
        Warehouse(spark, options.warehouse), options.delivery, lines, movies
    )
    report.say(
        f"Delivery {options.delivery} {'is now' if added else 'was already'} loaded."
    )


def _refresh(spark: SparkSession, options: argparse.Namespace, report: Report) -> None:
    plays = parse_plays(read_lines(spark, options.logs))
    movies = read_catalogue(spark, options.catalogue)
    warehouse = Warehouse(spark, options.warehouse)
    warehouse_loading.refresh_year(warehouse, options.year, plays, movies)
    report.figure(
        f"rows_{options.year}",
        warehouse.read().filter(col("year") == options.year).count(),
    )


def _compact(spark: SparkSession, options: argparse.Namespace, report: Report) -> None:
    warehouse = Warehouse.as_stored(spark, options.warehouse)
    report.summary(warehouse.compact().agg(total("files").alias("files_before")))
    report.summary(warehouse.folder_sizes().agg(total("files").alias("files_after")))


def _archive_log(
    spark: SparkSession, options: argparse.Namespace, report: Report
) -> None:
    added = archiving.archive_log(spark, options.logs, options.day, options.data)
    report.say(
        f"The log of {options.day} {'is now' if added else 'was already'} archived."
    )


def _archive_export(
    spark: SparkSession, options: argparse.Namespace, report: Report
) -> None:
    archiving.archive_export(spark, options.catalogue, options.data)
    report.say("The export is now archived.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill-upkeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, path_options: Sequence[str], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        return subparser

    load = add_command(
        "load",
        _load,
        ["warehouse", "logs", "catalogue"],
        "add the plays in new log files, exactly once",
    )
    load.add_argument("delivery", help="a name for these files, such as their month")
    refresh = add_command(
        "refresh",
        _refresh,
        ["warehouse", "logs", "catalogue"],
        "rebuild one year from all its log files",
    )
    refresh.add_argument("year", type=int)
    add_command("compact", _compact, ["warehouse"], "merge the warehouse's small files")
    archive_log = add_command(
        "archive-log",
        _archive_log,
        ["data", "logs"],
        "add the log files of one day, exactly once",
    )
    archive_log.add_argument(
        "day", type=date.fromisoformat, help="the day of the files, as yyyy-mm-dd"
    )
    add_command(
        "archive-export",
        _archive_export,
        ["data", "catalogue"],
        "add the export to an archive that has none",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    options = _build_parser().parse_args(argv)
    options.action(build_session(), options, Report(sys.stdout))
    return 0


if __name__ == "__main__":
    sys.exit(main())
