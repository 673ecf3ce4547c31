"""Run a predefined query over the archive tables, or list the queries if no name is given."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date
from typing import Any

from watchmill.jobs.context import Report
from watchmill.plans.index import QUERIES, get_query_parameters, get_query_summary
from watchmill.session import build_session
from watchmill.sources.files import write_and_read_parquet

_PREVIEW_ROWS = 20
_PARAMETER_PARSERS = {
    int: int,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill-query", description=__doc__)
    parser.add_argument(
        "name", nargs="?", choices=QUERIES, metavar="name", help="the query to run"
    )
    parser.add_argument("--data", help="the folder of the archive tables")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    parser.add_argument(
        "--explain",
        action="store_true",
        help="also print the schema and the plan of the last step",
    )
    return parser


def _parse_parameters(query_name: str, assignments: Sequence[str]) -> dict[str, Any]:
    parsers = {
        parameter.name: _PARAMETER_PARSERS[parameter.annotation]
        for parameter in get_query_parameters(query_name)
    }
    query_params = {}
    for parameter, _, raw_value in (
        assignment.partition("=") for assignment in assignments
    ):
        if parameter not in parsers:
            raise ValueError(f"{query_name} has no parameter {parameter}")
        query_params[parameter] = parsers[parameter](raw_value)
    return query_params


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    parser = _build_parser()
    report = Report(sys.stdout)
    args = parser.parse_args(argv)
    if args.name is None:
        for name in QUERIES:
            parameter_hints = "".join(
                f" [{parameter.name}]" for parameter in get_query_parameters(name)
            )
            report.say(f"{name}: {get_query_summary(name)}{parameter_hints}")
        return 0
    if args.data is None:
        parser.error("a query needs --data")
    try:
        query_params = _parse_parameters(args.name, args.set)
    except ValueError as error:
        parser.error(str(error))

    result_df = QUERIES[args.name](build_session(), args.data, **query_params)
    if args.explain:
        result_df.printSchema()
        result_df.explain("formatted")
    if args.output:
        result_df = write_and_read_parquet(result_df, args.output)
    report.preview(args.name, result_df, _PREVIEW_ROWS)
    return 0


if __name__ == "__main__":
    sys.exit(main())
