"""Run a corpus operator over the tables of a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from watchmill.llm import queries
from watchmill.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.line_dedup,
        queries.exact_dedup,
        queries.simhash_dedup,
        queries.decontamination,
        queries.toxicity,
        queries.secret_scan,
        queries.chat_windows,
        queries.bpe_round_trip,
        queries.sharding,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m watchmill.llm", description=__doc__
    )
    parser.add_argument("name", choices=_QUERIES)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    _QUERIES[options.name](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
