"""Apply a corpus operator to the tables of a folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyline.llm import queries
from tallyline.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected query and write its result."""
    parser = argparse.ArgumentParser(
        prog="tallyline.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:23}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("source", help="input folder")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.source).write.parquet(args.output)
