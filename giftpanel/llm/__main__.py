"""Run one corpus query on a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from giftpanel.llm.queries import QUERIES
from giftpanel.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m giftpanel.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        doc = inspect.getdoc(query)
        query_parser = commands.add_parser(
            query.__name__, help=doc.split("\n")[0], description=doc
        )
        query_parser.add_argument(
            "--data-dir", required=True, help="the folder that holds the tables"
        )
        query_parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        query_parser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
