"""Apply one corpus operator to a directory of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fieldfix.llm import queries
from fieldfix.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and preview the result, or write all rows to a new directory."""
    parser = argparse.ArgumentParser(prog="fieldfix.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name in queries.__all__:
        description = inspect.getdoc(query := getattr(queries, name))
        command_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command_parser.add_argument(
            "--tables", required=True, help="folder with the corpus tables"
        )
        command_parser.add_argument(
            "--output", help="new folder for the result as Parquet"
        )
        command_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(get_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
