"""Run one corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from sparecast.llm import queries
from sparecast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="sparecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "inputs", help="the folder with the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"sparecast {args.query.__name__}")
    args.query(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
