"""Run one corpus operator, with its production settings, and write its result as Parquet."""

import argparse
import sys
from collections.abc import Sequence

from crashline.registry import get_package_queries
from crashline.session import start_session
from crashline.sinks.files import Folder, write_parquet


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m crashline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, query in get_package_queries("llm").items():
        job_parser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        job_parser.add_argument(
            "data_dir",
            help="a folder with the tables that it reads, such as documents.parquet",
        )
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = start_session()
    # Fail fast: Spark also rejects an existing output directory, but only after most of the work is done.
    if Folder(spark, args.output).exists("."):
        parser.error(f"{args.output} already exists")
    rows_written = write_parquet(args.query(spark, args.data_dir), args.output)
    print(f"{rows_written} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
