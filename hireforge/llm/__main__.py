"""Run one corpus job on a folder of Parquet tables and store its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from hireforge.llm.queries import JOBS
from hireforge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m hireforge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder",
            help="the folder with documents.parquet, and labels or benchmark if needed",
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
