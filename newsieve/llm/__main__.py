"""Command-line entry point: ``python -m newsieve.llm REPORT --data FOLDER --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from newsieve.llm.reports import REPORTS
from newsieve.session import build_session
from newsieve.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report on a corpus folder and write its rows as a Parquet table."""
    parser = ArgumentParser(prog="newsieve.llm", description=getdoc(main))
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=getdoc(report), description=getdoc(report)
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="folder holding <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new or empty folder to write to"
        )
    args = parser.parse_args(argv)
    write_table(
        args.report(SparkSession.getActiveSession() or build_session(), args.data),
        args.output,
    )


if __name__ == "__main__":
    main()
