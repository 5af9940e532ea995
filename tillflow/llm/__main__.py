"""Run one of the corpus reports from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from tillflow.llm.reports import REPORTS
from tillflow.session import build_session
from tillflow.sinks.versions import VersionedFolder

# CLI options exposed only for reports whose function has a parameter of the same name.
_OPTIONS = {
    "vocabulary": "a SentencePiece model file",
    "archive_dir": "where to keep the archive; without it this is a trial run",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    report = options.pop("report")
    output_dir = options.pop("output_dir")
    rows_to_show = options.pop("show")
    spark = build_session(f"tillflow {report.__name__}")
    result = report(spark, **options)
    if output_dir:
        result = VersionedFolder(spark, output_dir).publish(result)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument("--output-dir", help="where to publish the result")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for name in _OPTIONS.keys() & inspect.signature(report).parameters.keys():
            subparser.add_argument(f"--{name.replace('_', '-')}", help=_OPTIONS[name])
    return parser


if __name__ == "__main__":
    main()
