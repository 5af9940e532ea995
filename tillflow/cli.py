"""Run a report, job, stream or model from the command line."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tillflow.commands import COMMANDS, REPORTS, Command
from tillflow.session import build_session
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.tables import Period
from tillflow.streaming.runner import Pace

_TOPIC_HELP = "a folder or kafka://host:port/topic"
_STORE_HELP = "a folder or mongodb://host/database.collection"

# Each option is added to a subcommand only if its function has a parameter of the same name.
_OPTIONS = {
    "data_dir": {"help": "the folder that holds the shop's tables"},
    "topic": {"help": f"the topic: {_TOPIC_HELP}"},
    "purchase_topic": {"help": f"the purchase topic: {_TOPIC_HELP}"},
    "view_topic": {"help": f"the view topic: {_TOPIC_HELP}"},
    "interaction_topic": {"help": f"the interaction topic: {_TOPIC_HELP}"},
    "log_topic": {"help": f"the log topic: {_TOPIC_HELP}"},
    "store": {"help": f"the event store: {_STORE_HELP}"},
    "interaction_store": {"help": f"the interaction store: {_STORE_HELP}"},
    "log_store": {"help": f"the log store: {_STORE_HELP}"},
    "database": {
        "help": "the document store: mongodb://host/database, or a folder that stands in for it"
    },
    "progress_dir": {"help": "where the stream saves its progress"},
    "from_latest": {
        "action": "store_true",
        "help": "on the first start, skip what the topic already holds",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn only from the days before this one",
    },
    "model_dir": {"help": "score with this saved model instead of training one"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day on which account ages are taken",
    },
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the first days of the months to rewrite",
    },
    "min_support": {"type": int, "help": "how many customers it takes to make a rule"},
    "count": {"type": int, "help": "how many products or segments"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Any failure ends the process with a traceback and a non-zero exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    parameters = inspect.signature(command).parameters
    rows_to_show = options.pop("show")
    if "pace" in parameters:
        options["pace"] = Pace(
            options.pop("every", None),
            options.pop("max_files", None),
            options.pop("watch", 0),
        )
    if date_bounds := {
        name: options.pop(name) for name in ("since", "until") if name in options
    }:
        options["data_dir"] = Period(options["data_dir"], **date_bounds)
    report_dir = None if "output_dir" in parameters else options.pop("output_dir", None)

    spark = build_session(f"tillflow {command.__name__}")
    result = command(spark, **options)
    if report_dir:
        result = VersionedFolder(spark, report_dir).publish(result)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parameters = inspect.signature(command).parameters
    for name, settings in _OPTIONS.items():
        if name in parameters:
            required = parameters[name].default is inspect.Parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **settings
            )
    parser.add_argument(
        "--output-dir", help="where to keep the results; without it this is a trial run"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    if "pace" in parameters:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "30 seconds"',
        )
        parser.add_argument(
            "--max-files", type=int, help="the most input files to take into one batch"
        )
        parser.add_argument(
            "--watch",
            type=int,
            metavar="ROWS",
            help="print this many rows of each batch",
        )
    if command in REPORTS:
        parser.add_argument(
            "--since",
            type=date.fromisoformat,
            help="leave out the events before this day",
        )
        parser.add_argument(
            "--until",
            type=date.fromisoformat,
            help="leave out the events from this day on",
        )
