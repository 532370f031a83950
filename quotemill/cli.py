"""Command-line interface: `python -m quotemill COMMAND --help`.

Each command is a function in `commands`. Its parameters become options, and it returns the exit code.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from quotemill.commands import COMMANDS, LIVE_TABLES, QUERIES

_OPTIONS = {
    "archive": {
        "help": "folder for the packed raw files, or for the old warehouse rows"
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the run's time, UTC unless it has an offset; default now",
    },
    "connections": {"type": int, "help": "most requests under way at once"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "rows from before this time are old",
    },
    "data": {"help": "folder with one NAME.parquet per table"},
    "database": {"help": "catalog database"},
    "endpoint": {"help": "URL of the quote service"},
    "every": {
        "help": "keep running, with this interval between batches, such as '1 minute'"
    },
    "kind": {"choices": sorted(LIVE_TABLES), "help": "which table to keep"},
    "location": {"help": "folder that holds a table's data and versions"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "folder for the result"},
    "per_watchlist": {
        "action": "store_true",
        "help": "give each watchlist its own folder of files",
    },
    "poll_log": {"help": "Parquet folder of recorded calls to the service"},
    "prefix": {"help": "start of the table's name"},
    "preview": {"action": "store_true", "help": "show five rows and write nothing"},
    "processed_zone": {"help": "folder of staged Parquet files"},
    "raw_zone": {"help": "folder of raw JSON files"},
    "recover_times": {
        "action": "store_true",
        "help": "take missing source times from the file names",
    },
    "rejects": {"help": "folder for the rows set aside"},
    "run_id": {"help": "name of this run; repeating a finished one adds nothing"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "rebuild only days with files landed since this time",
    },
    "snapshots": {"help": "folder of daily CSV snapshots"},
    "source": {
        "help": "raw zone, processed zone or poll log to follow, as the kind of table needs"
    },
    "table": {"help": "[schema.]table in a SQL warehouse"},
    "warehouse": {"help": "JDBC URL of a SQL warehouse, or folder of a Parquet one"},
    "watchlists": {"help": "Parquet table of watchlists"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Spark jobs for polled market quotes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"quotemill-{command.__name__}").getOrCreate()
    return command(spark, **options) or 0
