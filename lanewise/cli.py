"""CLI entry point. Each function in `commands` is a subcommand, and its parameters are options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lanewise import commands
from lanewise.jobs.validation import FatalInputError
from lanewise.plans import catalogue
from lanewise.session import build_session
from lanewise.sinks.table import OutputFolderError

# argparse settings for each command parameter. Parameters without a default are required options.
OPTIONS = {
    "readings": {"help": "folder of reading files, or a .parquet table of their lines"},
    "metadata": {"help": "the metadata file, or a .parquet table of its lines"},
    "archive": {"help": "Parquet table of earlier readings"},
    "register": {"help": "Parquet table of segments"},
    "edits": {"help": "Parquet table of segment edits"},
    "model": {"help": "output folder of an earlier `train`"},
    "topic": {"help": "folder of messages, or kafka://host:port/name"},
    "data": {"help": "folder that holds the tables as <name>.parquet"},
    "output": {"help": "folder under which the job keeps its tables"},
    "name": {
        "help": "which query to run",
        "choices": list(catalogue()),
        "metavar": "NAME",
    },
    "save": {"help": "new folder to write the result to, as Parquet"},
    "box": {
        "help": "bounds of the rectangle, in degrees",
        "type": float,
        "nargs": 4,
        "metavar": ("LAT_MIN", "LAT_MAX", "LNG_MIN", "LNG_MAX"),
    },
    "true_extremes": {
        "help": "neither cap minima nor floor maxima",
        "action": "store_true",
    },
    "strict": {"help": "fail if any line is fatal", "action": "store_true"},
    "days": {
        "help": "days to summarise, else all",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "partitions": {"help": "number of partitions that the topic has", "type": int},
    "rate": {"help": "messages per second", "type": int},
    "pause": {"help": "seconds to wait after each file", "type": int},
    "batch_seconds": {"help": "length of a batch, by time of arrival", "type": int},
    "keyspace": {"help": "also write to this catalog.keyspace of a Cassandra catalog"},
    "every": {
        "help": "keep running, with this many seconds between micro-batches",
        "type": int,
    },
    "limit": {"help": "most files, or Kafka messages, in a micro-batch", "type": int},
    "period_minutes": {
        "help": "time span of a table partition; fixed per output",
        "type": int,
    },
    "watch": {"help": "rows to print after each micro-batch", "type": int},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        result = spark or build_session()
        for step in args["steps"]:
            result = step(
                result,
                **{
                    option.name: args[option.name] for option in _get_step_options(step)
                },
            )
    except (
        AnalysisException,
        FatalInputError,
        FileNotFoundError,
        OutputFolderError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print("stopped; the same command resumes the job", file=sys.stderr)
        return 130
    if result is not None and args["show"]:
        result.show(args["show"], truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lanewise", description="Road-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.BATCH_COMMANDS:
        _add_command(subparsers, command)
    for command in commands.STREAMING_COMMANDS:
        _add_command(subparsers, command, commands.run_stream)
    return parser


def _add_command(subparsers, *steps: Callable) -> None:
    """Add a subcommand that passes the session to its first step and each result to the next."""
    name = steps[0].__name__.replace("_", "-")
    summary = inspect.getdoc(steps[0])
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(steps=steps)
    for option in (option for step in steps for option in _get_step_options(step)):
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=required,
            default=None if required else option.default,
            **OPTIONS[option.name],
        )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )


def _get_step_options(step: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(step).parameters.values())[1:]
