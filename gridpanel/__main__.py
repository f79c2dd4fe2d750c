"""Run a job or query by name: ``python -m gridpanel <plan> --data <folder of input tables>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from gridpanel.errors import JobError
from gridpanel.plans import catalog
from gridpanel.session import build_session
from gridpanel.settings import Settings

# Plan parameters exposed as command-line options.
OPTIONS = {
    "folder": "where the job keeps its landing area, tables and exports",
    "destination": "the folder or bucket to publish to",
    "prefix": "the path inside the destination",
    "run_id": "the id of the run to start or resume",
    "revised_run_id": "the id of the run that includes the revisions",
    "settings": "a JSON file with source groups and dates that replace the defaults",
}

type Plans = Mapping[str, Callable[..., DataFrame]]


class _ErrorCounter(logging.Handler):
    """Logging handler that counts errors, which jobs log to signal that they aborted."""

    errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += record.levelno >= logging.ERROR


def main(argv: Sequence[str] | None = None, plans: Plans | None = None) -> int:
    """Run one plan and show or write its result. Return exit code 1 if it reported a failure."""
    args = _build_parser(plans or catalog()).parse_args(argv)
    raw_options = {name: getattr(args, name, None) for name in OPTIONS}
    options = {name: value for name, value in raw_options.items() if value is not None}
    if "settings" in options:
        options["settings"] = Settings.from_json(
            json.loads(Path(options["settings"]).read_bytes())
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("gridpanel")
    error_counter = _ErrorCounter()
    log.addHandler(error_counter)
    try:
        result = args.plan(build_session(args.master), args.data, **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    finally:
        log.removeHandler(error_counter)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return int(error_counter.errors > 0)


def _build_parser(plans: Plans) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridpanel", description="Run a job or query by name."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option in filter(inspect.signature(plan).parameters.__contains__, OPTIONS):
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=OPTIONS[option]
            )
    return parser


if __name__ == "__main__":
    sys.exit(main())
