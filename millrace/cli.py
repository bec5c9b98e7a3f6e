"""Command-line interface: ``python -m millrace JOB_TYPE TABLE_NAME --warehouse PATH [options]``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from millrace.jobs.dispatch import JOBS, find_job, run_job
from millrace.jobs.options import InvalidJobError, JobOptions
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.jobs.retention import RETENTION_DAYS
from millrace.session import build_session
from millrace.sources.topic import DEFAULT_TOPIC

_SHOWN_ROWS = 1_000


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 for a refused load and 2 for invalid arguments."""
    parser = _build_parser()
    args = vars(parser.parse_args(arguments))
    job_key = args.pop("job_type"), args.pop("table_name")
    configure_job_logging()
    try:
        find_job(*job_key)
        outcome = run_job(build_session(), *job_key, JobOptions(**args))
    except InvalidJobError as error:
        parser.error(str(error))
    _print_outcome(outcome)
    outcomes = outcome.values() if isinstance(outcome, dict) else [outcome]
    return int(
        any(
            isinstance(o, LoadOutcome) and o.status is LoadStatus.REFUSED
            for o in outcomes
        )
    )


def configure_job_logging() -> None:
    """Enable INFO logging so that record counts and skipped or refused loads are shown."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)


def _print_outcome(outcome: object) -> None:
    if isinstance(outcome, DataFrame):
        outcome.show(_SHOWN_ROWS, truncate=80)
    elif isinstance(outcome, dict):
        print(*(f"{name} {result}" for name, result in outcome.items()), sep="\n")
    elif isinstance(outcome, list):
        print(*outcome, sep="\n")
    elif outcome is not None:
        print(outcome)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {' '.join(key):<27}{job.purpose}" for key, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="millrace",
        description=f"Run a warehouse job.\n\njobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job_type")
    add("table_name")
    add("--warehouse", help="root folder of the stored tables; only previews need none")
    add(
        "--input", help="folder that holds the user, countries and events input folders"
    )
    add("--archive", help="folder that loaded files are moved to; without it they stay")
    add("--refused", help="folder that the files of a refused drop are moved to")
    add(
        "--output",
        help="new folder for an export; new folder or topic for republished events",
    )
    add(
        "--monitor",
        help="second output of the event stream, which then also keeps a ledger",
    )
    add(
        "--writers",
        type=int,
        help="most files that a batch of events adds to each date",
    )
    add(
        "--added-fields",
        nargs="+",
        default=(),
        help="further text fields to store with events",
    )
    add(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        help="days of raw events to keep",
    )
    add("--purge-country", help="country code whose stored users are deleted")
    add(
        "--require-key",
        action="store_true",
        help="reject user records without a user id",
    )
    add(
        "--day",
        type=date.fromisoformat,
        help="the report date or run date, as YYYY-MM-DD",
    )
    add(
        "--run-no",
        type=int,
        default=1,
        help="number stamped on the report rows written",
    )
    add(
        "--kafka-servers",
        help="read events from these brokers instead of the input folder",
    )
    add("--topic", default=DEFAULT_TOPIC, help="Kafka topic (default: %(default)s)")
    add(
        "--every-seconds",
        type=float,
        help="keep a stream running, one batch per interval",
    )
    add(
        "--state-partitions",
        type=int,
        help="parts that a new stream's state is split into",
    )
    add(
        "--partitions",
        type=int,
        nargs="+",
        default=(),
        help="topic partitions to wait for",
    )
    return parser
