"""CLI for running plans: ``python -m millrace.plans PLAN EXPORT_DIR [--output PATH]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.cli import configure_job_logging
from millrace.plans import audits, insights, loads, reports, streams, upkeep
from millrace.session import build_session

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (loads, reports, upkeep, audits, streams, insights)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a plan and either show its first rows or write the full result as Parquet."""
    plans = discover_plans()
    plan_help = "\n".join(
        f"  {name}\n      {p.__doc__.splitlines()[0]}" for name, p in plans.items()
    )
    parser = argparse.ArgumentParser(
        prog="millrace.plans",
        description=f"Run a plan on an export.\n\nplans:\n{plan_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=plans, metavar="plan")
    parser.add_argument(
        "export_dir", help="folder that holds the export's Parquet tables"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(arguments)

    configure_job_logging()
    result = plans[args.plan](build_session(), args.export_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
