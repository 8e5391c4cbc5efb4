"""The command line: list the ready-made plans, or run one on a folder of tables."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadbay.plans.catalog import all_plans
from loadbay.session import local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    plans, parser = all_plans(), _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(plans[name]).splitlines()[0] for name in sorted(plans)
        }
        sys.stdout.write(
            "".join(f"{name:27} {summary}\n" for name, summary in summaries.items())
        )
        return
    if args.plan not in plans:
        parser.error(f"there is no plan {args.plan!r}; see 'loadbay list'")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    result_df = plans[args.plan](_get_spark_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadbay", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every plan and say what it does")
    run = subparsers.add_parser("run", help="run a plan")
    run.add_argument("plan")
    run.add_argument(
        "data_dir", help="the folder with a <table>.parquet for each table"
    )
    run.add_argument(
        "--output", help="a new folder that gets the whole result as Parquet"
    )
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Return the session configured by spark-submit, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return local_session()
