"""CLI for running any predefined query: `python -m dialtally.run_query QUERY TABLES OUTPUT`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from dialtally.session import build_session, log_to_console
from dialtally.sources.csv_sink import SingleFileSink
from dialtally.sources.tables import write_table
from dialtally.workspace import scratch_scope

PACKAGES = (
    "plans",
    "quality",
    "deliveries",
    "layers",
    "streaming",
    "analytics",
    "matching",
    "models",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, sf_dir)` functions in each package's `queries` module, keyed by name."""
    return {
        name: member
        for package in PACKAGES
        for name, member in vars(import_module(f"dialtally.{package}.queries")).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if list(inspect.signature(member).parameters) == ["spark", "sf_dir"]
    }


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query, and store its result under `<output>/<query>`."""
    queries = available_queries()
    parser = argparse.ArgumentParser(
        "dialtally-query",
        description=main.__doc__,
        epilog="queries:"
        + "".join(
            f"\n  {name}\n      {query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    parser.add_argument(
        "tables", help="folder with the input tables as <table>.parquet"
    )
    parser.add_argument("output", help="folder for the result")
    parser.add_argument(
        "--csv",
        action="store_true",
        help="write one CSV file instead of a Parquet table",
    )
    args = parser.parse_args(arguments)

    log_to_console()
    result = queries[args.query](build_session(), args.tables)
    if args.csv:
        SingleFileSink().write(result, f"{args.output}/{args.query}")
    else:
        write_table(result, args.output, args.query)


if __name__ == "__main__":
    main()
