"""Command-line interface for the predefined queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dwellrank import queries
from dwellrank.errors import DwellrankError
from dwellrank.session import build_session


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    queries_by_name = find_queries()
    parser = argparse.ArgumentParser(
        "dwellrank.queries", description="Run a ready-made query, or list them all."
    )
    parser.add_argument("query", nargs="?", choices=queries_by_name, metavar="QUERY")
    parser.add_argument(
        "--data-dir", help="a folder with a <table>.parquet for each source table"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    args = parser.parse_args(argv)
    if args.query is None:
        for name, query in queries_by_name.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.data_dir is None:
        parser.error("a query needs --data-dir")

    try:
        result = queries_by_name[args.query](build_session(), args.data_dir)
    except DwellrankError as exc:
        print(f"{args.query} stopped: {exc}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)
    return 0
