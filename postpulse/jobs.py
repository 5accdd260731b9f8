"""Job registry and command-line runner.

``python -m postpulse.jobs NAME ROOT [--show N] [--out PATH]`` runs one job over
the tables in ROOT and prints rows or writes them as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import catalog, dashboard, feed_counts, graphs, ingest, models, streams, topics, trends


def is_job(member: object) -> bool:
    """A job is a function that needs nothing but (spark, root) and returns a DataFrame."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    first, rest = list(signature.parameters)[:2], list(signature.parameters.values())[2:]
    return (first == ["spark", "root"] and signature.return_annotation == "DataFrame"
            and all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in rest))


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job for module in (catalog, dashboard, feed_counts, graphs, ingest, models, streams, topics, trends)
    for name, job in inspect.getmembers(module, is_job) if job.__module__ == module.__name__}


def main(argv: list[str] | None = None) -> None:
    from postpulse.session import build_session

    parser = argparse.ArgumentParser(description="Run one postpulse job over a folder of tables.")
    parser.add_argument("name", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.name](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
