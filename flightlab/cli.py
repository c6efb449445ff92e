"""Run one job from the command line (or with spark-submit) and save or show its result.

    python -m flightlab.cli valid_flights_per_year /data/airline --show
    spark-submit flightlab/cli.py route_traffic /data/airline --output /shared/reports/routes
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from flightlab.plans import cleaning, deliveries, evaluation, forecast, history, models, profiles, project, reports, streams

MODULES = [cleaning, deliveries, evaluation, forecast, history, models, profiles, project, reports, streams]


def jobs() -> dict:
    """Every public job function of (spark, tables_dir, ...) in the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run one flightlab job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding flights.parquet, archives.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flightlab-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
