"""Run one analysis over a folder of Parquet tables.

    python -m tessera fire_calls.fire_by_month /data/tables
    python -m tessera flights.flights_worst_routes /data/tables --out /data/reports/worst_routes

``module.function`` names a function of ``tessera.plans`` that takes
``(spark, folder)``. Without ``--out`` the first rows are shown; with it the
whole result is written there as Parquet. The Spark session comes from the
environment (``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.sources.writers import write_parquet

MODULES = ("fire_calls", "flights", "candy", "temperatures")


def _analysis(name: str):
    module_name, _, function_name = name.partition(".")
    if module_name not in MODULES or not function_name or function_name.startswith("_"):
        raise SystemExit(f"name an analysis as <module>.<function>, with module one of {', '.join(MODULES)}")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    function = getattr(module, function_name, None)
    if not callable(function):
        raise SystemExit(f"tessera.plans.{module_name} has no analysis {function_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis", help="module.function, such as fire_calls.fire_by_month")
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of showing rows")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    function = _analysis(args.analysis)
    spark = SparkSession.builder.appName(f"tessera {args.analysis}").getOrCreate()
    result = function(spark, args.folder)
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
