"""Run one job from the command line.

    python -m tallyframe <job> <table_folder> [--out PATH [--overwrite]] [--format parquet|csv] [--master URL]

Without ``--out`` the result is printed (up to 50 rows); with it, the result is written to a
new folder, or replaces an existing one only when ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyframe.plans import capital, consolidation, growth, hub, reviews, scorecard
from tallyframe.session import build_session

MODULES = (hub, scorecard, growth, consolidation, capital, reviews)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tallyframe", description="Run a planning and analysis job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing result at --out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
