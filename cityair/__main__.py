"""Command line: run one job over a folder of landed tables.

    python -m cityair JOB DATA_DIR [NAME=VALUE ...] [--output PATH] [--show N]

Without --output the first rows are shown; with it the result is written as Parquet.
`python -m cityair --list` names the jobs and their parameters.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cityair.plans import jobs
from cityair.streaming import jobs as stream_jobs


def _jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and list(
                    inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="cityair", description="Run a cityair job over landed tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("parameters", nargs="*", metavar="NAME=VALUE", help="for example city=Delhi")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = _jobs()
    if args.list or not args.job:
        for name, job in sorted(available.items()):
            print(name, *list(inspect.signature(job).parameters)[2:])
        return
    spark = SparkSession.builder.appName(f"cityair-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **dict(p.split("=", 1) for p in args.parameters))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
