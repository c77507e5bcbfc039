"""Run one job from the command line.

    python -m martkit JOB DATA_DIR [--show N] [--master local[8]]

The job's result is counted (and its first rows shown with ``--show``); refresh jobs
also write their tables below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import crawl_resume, delivery, incidents, models, service, sheets, testing
from martkit.session import RECOMMENDED_CONF
from martkit.streaming import jobs as streaming_jobs

MODULES = [delivery, incidents, service, sheets, testing, crawl_resume, models, streaming_jobs]


def available_jobs() -> dict:
    """Every public function of ``(spark, data_dir)`` defined in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            if signature.return_annotation not in ("DataFrame", DataFrame):
                continue
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m martkit", description="Run one martkit job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"martkit-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
