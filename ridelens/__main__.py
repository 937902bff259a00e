"""Run one job over a data folder and write its result.

    python -m ridelens rating_by_make /data/rides_2023 /out/rating_by_make
    spark-submit --py-files ridelens.zip ridelens/__main__.py driver_scorecard /data/rides_2023 /out/scorecard
    python -m ridelens --list

The result is written as Parquet (or CSV with ``--format csv``) to a folder
that must not exist yet. The session gets ridelens's recommended settings
unless they are already set by the cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridelens import jobs
from ridelens.session import recommended_conf


def job_names() -> list[str]:
    """Public ``(spark, data_dir)`` jobs in ``ridelens.jobs``."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def describe(name: str) -> str:
    """First docstring line of a job, or of the analysis function of the same name."""
    import importlib

    doc = getattr(jobs, name).__doc__
    if not doc:
        for module in ("exploration", "profiles", "quality", "reviews", "sketches", "modeling", "activity", "factors"):
            fn = getattr(importlib.import_module(f"ridelens.plans.{module}"), name, None)
            if fn is not None and fn.__doc__:
                doc = fn.__doc__
                break
    return (doc or "").strip().splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        names = job_names()
        width = max(len(n) for n in names)
        print("\n".join(f"{n.ljust(width)}  {describe(n)}" for n in names))
        return 0
    if args.job not in job_names() or not args.data_dir or not args.out_dir:
        parser.error("give a job from --list, a data folder and an output folder")
    builder = SparkSession.builder.appName(f"ridelens-{args.job}")
    spark = builder.getOrCreate()
    for key, value in recommended_conf().items():
        if not key.startswith("spark.ui") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
