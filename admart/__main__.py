"""Run one job from the command line.

    spark-submit --py-files admart.zip admart/__main__.py refresh_reports s3a://bucket/landing/ads
    python -m admart kpi_cards /data/landing/ads --show 20

The job's result is printed (``--show`` rows) or written as Parquet to
``--output``.  Writers accept ``--warehouse`` to choose the tables' root.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from admart.plans import checks, components, dashboard, maintenance, marts, planning, publish
from admart.streaming import jobs as streaming

MODULES = (marts, checks, components, dashboard, maintenance, planning, publish, streaming)


def available_jobs() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, raw_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "raw_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="admart", description="Run one admart job over a folder of raw exports.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("raw_dir", help="folder holding facebook_ads, google_ads and tiktok_ads (Parquet)")
    parser.add_argument("--warehouse", help="root folder of published tables (default: spark.sql.warehouse.dir)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"admart-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {"warehouse": args.warehouse} if "warehouse" in inspect.signature(job).parameters else {}
    result = job(spark, args.raw_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
