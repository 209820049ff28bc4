"""Run one job from the command line.

    spark-submit --py-files trafficlens.zip -m trafficlens <job> <base_dir> [--show N] [--output-root DIR]
    python -m trafficlens bounce_rate_by_landing_page /data/shop --show 20

Prints the job's result (up to ``--show`` rows).  With ``--list`` prints the
job names.  Jobs that write tables put them under ``--output-root`` or,
by default, under ``<spark.checkpoint.dir>/trafficlens``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trafficlens import jobs


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trafficlens", description="Run a traffic analysis job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder with web_sessions, web_pageviews, web_orders")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--output-root", default=None, help="folder for written tables and stream state")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base_dir:
        parser.error("give a job name (see --list) and a base_dir")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"trafficlens-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    if "output_root" in inspect.signature(job).parameters:
        result = job(spark, args.base_dir, output_root=args.output_root)
    else:
        result = job(spark, args.base_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
