"""Run one job from the command line.

    python -m contrail JOB ROOT [--out PATH] [--show N]

JOB is the name of a job in ``contrail.plans.build``, ``contrail.plans.checks``,
``contrail.plans.reports`` or ``contrail.streaming.orders``; ROOT is the
folder of landed feeds.  With ``--out`` the result is written there as
Parquet (the folder must not exist yet); otherwise its first rows are shown.
The Spark session comes from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys


def find_job(name: str):
    from contrail.plans import build, checks, reports
    from contrail.streaming import orders

    for module in (build, checks, reports, orders):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description="Run one contrail job.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the landed feeds")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
