"""Run a report or pipeline from the command line.

    python -m mercata list
    python -m mercata run top_categories_by_revenue /data/marketplace [--show 20]
    python -m mercata run monthly_sales /data/marketplace --out /data/reports/monthly_sales
    python -m mercata run kpi_trend /data/marketplace --grain quarter --state SP --state RJ
    python -m mercata run raw_ingest /data/exports --format csv

``run`` prints the first rows, or with ``--out`` writes the whole result as
Parquet, replacing that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from mercata.operators.measures import Slicers
from mercata.plans import jobs, pipelines
from mercata.session import RECOMMENDED_CONF
from mercata.streaming import monthly_orders, review_dedup


def registry() -> dict:
    """Every job of the library by name."""
    out = {n: v for n, v in vars(jobs).items()
           if callable(v) and getattr(v, "__module__", "") == jobs.__name__ and not n.startswith("_")}
    for f in (pipelines.raw_ingest, pipelines.staging_load, pipelines.analytics_model_build,
              pipelines.quality_report, pipelines.dashboard_refresh,
              monthly_orders.streaming_monthly_orders, review_dedup.streaming_review_dedup):
        out[f.__name__] = f
    return out


def job_options(args: argparse.Namespace) -> dict:
    """The keyword options that the command line sets for a job."""
    selection = Slicers(tuple(args.month), tuple(args.state), tuple(args.category))
    options = {"s": selection if selection != Slicers() else None, "grain": args.grain, "fmt": args.format}
    return {name: value for name, value in options.items() if value is not None}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--month", action="append", default=[], help="select a purchase month such as 2018-05; may repeat")
    run.add_argument("--state", action="append", default=[], help="select a customer state; may repeat")
    run.add_argument("--category", action="append", default=[], help="select an English category; may repeat")
    run.add_argument("--grain", choices=("day", "month", "quarter", "year"), help="length of a trend's periods")
    run.add_argument("--format", choices=("parquet", "csv"), help="format of the raw exports to ingest")
    args = parser.parse_args(argv)
    names = registry()
    if args.command == "list":
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in names:
        print(f"unknown job {args.job!r}; see 'python -m mercata list'", file=sys.stderr)
        return 2
    options = job_options(args)
    if not options.keys() <= inspect.signature(names[args.job]).parameters.keys():
        print(f"{args.job} does not take all of these options", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"mercata-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = names[args.job](spark, args.data_dir, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
