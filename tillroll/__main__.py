"""Command line: run one report, the whole suite, or a data job.

    python -m tillroll list
    python -m tillroll report brand_sales_by_year /data/retail [--out /data/out/brand_sales]
    python -m tillroll suite /data/retail [--target files|loaded]
    python -m tillroll load /data/retail
    python -m tillroll views /data/retail

Reports print their rows, or write Parquet to a new folder given with ``--out``.
Spark settings come from ``spark-submit`` or the environment; without a master
the session runs locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tillroll.plans.suite import REPORTS, run_report_suite
from tillroll.session import configure
from tillroll.sources.layout import load_serving_warehouse
from tillroll.sources.views import register_table_views


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("tillroll")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    return configure(builder.getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("root")
    rep.add_argument("--out")
    suite = sub.add_parser("suite", help="run every report and log each run")
    suite.add_argument("root")
    suite.add_argument("--target", choices=["files", "loaded"], default="files")
    for job in ("load", "views"):
        sub.add_parser(job).add_argument("root")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = _session()
    if args.command == "report":
        df = REPORTS[args.name](spark, args.root)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(100, truncate=False)
    elif args.command == "suite":
        run_report_suite(spark, args.root, args.target).show(200, truncate=False)
    elif args.command == "load":
        load_serving_warehouse(spark, args.root).show(truncate=False)
    elif args.command == "views":
        register_table_views(spark, args.root).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
