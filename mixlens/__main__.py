"""Command line: ``python -m mixlens refresh --data DIR --out DIR``.

``refresh`` rebuilds the attribution table, the flat CSV export and the
per-year scorecards from ``DIR/crm_events.parquet`` and
``DIR/opp_info.parquet``.  ``build`` starts from the raw CSV export instead and
takes the outcomes from a Parquet table or a database.  ``run NAME`` runs one
named job and prints its first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mixlens import jobs
from mixlens.plans.refresh import attribution_refresh, build_from_csv
from mixlens.sources import read_crm_events, read_opp_info, read_opp_info_jdbc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mixlens")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild the attribution outputs")
    r.add_argument("--data", required=True, help="folder with crm_events and opp_info Parquet tables")
    r.add_argument("--out", required=True, help="folder that receives the outputs")
    b = sub.add_parser("build", help="build every output from a headed CSV export of the log")
    b.add_argument("--csv", required=True, help="CSV file or folder")
    b.add_argument("--out", required=True, help="folder that receives the outputs")
    source = b.add_mutually_exclusive_group(required=True)
    source.add_argument("--outcomes", help="Parquet table of opportunity outcomes")
    source.add_argument("--jdbc-url", help="database that holds them")
    b.add_argument("--jdbc-table", default="opp_info")
    b.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE", help="connection property, such as driver=...")
    one = sub.add_parser("run", help="run one named job and show its first rows")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("mixlens").getOrCreate()
    if args.command == "refresh":
        attribution_refresh(spark, read_crm_events(spark, args.data), read_opp_info(spark, args.data), args.out).show()
    elif args.command == "build":
        if args.jdbc_url:
            properties = dict(option.split("=", 1) for option in args.jdbc_option)
            outcomes = read_opp_info_jdbc(spark, args.jdbc_url, args.jdbc_table, properties)
        else:
            outcomes = spark.read.parquet(args.outcomes)
        build_from_csv(spark, args.csv, outcomes, args.out).show()
    else:
        getattr(jobs, args.name)(spark, args.data).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
