"""Command line for the scheduled jobs, for ``spark-submit ovenline/cli.py ...``.

    refresh  --raw FOLDER --warehouse ROOT [--run-id ID] [--csv]
    batch    --raw FOLDER --warehouse ROOT --batch-id ID [--csv]
    upsert   --corrections FOLDER --warehouse ROOT

``--raw`` holds the six raw tables as ``<name>.parquet`` (or ``<name>.csv``
exports with ``--csv``).  The session comes from ``spark-submit``; nothing here
sets a master or cluster sizes.  The sixteen tables' row counts are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ovenline.plans.incremental import apply_batch
from ovenline.plans.refresh import Warehouse, full_refresh
from ovenline.plans.upsert import upsert_deliveries
from ovenline.sources.tables import read_all_raw
from ovenline.sources.text import read_exports


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ovenline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "batch"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--raw", required=True)
        cmd.add_argument("--csv", action="store_true", help="read <name>.csv exports instead of Parquet")
        cmd.add_argument("--warehouse", required=True)
    sub.choices["refresh"].add_argument("--run-id")
    sub.choices["batch"].add_argument("--batch-id", required=True)
    upsert = sub.add_parser("upsert")
    upsert.add_argument("--corrections", required=True)
    upsert.add_argument("--warehouse", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"ovenline-{args.command}").getOrCreate()
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "upsert":
        upsert_deliveries(warehouse, args.corrections).groupBy().count().show()
        return
    raw = read_exports(spark, args.raw) if args.csv else read_all_raw(spark, args.raw)
    if args.command == "refresh":
        counts = full_refresh(raw, warehouse, run_id=args.run_id)
    else:
        counts = apply_batch(raw, warehouse, args.batch_id)
    counts.orderBy("table_name").show(truncate=False)


if __name__ == "__main__":
    main()
