"""Run the warehouse jobs from the command line.

Under spark-submit, pass this file and the package: ``--py-files tripmart.zip tripmart/__main__.py bronze ...``.

    python -m tripmart bronze --raw /landing/yellow_2024_01.parquet /landing/yellow_2024_02.parquet --root /warehouse/taxi
    python -m tripmart silver --root /warehouse/taxi
    python -m tripmart gold --root /warehouse/taxi
    python -m tripmart replace-delivery --root /warehouse/taxi --superseded yellow_2024_02 --revised /landing/yellow_2024_02_rev.parquet
    python -m tripmart reprocess --root /warehouse/taxi --months 2024-02
    python -m tripmart refresh-gold --root /warehouse/taxi --months 2024-02
    python -m tripmart rebuild-ledger --root /warehouse/taxi

Each command prints the counts its job observed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import SparkSession

from tripmart.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bronze", "silver", "gold", "replace-delivery", "reprocess", "refresh-gold", "rebuild-ledger"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--root", required=True, help="warehouse folder shared by all executors")
        if name == "bronze":
            cmd.add_argument("--raw", nargs="+", required=True, help="raw delivery files or folders")
        if name in ("bronze", "silver"):
            cmd.add_argument("--balance-files", action="store_true", help="rebalance rows by month before writing")
        if name == "replace-delivery":
            cmd.add_argument("--superseded", required=True, help="name of the delivery being replaced")
            cmd.add_argument("--revised", required=True, help="path of the revised delivery")
        if name in ("reprocess", "refresh-gold"):
            cmd.add_argument("--months", nargs="+", required=True, help="months as yyyy-MM")
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"tripmart-{args.command}")
        # A batch job needs no web page; progress is reported through the printed counts.
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    layout = jobs.Layout(args.root.rstrip("/"))
    run = uuid.uuid4().hex[:12]
    if args.command == "bronze":
        result = jobs.run_bronze(spark, args.raw, layout.bronze, balance_files=args.balance_files).metrics
    elif args.command == "silver":
        result = jobs.run_silver(spark, layout.bronze, layout.silver, balance_files=args.balance_files).metrics
    elif args.command == "gold":
        result = {r["table_name"]: r.asDict() for r in jobs.run_gold(spark, layout.silver, layout.gold).collect()}
    elif args.command == "replace-delivery":
        result = jobs.replace_delivery(
            spark, layout.bronze, args.superseded, args.revised, f"{layout.staging}/bronze-{run}"
        ).metrics
    elif args.command == "reprocess":
        result = jobs.reprocess_months(spark, layout.bronze, layout.silver, args.months).metrics
    elif args.command == "rebuild-ledger":
        result = {"entries": jobs.rebuild_ledger(spark, layout.bronze).count()}
    else:
        jobs.refresh_gold_months(spark, layout.silver, layout.gold, args.months)
        result = {"months": args.months}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
