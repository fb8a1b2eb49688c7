"""Command line for the daily jobs, for ``spark-submit`` or ``python -m tierline.cli``.

Examples::

    spark-submit tierline/cli.py --source /data/oltp --warehouse s3://bucket/ltv/warehouse \\
        --serving s3://bucket/ltv/serving refresh --day 2025-10-06
    python -m tierline.cli --source /data/oltp --warehouse /shared/ltv/wh history --first 2025-09-01 --last 2025-10-06

The source is a folder of Parquet tables (``src_users``, ``src_sales``); the
warehouse root holds the month-partitioned tables, registered in the session's
catalog on start; the serving root holds the published snapshots.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierline import session as sessions
from tierline.plans import jobs
from tierline.schemas import HISTORY_SPEC, SALES_SPEC, SERVING, SERVING_DISCOUNTS, USERS_SPEC
from tierline.sources.serving import SnapshotStore
from tierline.sources.source_db import FileSource
from tierline.sources.warehouse import Warehouse

SPECS = {"users": USERS_SPEC, "sales": SALES_SPEC}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tierline", description="Daily LTV jobs on Spark.")
    p.add_argument("--source", required=True, help="folder of the source tables (Parquet)")
    p.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    p.add_argument("--serving", help="root folder of the serving store")
    p.add_argument("--discounts", action="store_true", help="publish each user's discount beside the class")
    p.add_argument("--namespace", default="ods", help="catalog namespace of the warehouse tables")
    p.add_argument("--run-time", help="time stamped on written history rows (default: now, UTC)")
    sub = p.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="replace the closed windows of a day range with the source's rows")
    load.add_argument("--table", choices=sorted(SPECS), required=True)
    load.add_argument("--first", required=True)
    load.add_argument("--last")

    snap = sub.add_parser("snapshot", help="compute one day's LTV and replace that history day")
    snap.add_argument("--day", required=True)
    snap.add_argument("--registered-only", action="store_true")

    hist = sub.add_parser("history", help="compute every day of a range in one job")
    hist.add_argument("--first", required=True)
    hist.add_argument("--last", required=True)

    pub = sub.add_parser("publish", help="publish one history day to the serving store")
    pub.add_argument("--day", required=True)

    for gated in (snap, pub):
        gated.add_argument("--require-loads", action="store_true", help="fail unless the day's users and sales are loaded")

    ref = sub.add_parser("refresh", help="both loads, the snapshot and publication of one day")
    ref.add_argument("--day", required=True)

    catch = sub.add_parser("catch-up", help="refresh every day of a range in order")
    gate = sub.add_parser("gated", help="snapshot and publish the days of a range up to the first not fully loaded")
    for ranged in (catch, gate):
        ranged.add_argument("--first", required=True)
        ranged.add_argument("--last", required=True)

    rep = sub.add_parser("repair", help="reload one day and rebuild the history days after it")
    rep.add_argument("--day", required=True)
    rep.add_argument("--last", required=True)

    comp = sub.add_parser("compact", help="keep only the latest copy of every history row in a day range")
    comp.add_argument("--first", required=True)
    comp.add_argument("--last", required=True)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = sessions.prepare(spark or sessions.builder("tierline").getOrCreate())
    run_time = (
        dt.datetime.fromisoformat(args.run_time)
        if args.run_time
        else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    )
    warehouse = Warehouse(spark, args.warehouse, namespace=args.namespace, staging=f"{args.namespace}_stg")
    for spec in (USERS_SPEC, SALES_SPEC, HISTORY_SPEC):
        warehouse.register(spec)
    source = FileSource(spark, args.source)

    def store() -> SnapshotStore:
        if not args.serving:
            raise SystemExit("--serving is required for this command")
        return SnapshotStore(spark, args.serving, SERVING_DISCOUNTS if args.discounts else SERVING)

    if getattr(args, "require_loads", False):
        jobs.require_loads(source, (warehouse.rows(USERS_SPEC), warehouse.rows(SALES_SPEC)), args.day)
    if args.command == "load":
        last = args.last or args.first
        rows = jobs.source_rows(source, args.table, args.first, last)
        jobs.load_window(warehouse, rows, SPECS[args.table], args.first, last)
    elif args.command == "snapshot":
        jobs.write_snapshot(warehouse, args.day, run_time, registered_only=args.registered_only)
    elif args.command == "history":
        jobs.write_history(warehouse, args.first, args.last, run_time)
    elif args.command == "publish":
        jobs.publish(warehouse.rows_on_days(HISTORY_SPEC, args.day, args.day), args.day, store())
    elif args.command == "refresh":
        jobs.daily_refresh(warehouse, source, store(), args.day, run_time)
    elif args.command == "catch-up":
        jobs.replay(warehouse, source, store(), args.first, args.last, run_time)
    elif args.command == "gated":
        report = jobs.gated_runs(warehouse, source, store(), args.first, args.last, run_time)
        for row in report.orderBy("day").collect():  # a row a day
            print(row["day"], row["status"], f"users={row['users']}", f"total_ltv={row['total_ltv']}")
    elif args.command == "repair":
        jobs.repair_day(warehouse, source, args.day, args.last, run_time)
    elif args.command == "compact":
        jobs.compact_history(warehouse, args.first, args.last)


if __name__ == "__main__":
    main()
