"""Command-line entry point for the jobs, for use with ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files ovenbird.zip ovenbird/__main__.py sensor-etl-daily \\
        --raw /lake/raw_readings \\
        --warehouse /lake/sensor_readings --staged /lake/staged \\
        --quarantine /lake/quarantine --ds 2026-04-09
    python -m ovenbird credit-refresh --customers /lake/customers --seed 42
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from ovenbird.schemas import RAW_READINGS
from ovenbird.session import build_session


def _loaded_at(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ovenbird", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    daily = sub.add_parser("sensor-etl-daily", help="stage and load one run date")
    backfill = sub.add_parser("sensor-etl-backfill", help="stage and load every run date")
    for p in (daily, backfill):
        p.add_argument("--raw", required=True, help="raw readings (Parquet)")
        p.add_argument("--warehouse", required=True)
        p.add_argument("--staged", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--loaded-at", help="load time, ISO 8601 (default: now, UTC)")
    daily.add_argument("--ds", required=True, help="run date, yyyy-MM-dd")

    land = sub.add_parser("sensor-extract-land", help="land raw readings as JSON per run date")
    land.add_argument("--raw", required=True)
    land.add_argument("--landing", required=True)

    load = sub.add_parser("sensor-load-staged", help="load staged CSV files into the warehouse")
    load.add_argument("--staged", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--quarantine", required=True)
    load.add_argument("--loaded-at")

    refresh = sub.add_parser("credit-refresh", help="score pending customers and write back")
    refresh.add_argument("--customers", required=True)
    refresh.add_argument("--seed", type=int, default=42)
    refresh.add_argument("--quarantine")

    replies = sub.add_parser("credit-apply-replies", help="apply the latest valid scorer replies")
    replies.add_argument("--customers", required=True)
    replies.add_argument("--replies", required=True, help="scorer replies (Parquet)")
    replies.add_argument("--quarantine")

    insert = sub.add_parser("credit-insert", help="insert request batches in batch order")
    insert.add_argument("--customers", required=True)
    insert.add_argument("--requests", required=True, help="scoring requests (Parquet)")
    insert.add_argument("--seed", type=int, default=42)
    insert.add_argument("--loaded-at")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ovenbird {args.job}")

    from ovenbird.operators.staged import read_staged_text
    from ovenbird.plans import credit_jobs, sensor_jobs

    if args.job in ("sensor-etl-daily", "sensor-etl-backfill", "sensor-extract-land"):
        raw = spark.read.schema(RAW_READINGS).parquet(args.raw)
    if args.job == "sensor-etl-daily":
        sensor_jobs.run_sensor_etl_daily(spark, raw, args.warehouse, args.staged, args.quarantine,
                                         args.ds, _loaded_at(args.loaded_at))
    elif args.job == "sensor-etl-backfill":
        sensor_jobs.run_sensor_etl_backfill(spark, raw, args.warehouse, args.staged,
                                            args.quarantine, _loaded_at(args.loaded_at))
    elif args.job == "sensor-extract-land":
        sensor_jobs.write_landed(raw, args.landing)
    elif args.job == "sensor-load-staged":
        sensor_jobs.load_staged_lines(spark, read_staged_text(spark, args.staged), args.warehouse,
                                      args.quarantine, _loaded_at(args.loaded_at))
    elif args.job == "credit-refresh":
        credit_jobs.refresh_scores(spark, args.customers, seed=args.seed,
                                   quarantine=args.quarantine)
    elif args.job == "credit-apply-replies":
        credit_jobs.apply_replies(spark, args.customers, spark.read.parquet(args.replies),
                                  quarantine=args.quarantine)
    elif args.job == "credit-insert":
        credit_jobs.insert_batches(spark, args.customers, spark.read.parquet(args.requests),
                                   seed=args.seed, loaded_at=_loaded_at(args.loaded_at))


if __name__ == "__main__":
    main()
