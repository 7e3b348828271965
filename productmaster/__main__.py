"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m productmaster``.

    python -m productmaster publish --input <folder> --output <folder> [--run-date 2026-04-02] [--bronze <table>]
    python -m productmaster ingest  --input <folder> --output <folder>
    python -m productmaster audit   --input <folder> --output <folder of publish> [--one-in 1000 --seed 0]
    python -m productmaster upsert  --input <folder> --output <folder>
    python -m productmaster master  --input <folder> --output <folder> [--as-written]
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from productmaster.plans.audit import published_prices, run_price_audit
from productmaster.plans.master import master_from_tables, master_rows, select_master
from productmaster.plans.publish import PublishRun, ingest_catalog, ingest_trade
from productmaster.plans.trade_history import trade_delivery_history
from productmaster.plans.upserts import current_master_upsert, trade_codes_upsert
from productmaster.profiles import AS_WRITTEN, CORRECTED
from productmaster.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="productmaster")
    parser.add_argument("job", choices=["publish", "ingest", "audit", "upsert", "master"])
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder the job writes below")
    parser.add_argument("--format", default="parquet", help="input file format")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--one-in", type=int, default=1000)
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument("--as-written", action="store_true", help="reproduce the original workflow's values")
    parser.add_argument("--bronze", default=None, help="read the catalog from this ingested bronze table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"productmaster-{args.job}").getOrCreate()
    tables = Tables(spark, args.input, args.format, bronze_catalog=args.bronze)
    out = args.output.rstrip("/")
    if args.job == "publish":
        PublishRun(tables, out, args.run_date, AS_WRITTEN if args.as_written else CORRECTED).run().show(truncate=False)
    elif args.job == "ingest":
        ingest_catalog(tables.raw_catalog(), f"{out}/bronze_catalog")
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        ingest_trade(tables.raw_trade(), f"{out}/trade_master/run={run}/clean", f"{out}/trade_master/run={run}/quarantine")
    elif args.job == "audit":
        # Fails with a plain message where nothing has been published yet.
        published = published_prices(PublishRun(tables, out).published(), master_rows(spark, args.input))
        run_price_audit(published, tables.shop_prices(), out, args.one_in, args.seed).show(truncate=False)
    elif args.job == "upsert":
        current_master_upsert(spark, args.input, f"{out}/current_master")
        trade_codes_upsert(spark, args.input, f"{out}/trade_codes")
        trade_delivery_history(spark, args.input, f"{out}/trade_history")
    else:
        profile = AS_WRITTEN if args.as_written else CORRECTED
        select_master(master_from_tables(tables, profile)).write.partitionBy("market", "feed_month").parquet(out)


if __name__ == "__main__":
    main()
