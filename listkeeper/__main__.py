"""Command line: ``python -m listkeeper daily --tables DIR --store DIR [--run-ts ISO] [--test]``.

``bootstrap`` imports an extract's ledgers, segment table and registry into a
new store; ``daily`` runs the whole daily job against a store and prints its
summary; ``compact`` merges each ledger's many small batches into one. Submit it with ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, RunContext, only_newsletters, with_file
from listkeeper.operators.ledgers import LEDGERS, compact_ledger
from listkeeper.plans.daily import run_daily, run_summary
from listkeeper.plans.state import bootstrap
from listkeeper.session import build_session, use_utc
from listkeeper.sinks.store import TableStore
from listkeeper.sources.sheets import scan_sheets
from listkeeper.sources.tables import SourceTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listkeeper")
    parser.add_argument("command", choices=["bootstrap", "daily", "compact"])
    parser.add_argument("--tables", required=True, help="folder with one <table>.parquet per entity")
    parser.add_argument("--store", required=True, help="folder holding the job's state")
    parser.add_argument("--run-ts", default=None, help="the run's instant, ISO 8601 (default: now)")
    parser.add_argument("--tz", default="America/Santiago")
    parser.add_argument("--test", action="store_true", help="write only to _test twins, copied from the live tables first")
    parser.add_argument("--sheets", default=None,
                        help="folder of .xlsx workbooks holding the do-not-contact sheet")
    parser.add_argument("--sheet-name", default="Correos")
    parser.add_argument("--sheet-column", default="Correo")
    parser.add_argument("--settings", default=None, help="JSON file with the job's own settings, see the README")
    parser.add_argument("--newsletters", default=None, help="comma-separated names: send only these")
    parser.add_argument("--unsubscribes-suppress", action="store_true",
                        help="leave out everyone on the unsubscribe ledger")
    args = parser.parse_args(argv)

    spark = build_session("listkeeper")
    use_utc(spark)
    src = SourceTables(spark, args.tables)
    store = TableStore(spark, args.store)
    if args.command == "bootstrap":
        bootstrap(store, src)
        return 0
    if args.command == "compact":
        for ledger in LEDGERS:
            compact_ledger(store, ledger)
        return 0
    if args.run_ts:
        run = RunContext.at(args.run_ts, args.tz)
    else:
        run = RunContext(datetime.now(timezone.utc), args.tz)
    settings = replace(EXTRACT_SETTINGS, run=run, test=args.test)
    if args.settings:
        settings = with_file(spark, settings, args.settings)
    if args.unsubscribes_suppress:
        settings = replace(settings, unsubscribes_suppress=True)
    if args.newsletters:
        settings = only_newsletters(settings, args.newsletters.split(","))
    sheet = None
    if args.sheets:
        sheet = scan_sheets(spark, args.sheets, args.sheet_name, [args.sheet_column]).select(
            F.col(f"`{args.sheet_column}`").alias("correo"))
    result = run_daily(store, src, settings, sheet)
    run_summary(store, result, settings).show(truncate=False)
    return 0 if result.proceed else 1


if __name__ == "__main__":
    raise SystemExit(main())
