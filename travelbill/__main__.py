"""Command line: run one billing job over a data folder.

    python -m travelbill list
    python -m travelbill pending_invoice_totals /data/billing --show 20
    python -m travelbill bill_batch /data/billing --out /data/out/bill --as-of 2026-07-02

A job's result is shown, or written as Parquet to ``--out``, a path that must
not exist yet (nothing already there is replaced). Use ``--master`` to run locally; on a cluster, submit this module with
``spark-submit`` and leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from travelbill.plans import batch, charges, feed, fees, issue, reports
from travelbill.session import build_session
from travelbill.sources import bookings
from travelbill.streaming import billing as stream_billing
from travelbill.streaming import items as stream_items
from travelbill.streaming import queue

MODULES = (feed, charges, fees, issue, reports, batch, bookings, queue, stream_billing, stream_items)
HELPERS = {"as_of_column", "run", "stored_run", "stored_settings", "state_dir", "read_table", "split_bookings", "queue_stream", "queue_intake",
           "pending_totals", "booking_amounts", "run_to_table", "bill_increment", "new_run_dir"}


def jobs() -> dict:
    """Every job of (spark, folder) the package offers, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="travelbill", description="Run one billing job over a data folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the billing tables")
    parser.add_argument("--out", help="write the result here as Parquet (a new path)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--as-of", dest="as_of", help="reference time for jobs that take one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--partitions", type=int, help="shuffle partitions")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job name from 'list' and a data folder")
    job = available[args.job]
    spark = build_session(app_name=f"travelbill-{args.job}", master=args.master, shuffle_partitions=args.partitions)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
