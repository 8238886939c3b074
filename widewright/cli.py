"""Command-line runner: ``python -m widewright run JOB TABLES_DIR OUTPUT``.

Runs one job over the tables in TABLES_DIR and writes its result to OUTPUT
(Parquet by default, or CSV with a header), refusing to overwrite the input
folder.  ``python -m widewright list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from widewright.plans import agreements, amounts, buckets, deliveries, documents, inventory, master, parties, releases, risk, roles, shop, snapshots
from widewright.session import table_path
from widewright.sources.sinks import write_csv, write_parquet
from widewright.sources.tables import ALL_TABLES
from widewright.streaming import jobs as streaming

_MODULES = (agreements, amounts, buckets, deliveries, documents, inventory, master, parties, releases, risk, roles, shop, snapshots, streaming)
# Helpers in those modules that take (spark, tables_dir) but are not jobs.
_NOT_JOBS = {"risk_reason_partition_read", "load_delivery"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and name not in _NOT_JOBS:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="widewright", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--mode", choices=["error", "overwrite", "append", "ignore"], default="error")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"widewright {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    inputs = [args.tables_dir] + [table_path(args.tables_dir, t) for t in ALL_TABLES]
    if args.format == "csv":
        write_csv(result, args.output, args.mode, lossless=True, inputs=inputs)
    else:
        write_parquet(result, args.output, args.mode, inputs=inputs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
