"""Run one ledgerline job from the command line, for example:

    spark-submit ledgerline/cli.py --list
    spark-submit ledgerline/cli.py customer_revenue /data/shop --show 20
    spark-submit ledgerline/cli.py order_revenue /data/shop --set order_id=5
    spark-submit ledgerline/cli.py top_products_per_year /data/shop --output /data/reports/top_per_year

The job reads the shop's tables from the given folder. Its result is shown,
or written as Parquet to ``--output`` (failing if that folder exists unless
``--overwrite`` is given). This script is the application's entry point:
it takes the session spark-submit configures.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def _jobs():
    from ledgerline import jobs

    runnable = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        needs_more = any(p.default is inspect.Parameter.empty for p in params[2:])
        if names[:2] == ["spark", "data_dir"] and not needs_more:
            runnable[name] = fn
    return runnable


def _settings(job, pairs: list[str]) -> dict:
    """The job's own parameters from ``NAME=VALUE`` texts, each read as the
    type of the parameter's default."""
    known = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    found = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in known:
            raise SystemExit(f"unknown parameter {name!r}; this job takes: {', '.join(known) or 'none'}")
        default = known[name]
        if isinstance(default, (list, tuple)):
            found[name] = value.split(",")
        else:
            found[name] = type(default)(value) if isinstance(default, (int, float)) and not isinstance(default, bool) else value
    return found


def main(argv: list[str] | None = None) -> int:
    """Parses the arguments, runs the job and shows or writes its result."""
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    runnable = _jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(runnable):
            first = (runnable[name].__doc__ or "").strip().split("\n\n")[0]
            summary = " ".join(line.strip() for line in first.splitlines())
            print(f"{name:40s} {summary}")
        return 0
    parser = argparse.ArgumentParser(
        description="Run a ledgerline job over a folder of shop tables (--list shows the jobs)."
    )
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding shop_orders.parquet, order_items.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--overwrite", action="store_true", help="replace --output if it exists")
    args = parser.parse_args(argv)
    settings = _settings(runnable[args.job], args.set)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = runnable[args.job](spark, args.data_dir, **settings)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "error").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
