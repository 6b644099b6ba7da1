"""Run one report over a data folder and write it as Parquet.

    spark-submit --py-files weighbridge.zip weighbridge/__main__.py secondary_sales_pnl \\
        --data /data/daily --out /reports/secondary_sales_pnl --as-of 2026-03-20

or, locally, ``python -m weighbridge kpi_by_plant --data ... --out ...``. The
report name is any ``run_<name>`` job of the plan modules; ``--list`` prints
them. The output folder is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from weighbridge.plans import (
    approx, attendance, customers, demand, ingest, ledgers, margins, orders, prices, products, quality, rebuild, sales,
    secondary,
)
from weighbridge.session import build_session

PLAN_MODULES = (secondary, ledgers, rebuild, margins, sales, customers, demand, attendance, orders, ingest, quality,
                prices, products, approx)


def available_reports() -> dict:
    """Report name -> job, for every ``run_<name>`` of the plan modules."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[4:]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weighbridge", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("--data", help="folder of input tables (<table>.parquet)")
    parser.add_argument("--out", help="output folder, replaced")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd (reports that take one)")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    jobs = available_reports()
    if args.list or not args.report:
        print("\n".join(sorted(jobs)))
        return 0
    if args.report not in jobs or not args.data or not args.out:
        parser.error("give a known report, --data and --out")
    job = jobs[args.report]
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.report} takes no run date")
        kwargs["as_of"] = args.as_of
    spark = build_session()
    job(spark, args.data, **kwargs).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
