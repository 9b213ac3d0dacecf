"""Command line: run one report over a data folder and show it or write it as CSV.

    python -m telcoscope customer_base_overview /data/subscribers
    python -m telcoscope at_risk_customers /data/subscribers --out /reports/at_risk
    python -m telcoscope top_value_customers /data/subscribers --set k=25
    python -m telcoscope monthly_revenue /exports/run1 --csv
    python -m telcoscope sql_query /data/subscribers --sql "SELECT count(*) FROM usage"
    python -m telcoscope --list
"""

from __future__ import annotations

import argparse
import ast
import contextlib
import datetime as dt
import inspect

from telcoscope import jobs
from telcoscope.plans.runs import sql_query
from telcoscope.session import build_session
from telcoscope.sources.sinks import write_csv
from telcoscope.sources.tables import CSV_PREFIX, load_tables


def available() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def parameter(text: str) -> tuple[str, object]:
    """``NAME=VALUE`` with a date (``2023-06-30``), a number, a truth value or else text."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    for read in (dt.date.fromisoformat, ast.literal_eval):
        with contextlib.suppress(ValueError, SyntaxError):
            return name, read(value)
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m telcoscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding NAME.parquet per table")
    parser.add_argument("--out", help="write the result as headed CSV below this folder")
    parser.add_argument("--single-file", action="store_true", help="write one CSV file; for results of report size")
    parser.add_argument("--sql", help="text for sql_query over the views customers, usage, billing and complaints")
    parser.add_argument("--csv", action="store_true", help="the data folder holds headed CSV, a file or folder per table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", type=parameter,
                        help="a parameter of the report, such as k=25, seed=3, red=40 or out_dir=/exports/run1; may be repeated")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: spark-submit's")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(available()))
        return
    if args.report not in available():
        parser.error(f"unknown report {args.report!r}; see --list")
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = build_session(f"telcoscope-{args.report}", master=args.master)
    if args.report == "sql_query" and args.sql:
        result = sql_query(spark, load_tables(spark, args.data_dir, file_format="csv" if args.csv else "parquet"), args.sql)
    else:
        data_dir = CSV_PREFIX + args.data_dir if args.csv else args.data_dir
        result = getattr(jobs, args.report)(spark, data_dir, **dict(args.set))
    if args.out:
        write_csv(result, args.out, single_file=args.single_file)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
