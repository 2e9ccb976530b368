"""Run one storemart job from the command line.

    python -m storemart JOB FOLDER [--set NAME=VALUE]... [--out PATH] [--show N]

JOB is any job in ``storemart.jobs`` (``python -m storemart --list`` prints
them); FOLDER holds the raw tables as ``{table}.parquet``.  The result is
written as Parquet to PATH, or its first rows are printed.  --set gives a run
parameter of the job: min_order_amount, spine_start, spine_end, as_of, or for
refresh_marts the warehouse whose marts it replaces.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storemart import jobs
from storemart.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or name == "models":
            continue
        try:
            params = list(inspect.signature(fn).parameters)
        except (TypeError, ValueError):
            continue
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m storemart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a run parameter")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: cluster manager")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    params = dict(item.split("=", 1) for item in args.set)
    if "min_order_amount" in params:
        params["min_order_amount"] = float(params["min_order_amount"])
    result = registry[args.job](spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
