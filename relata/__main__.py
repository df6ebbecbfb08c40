"""Run one job from the command line.

    python -m relata JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job in ``relata.plans`` (for example
``revenue_by_nation`` or ``quarantine_loans``); ``python -m relata --list``
prints them all. The result is written as Parquet to ``--out`` (a new path)
or, without ``--out``, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from relata.plans import (baskets, catalogue, catalogue_merge, circulation, fees, holds, mart, missed_returns, orders, patron_feed,
                          patrons, planning, recommendations, research_export, search, sessions, similarity, sql_export,
                          stewardship)

MODULES = [orders, circulation, catalogue, patrons, patron_feed, stewardship, catalogue_merge, fees, holds, mart, planning,
           recommendations, research_export, search, sessions, similarity, missed_returns, sql_export, baskets]


def jobs() -> dict[str, object]:
    """Public functions of the plan modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m relata", description="Run one relata job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    from relata.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
