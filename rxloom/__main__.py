"""Command line: run one job over a folder of feed tables.

    python -m rxloom list
    python -m rxloom JOB BASE_DIR [--out PATH] [--show N] [--master local[8]]

With --out the result is written as Parquet to PATH (a new folder); otherwise
the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxloom.plans import analytics, calendar, feeds, history, inventory, layout, matches, patients, sales

MODULES = [patients, history, calendar, inventory, sales, layout, analytics, feeds, matches]


def jobs() -> dict[str, object]:
    """Every public job function ``job(spark, base_dir, ...)`` of the plan modules."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxloom")
    parser.add_argument("job")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR; try 'python -m rxloom list'")
    from rxloom.session import build_session
    spark = build_session(args.master, f"rxloom-{args.job}")
    df = table[args.job](spark, args.base_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
