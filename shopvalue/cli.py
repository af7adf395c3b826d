"""Command line for running one job: ``spark-submit shopvalue/cli.py JOB BASE_DIR [--out PATH]``.

The job reads the shop tables of ``BASE_DIR``; its result is written as Parquet to
``--out`` (a published table there, see :mod:`shopvalue.sources.store`) or, without
``--out``, its first rows are printed. ``--list`` shows the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopvalue.plans import dashboard, estimates, finance, integrity, offers, publishing, reports, scoring, tags, upkeep

MODULES = [scoring, reports, dashboard, tags, integrity, publishing, estimates, finance, offers, upkeep]


def jobs() -> dict:
    """Every plan function taking ``(spark, base_dir, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="publish the result as Parquet under this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR; see --list")

    from shopvalue.session import build_session
    from shopvalue.sources.store import publish

    spark = build_session(master=None)
    result = available[args.job](spark, args.base_dir)
    if args.out:
        print(publish(result, args.out))
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
