"""Run one job from the command line and write its result as Parquet.

    python -m regionflow <job> <tables_dir> <output_dir> [--master local[8]]
    python -m regionflow --list

A job is any function of ``regionflow.plans`` taking ``(spark, tables_dir)``.
Submit the same module with ``spark-submit`` on a cluster; the session then
comes from the submit settings and ``--master`` is ignored.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from regionflow.plans import audits, cases, charts, loads, published, upserts, vaccines
from regionflow.session import build_session

MODULES = (cases, loads, audits, vaccines, charts, published, upserts)


def jobs() -> dict[str, object]:
    """Every public plan function of ``(spark, tables_dir, ...)`` that returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns_frame = returns is DataFrame or returns == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regionflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", help="overrides the master given to spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in available:
        parser.print_usage()
        return 2
    spark = build_session(master=args.master)
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
