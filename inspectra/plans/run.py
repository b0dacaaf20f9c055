"""Run analysis jobs from the command line and write their results.

    python -m inspectra.plans.run --data /path/to/tables --out /path/to/results \\
        violation_code_report grade_estimate_check

Each named job reads the tables under ``--data`` and its result is written as
Parquet to ``--out/<job>``, which must not exist yet.  Jobs that deliver files of their own (linked rows
as CSV, the restaurants file, LIBSVM features) also write those under the
session's shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from inspectra.plans import jobs
from inspectra.session import build_session


def available_jobs() -> dict:
    """Public job functions of :mod:`inspectra.plans.jobs` taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--out", required=True, help="folder for the results, one sub-folder per job")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("jobs", nargs="+", help="job names; 'list' prints them")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.jobs == ["list"]:
        print("\n".join(sorted(registry)))
        return
    unknown = [j for j in args.jobs if j not in registry]
    if unknown:
        parser.error(f"unknown jobs: {', '.join(unknown)}")
    spark = build_session(args.master)
    for name in args.jobs:
        registry[name](spark, args.data).write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")


if __name__ == "__main__":
    main()
