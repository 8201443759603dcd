"""Command line: run a named job over a folder of stored tables.

    python -m rawlens list
    python -m rawlens profile_report /data/catalog
    python -m rawlens value_counts_rating /data/catalog --show 50
    python -m rawlens duplicate_rows /data/catalog --out /data/reports/duplicate_rows

``--out`` writes the whole result as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rawlens.plans import bronze_jobs, drop_jobs
from rawlens.session import build_session


def jobs() -> dict:
    found = {}
    for module in (bronze_jobs, drop_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rawlens", description="Run a raw-layer profiling or load job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding title_bronze.parquet and the other tables")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]; default: the launcher's")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
