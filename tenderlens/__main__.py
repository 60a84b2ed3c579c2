"""Run one job from the command line.

    python -m tenderlens <job> <tables_dir> [--out PATH] [--format parquet|csv|show] [--rows N]

``tables_dir`` holds the Parquet tables (tender_records.parquet, ...).
Without ``--out`` the first rows are printed; with it the full result is
written in parallel. The job ``ingest_tender_exports`` takes the folder of the
export files instead, loads them into the table ``--out``, and reports how many
records it loaded and which files it rejected. ``python -m tenderlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tenderlens.plans import analysis, filtering, formats, indicators, ingest, maps, outputs, saved_views

MODULES = (analysis, indicators, filtering, maps, formats, saved_views, outputs)
HELPERS = {"located", "tenders", "filtered_tenders", "gazetteer", "saved_views", "searched_sql", "view_dashboard"}
INGEST = "ingest_tender_exports"


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, obj in vars(module).items():
            if callable(obj) and getattr(obj, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in HELPERS:
                    found[name] = obj
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tenderlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, INGEST])))
        return 0
    if args.job == INGEST and args.tables_dir and args.out:
        spark = SparkSession.builder.appName(f"tenderlens-{args.job}").getOrCreate()
        result = ingest.ingest_tender_exports(spark, args.tables_dir, args.out)
        print(f"{result.n_rows} records loaded into {result.path}")
        result.rejected_files.show(args.rows, truncate=False)
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"tenderlens-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables_dir)
    if args.out and args.format != "show":
        writer = df.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
