"""Run one job from the command line and write its result.

    python -m airgrid <job> <tables_dir> <output_path> [--format parquet|csv]

``tables_dir`` holds the landed tables as ``<name>.parquet``; the result is
written to ``output_path``, replacing what is there.  ``python -m airgrid
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from airgrid import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m airgrid")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir or not args.output_path:
        parser.error("give a job name from --list, a tables folder and an output path")
    spark = SparkSession.builder.appName(f"airgrid-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_path)
    else:
        writer.parquet(args.output_path)


if __name__ == "__main__":
    main()
