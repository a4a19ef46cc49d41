"""Run one named job: ``python -m channelscope JOB ROOT [--output PATH] [--format FMT]``.

ROOT holds the landed tables (``<table>.parquet``).  Without ``--output`` the
first rows are printed; with it the whole result is written by the executors
(Parquet by default).  The session comes from ``spark-submit`` or the local
defaults; jobs that write intermediate files need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from channelscope.plans import catalogue


def job_names() -> list[str]:
    """Names of the jobs in the catalogue."""
    return sorted(
        name
        for name, fn in inspect.getmembers(catalogue, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalogue.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="channelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the whole result here instead of printing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    # Batch runs need no web UI; keep that server off.
    spark = SparkSession.builder.appName(f"channelscope-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = getattr(catalogue, args.job)(spark, args.root)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
