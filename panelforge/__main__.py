"""Run one job from the command line.

    python -m panelforge full_study /data/accounts             # show the result
    python -m panelforge clean_panel /data/accounts --out /data/panel   # write it as Parquet
    python -m panelforge --list

The session comes from ``spark-submit`` or the environment (``SparkSession.builder``); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs


def available() -> dict:
    """Every public job of ``panelforge.plans.jobs`` taking ``(spark, folder)``."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.folder:
        parser.error("give a job name from --list and an input folder")
    spark = SparkSession.builder.appName(f"panelforge {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
