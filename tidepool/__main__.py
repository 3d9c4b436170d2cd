"""Run one job from the command line and write its result.

    python -m tidepool words.top_k_words /data/tables /data/out/top --format parquet
    spark-submit --py-files tidepool.zip tidepool/__main__.py words.top_k_words /data/tables /data/out/top

The job is named ``<module>.<function>`` from :mod:`tidepool.plans`; it reads its raw tables from
the given folder. The result is written to the output path, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """``"words.word_count"`` to the job function ``tidepool.plans.words.word_count``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"job must be named <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"tidepool.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function!r} in tidepool.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool", description="Run a tidepool job over a folder of tables.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. words.word_count")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output path (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidepool {args.job}").getOrCreate()
    resolve(args.job)(spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
