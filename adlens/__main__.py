"""Run one job from the command line and store its result as Parquet.

    python -m adlens reports.region_funnel_report <base_dir> <out_dir>
    spark-submit --py-files adlens.zip adlens/__main__.py reports.region_funnel_report <base_dir> <out_dir>

The job is named as ``<module>.<function>`` under ``adlens.plans``; it reads the
tables in ``<base_dir>`` and its result is written to ``<out_dir>``.

    python -m adlens ingest-text <log_text_dir> <out_dir>

types a folder of raw text logs and stores them as Parquet; ``<out_dir>`` must not exist.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from adlens.sources.log_lines import log_text_to_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlens", description="Run an adlens job and write its result as Parquet.")
    parser.add_argument("job", help="module.function under adlens.plans, e.g. reports.region_funnel_report, or ingest-text")
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs, or the text logs")
    parser.add_argument("out_dir", help="folder for the result (must not exist)")
    args = parser.parse_args(argv)
    if args.job == "ingest-text":
        log_text_to_parquet(SparkSession.builder.appName("adlens ingest-text").getOrCreate(), args.base_dir, args.out_dir)
        return
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"adlens.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"adlens {args.job}").getOrCreate()
    job(spark, args.base_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
