"""Run one job over a folder of Parquet tables and print its result.

    python -m tableaudit quality.default_validations /data/tables
    python -m tableaudit landing.file_arrival_report /data/tables --rows 50
    python -m tableaudit profiles.flatten_structs /data/tables --output /out/flat

A job is ``<module>.<function>`` of ``tableaudit.plans``, a function of
``(spark, data_dir)``.  With ``--output`` the result is written as Parquet
instead of printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tableaudit.plans.profiles import case_sensitive


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tableaudit", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of tableaudit.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>, e.g. quality.profile_table")
    job = getattr(importlib.import_module(f"tableaudit.plans.{module_name}"), function_name)

    # Map keys that differ only in case become columns of their own, also in files.
    spark = case_sensitive(SparkSession.builder.appName(f"tableaudit {args.job}").getOrCreate())
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
