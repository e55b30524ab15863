"""Run one job from the command line.

    python -m vitrine report_jobs.price_gap /data/landed [--out /data/out/price_gap] [--show 20]

The job is named as `<plans module>.<function>`; it receives a Spark session
and the folder of landed tables.  With --out the result is written there as
Parquet, else the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. report_jobs.price_gap")
    parser.add_argument("tables", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (a folder that does not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"vitrine.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"vitrine {args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
