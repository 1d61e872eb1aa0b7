"""Run one job and save its result: ``python -m textflow <module>.<job> <tables> <output>``.

``<module>.<job>`` names a job in ``textflow.plans`` (for example
``wire_jobs.validate_envelopes_job``); ``<tables>`` is the folder of input tables and
``<output>`` where the result is written as Parquet. Works under ``spark-submit`` too,
which then supplies the cluster settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m textflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job> in textflow.plans, e.g. wire_jobs.decode_wire_job")
    parser.add_argument("tables", help="folder holding <name>.parquet input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"textflow.plans.{module_name}"), job_name)
    spark = SparkSession.builder.appName(f"textflow {args.job}").getOrCreate()
    # The output must be a new path: the runner never replaces existing data.
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
