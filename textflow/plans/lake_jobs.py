"""Lake jobs: each takes a session and the folder of input tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textflow.operators import lake
from textflow.plans.common import materialize
from textflow.session import read_table, scratch_dir, use_utc
from textflow.sources.config import load_routes


def lake_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """The processed lake read back as typed envelope rows with their folder values."""
    use_utc(spark)
    return lake.read_lake_envelopes(read_table(spark, root, "lake_records"))


def lake_language_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Texts, code points and distinct sources per subscribed language in the lake."""
    use_utc(spark)
    routes = load_routes(spark, root)
    envelopes = lake.read_lake_envelopes(read_table(spark, root, "lake_records"))
    return lake.lake_language_summary(envelopes, routes.languages)


def lake_dedup_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lake records with their copy count and the batches the copies went to;
    the deduplicated lake is written to a new root."""
    use_utc(spark)
    base = scratch_dir(spark, "deduplicated")
    report = materialize(lake.lake_dedup_report(read_table(spark, root, "lake_records")), f"{base}/report")
    lake.write_deduplicated_lake(report, f"{base}/lake")
    return report


def lake_partition_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bytes per language and batch folder of the lake."""
    use_utc(spark)
    return lake.lake_partition_inventory(read_table(spark, root, "lake_records"))


def token_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words per language in the lake."""
    use_utc(spark)
    envelopes = lake.read_lake_envelopes(read_table(spark, root, "lake_records"))
    return lake.token_frequencies_by_language(envelopes)


def lake_ingest_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Micro-batches, records and bytes per hour of batch time in the lake."""
    use_utc(spark)
    return lake.lake_ingest_throughput(read_table(spark, root, "lake_records"))


def text_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """The five words that set each lake text apart from the others of its language."""
    use_utc(spark)
    return lake.text_keywords(lake.read_lake_envelopes(read_table(spark, root, "lake_records")))


def batch_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch labels that more than one micro-batch used, with the files and rows of each."""
    return lake.batch_collisions(read_table(spark, root, "lake_appends"))
