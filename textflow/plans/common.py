"""Building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.session import read_table
from textflow.sources.config import Routes


def subscribed(wire: DataFrame, routes: Routes) -> DataFrame:
    """Wire rows of subscribed topics only; the filter reaches the Parquet scan."""
    return wire.where(F.col("topic").isin(routes.subscribed_topics))


def wire_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed wire records of a folder of tables."""
    return read_table(spark, root, "wire_messages")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back.

    Cuts the lineage so a result that is both saved and returned is computed once.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
