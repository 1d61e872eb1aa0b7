"""Stream monitors: windowed counts, hot keys, ingest and prediction metrics.

Every record counts, however late it arrives, so no monitor drops rows behind a watermark.
Totals and language windows are update-mode aggregations whose state is a few rows per
topic or minute. Ingest metrics are kept as shares of windows that add up. Monitors that
first drop copies of a record keep the few columns they need by day instead; windows never
cross a day, so the result for a day reads that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from textflow.functions.decode import decode_messages
from textflow.operators.wire import POSITION, key_text
from textflow.sources.parts import Store
from textflow.sources.topics import with_trigger

BATCH_ID = "_batch_id"

METRICS = ("window_start timestamp, topic string, partition int, word long, offsets long, min_offset long, "
           "max_offset long, n_read long, n_late long, sum_latency_ms double, max_latency_ms double, newest timestamp, "
           "day date")


def row_store(address: str, rows: DataFrame, time: str) -> tuple[Store, DataFrame]:
    """A store for the rows of a stream by day of the column ``time``, and the rows as it takes them.

    A late row joins its own day, so a result for some days reads those days alone.
    """
    dated = rows.withColumn("day", F.to_date(time))
    return Store(address, "parquet", dated.schema, ("day",)), dated


def run_rows(rows: DataFrame, store: Store, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Keep the rows of a stream in ``store``, each micro-batch exactly once."""
    return with_trigger(rows.writeStream.foreachBatch(store.append).option("checkpointLocation", checkpoint), trigger).start()


def update_store(address: str, updates: DataFrame) -> Store:
    """A store for the updated rows of an aggregation, with the micro-batch each comes from."""
    return Store(address, "parquet", StructType([*updates.schema.fields, StructField(BATCH_ID, LongType())]), ())


def run_updates(updates: DataFrame, store: Store, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Run an update-mode aggregation and keep what each micro-batch updates in ``store``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")), batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def latest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row that the latest micro-batch updated.

    ``store.rewrite(spark, change=lambda rows: latest_rows(rows, keys))`` tidies a store.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_ID).desc())
    return updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def windowed_language_counts(wire: DataFrame) -> DataFrame:
    """Texts and code points per declared language in one-minute windows of envelope time."""
    d = decode_messages(wire, keep=[]).where(F.col("timestamp").isNotNull())
    return (d.groupBy(F.window("timestamp", "1 minute").alias("w"), "language")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("bigint").alias("n_chars"))
            .select(F.col("w.start").alias("window_start"), "language", "n_rows", "n_chars"))


def key_counts(wire: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Records per (broker-time window, topic, key); null keys form their own group."""
    d = wire.dropDuplicates(POSITION)
    return (d.groupBy(F.window("timestamp", window).alias("w"), "topic", key_text().alias("key"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), "topic", "key", "n_rows"))


def hot_keys(counts: DataFrame, min_rows: int = 20, min_share: float = 0.05) -> DataFrame:
    """Keys holding more than ``min_share`` of a window's records of a topic."""
    w = Window.partitionBy("window_start", "topic")
    total = counts.withColumn("_total", F.sum("n_rows").over(w))
    return (total.where((F.col("_total") >= min_rows) & F.col("key").isNotNull())
            .withColumn("share", F.col("n_rows") / F.col("_total"))
            .where(F.col("share") > min_share)
            .select("window_start", "topic", "key", "n_rows", "share"))


def metrics_store(address: str) -> Store:
    """The table of ingest metrics, in parts that add up, by day of broker time."""
    return Store(address, "parquet", StructType.fromDDL(METRICS), ("day",))


def run_ingest_metrics(wire: DataFrame, table: Store, checkpoint: str, trigger: str = "1 minute",
                       every: str = "1 minute", delay: str = "10 minutes") -> StreamingQuery:
    """Write each micro-batch's share of every window of broker time to ``table``.

    The watermark is the newest broker time of earlier micro-batches less ``delay``. Records
    of windows it has passed are not dropped: their share corrects the written window, and
    ``n_late`` counts them.
    """
    read = wire.select(*POSITION, "timestamp", F.current_timestamp().alias("read_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = table.version(spark).parts[-1:]
        newest = table.read(spark, last).agg(F.max("newest")).first()[0]  # one number
        watermark = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {delay}")
        table.append(window_shares(batch, every, watermark, F.lit(newest).cast("timestamp")), batch_id)

    writer = read.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def window_shares(read: DataFrame, every: str, watermark: F.Column, newest: F.Column) -> DataFrame:
    """What records add to their windows: sets of offsets as bits, and sums.

    One row stands for up to 64 neighbouring offsets. Sets unite, so a record read again
    adds nothing to the count.
    """
    latency = (F.unix_micros("read_at") - F.unix_micros("timestamp")) / 1000.0
    keys = [F.col("w.start").alias("window_start"), "topic", "partition", F.floor(F.col("offset") / 64).alias("word")]
    return read.withColumn("w", F.window("timestamp", every)).groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(offset, 64) as int))")).alias("offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.count("*").alias("n_read"),
        F.coalesce(F.count_if(F.col("w.end") <= watermark), F.lit(0)).alias("n_late"),
        F.sum(latency).alias("sum_latency_ms"), F.max(latency).alias("max_latency_ms"),
        F.greatest(F.max("timestamp"), newest).alias("newest")).withColumn("day", F.to_date("window_start"))


def merge_shares(shares: DataFrame) -> DataFrame:
    """Shares of the same offsets as one row; ``table.rewrite(spark, change=merge_shares)`` tidies a table."""
    return shares.groupBy("day", "window_start", "topic", "partition", "word").agg(
        F.bit_or("offsets").alias("offsets"), F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        *(F.sum(c).alias(c) for c in ("n_read", "n_late", "sum_latency_ms")),
        *(F.max(c).alias(c) for c in ("max_latency_ms", "newest")))


def ingest_metrics(shares: DataFrame) -> DataFrame:
    """Messages, offset range and processing latency per topic, partition and window so far.

    ``shares`` are rows of the metrics table; a filter on ``day`` reads only those days.
    Each record counts once; latencies are those of all reads.
    """
    return merge_shares(shares).groupBy("window_start", "topic", "partition").agg(
        F.sum(F.bit_count("offsets")).alias("n_messages"), F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"), (F.sum("sum_latency_ms") / F.sum("n_read")).alias("avg_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"), F.sum("n_late").alias("n_late"))


def request_windows(log: DataFrame, window: str) -> DataFrame:
    """Requests per model version and window of request time, by status class."""
    req = log.dropDuplicates(["request_id"])
    status = F.col("status_code")
    return (req.groupBy(F.window("requested_at", window).alias("w"), "model_version")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(status == 200).alias("n_ok"),
                 F.count_if((status >= 400) & (status < 500)).alias("n_client_error"),
                 F.count_if(status >= 500).alias("n_server_error"))
            .select(F.col("w.start").alias("window_start"), "model_version", "n_requests",
                    "n_ok", "n_client_error", "n_server_error"))


def success_rates(windows: DataFrame) -> DataFrame:
    """Request windows with their success rate."""
    return windows.select("window_start", "model_version", "n_requests", "n_ok", "n_client_error",
                          "n_server_error", (F.col("n_ok") / F.col("n_requests")).alias("success_rate"))


def error_alerts(windows: DataFrame, min_requests: int = 5, max_share: float = 0.2) -> DataFrame:
    """Windows in which server errors pass ``max_share`` of at least ``min_requests``."""
    share = F.col("n_server_error") / F.col("n_requests")
    return (windows.where((F.col("n_requests") >= min_requests) & (share > max_share))
            .select("window_start", "model_version", "n_requests", "n_server_error",
                    share.alias("error_share")))


def running_totals(wire: DataFrame) -> DataFrame:
    """Running per-topic totals of records, payload bytes and corrupt or null payloads.

    State is one row per topic, so no watermark is needed.
    """
    d = decode_messages(wire, keep=["topic", "value"])
    bad = F.col("corrupt") | F.col("value").isNull()
    return (d.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count_if(bad).alias("n_corrupt")))

