"""Stateful stream operators Spark has no single built-in for.

- ``first_copies`` / ``kept_rows`` / ``kept_since``: keep the first copy of each keyed
  message by broker time, however far apart the copies arrive or within a stated horizon.
- ``run_arrivals`` / ``judge_arrivals``: flag records whose envelope time trails the newest
  one before them in broker-time order, in whatever order they reach the stream.
- ``delivery_wire_join``: interval join of delivery reports and the records they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from textflow.functions.decode import decode_messages
from textflow.sources.parts import Store
from textflow.sources.topics import with_trigger

ARRIVALS = "topic string, partition int, offset long, broker_time timestamp, event_time timestamp, day date"
NEWEST = "minute timestamp, newest timestamp"

FIRST_COPY_FIELDS = ["timestamp", "partition", "offset", "key"]


def first_copies(wire: DataFrame) -> DataFrame:
    """Per message (topic, key, payload), its earliest copy by (broker time, partition,
    offset); rows without a key are messages of their own.

    ``digest`` stands for the payload where the rows come from a log without payloads.
    """
    digest = F.col("digest") if "digest" in wire.columns else payload_digest()
    # A null key groups by position instead, so such rows never merge.
    g_hash = F.when(F.col("key").isNotNull(), digest) \
        .otherwise(F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")))
    return (wire.groupBy(F.col("topic").alias("g_topic"), F.col("key").alias("g_key"), g_hash.alias("g_hash"))
            .agg(F.min(F.struct(*FIRST_COPY_FIELDS)).alias("first")))


def payload_digest() -> F.Column:
    """SHA-256 of a payload; null payloads are alike."""
    return F.coalesce(F.sha2("value", 256), F.lit("null"))


def kept_rows(first: DataFrame) -> DataFrame:
    """The kept copy of each message, as wire columns."""
    return first.select(F.col("g_topic").alias("topic"), F.col("first.partition").alias("partition"),
                        F.col("first.offset").alias("offset"), F.col("first.key").alias("key"),
                        F.col("first.timestamp").alias("timestamp"))


def kept_since(copies: DataFrame, since: str, horizon: str | None = None) -> DataFrame:
    """The messages first seen on the day ``since`` or later: ``kept_rows`` of these days.

    ``copies`` are rows of a store by ``day``. Earlier days are only asked whether they hold
    a copy. With a ``horizon``, such as ``7 days``, days before it are not read, and a copy
    that comes later than that counts as a new message; by default no copy is too late.
    """
    start = F.lit(since).cast("date")
    group = ["g_topic", "g_key", "g_hash"]
    earlier = copies.where(F.col("day") < start)
    if horizon is not None:
        earlier = earlier.where(F.col("day") >= start - F.expr(f"INTERVAL {horizon}"))
    recent = first_copies(copies.where(F.col("day") >= start))
    # Rows without a key have no copies.
    seen = first_copies(earlier.where(F.col("key").isNotNull())).select(*group)
    return kept_rows(recent.join(seen, group, "left_anti"))


def arrivals_store(address: str) -> Store:
    """Where records lie for judging: their positions and times, by day of broker time."""
    return Store(address, "parquet", StructType.fromDDL(ARRIVALS), ("day",))


def newest_store(address: str) -> Store:
    """The newest envelope time per minute of broker time, in parts that add up."""
    return Store(address, "parquet", StructType.fromDDL(NEWEST), ())


def run_arrivals(wire: DataFrame, arrivals: Store, newest: Store, checkpoint: str,
                 trigger: str = "1 minute") -> StreamingQuery:
    """Keep what it takes to tell late records: their times, and the newest times per minute."""
    position = ["topic", "partition", "offset"]
    decoded = decode_messages(wire.withColumnRenamed("timestamp", "broker_time"), keep=[*position, "broker_time"])
    rows = decoded.where(F.col("timestamp").isNotNull()).select(
        *position, "broker_time", F.col("timestamp").alias("event_time"), F.to_date("broker_time").alias("day"))

    def write(batch: DataFrame, batch_id: int) -> None:
        arrivals.append(batch, batch_id)
        part = arrivals.version(batch.sparkSession).later.get(batch_id)  # gone if rewritten before a rerun
        written = arrivals.read(batch.sparkSession, [part]) if part else batch
        newest.append(written.groupBy(F.date_trunc("minute", "broker_time").alias("minute")).agg(
            F.max("event_time").alias("newest")), batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def judge_arrivals(spark: SparkSession, arrivals: Store, newest: Store, since: str | None = None,
                   behind_minutes: int = 10) -> tuple[DataFrame, DataFrame]:
    """Late and on-time records, each once, from the day ``since`` on (by default all).

    Records arrive in the order (broker time, topic, partition, offset). One is late if its
    envelope time is more than ``behind_minutes`` older than the newest one before it. The
    answer is the same however the stream was cut into micro-batches and in whatever order
    they came. Earlier days count through their newest times alone; no task sorts more
    than one minute of records.
    """
    order = ["broker_time", "topic", "partition", "offset"]
    rows = arrivals.read(spark).drop("part")
    rows = rows if since is None else rows.where(F.col("day") >= F.lit(since).cast("date"))
    rows = rows.dropDuplicates(order[1:]).withColumn("minute", F.date_trunc("minute", "broker_time"))
    inside = Window.partitionBy("minute").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per minute, about half a million a year.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.read(spark).groupBy("minute").agg(F.max("newest").alias("newest")).select(
        "minute", F.max("newest").over(earlier).alias("earlier"))
    ahead = rows.withColumn("inside", F.max("event_time").over(inside)).join(before, "minute")
    behind = F.unix_micros(F.greatest("inside", "earlier")) - F.unix_micros("event_time")
    judged = ahead.withColumn("behind_s", F.floor(behind / 1_000_000).cast("long")).withColumn(
        "late", F.coalesce(behind > behind_minutes * 60_000_000, F.lit(False)))
    return (judged.where("late").select("topic", "partition", "offset", "event_time", "behind_s"),
            judged.where("not late").select("topic", "partition", "offset", "event_time"))


def delivery_wire_join(reports: DataFrame, wire: DataFrame, slack: str = "1 minute") -> DataFrame:
    """Pair ok delivery reports with the records they name.

    A pair needs equal (topic, partition, offset) and a broker time within
    [sent_at - slack, acked_at + slack]. Reports and records logged twice count once. For
    the records of some days, ``reports`` need only hold those acknowledged from the day
    before on.
    """
    r = (reports.where(F.col("status") == "ok").dropDuplicates(["attempt_id"])
         .select("attempt_id", F.col("topic").alias("r_topic"), F.col("partition").alias("r_partition"),
                 F.col("offset").alias("r_offset"), "client_id", "sent_at", "acked_at"))
    w = wire.dropDuplicates(["topic", "partition", "offset"]).select("topic", "partition", "offset", "timestamp")
    cond = ((F.col("r_topic") == F.col("topic")) & (F.col("r_partition") == F.col("partition"))
            & (F.col("r_offset") == F.col("offset"))
            & (F.col("timestamp") >= F.col("sent_at") - F.expr(f"INTERVAL {slack}"))
            & (F.col("timestamp") <= F.col("acked_at") + F.expr(f"INTERVAL {slack}")))
    ack_ms = (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / 1000.0
    return r.join(w, cond, "inner").select("attempt_id", "topic", "partition", "offset", "client_id",
                                           ack_ms.alias("ack_ms"))
