"""Streaming ingest: wire records into the processed lake, the raw archive and the
processed topic, each as its own query with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from textflow.functions.decode import decode_messages
from textflow.functions.envelope import envelope_json
from textflow.functions.records import pack_records, parse_lake_data, stamp_batch
from textflow.schemas import WIRE
from textflow.session import write_once
from textflow.sources.lake import LAKE_FILE, write_fresh_lake
from textflow.sources.parts import Store
from textflow.sources.topics import Transport, publish_stream, with_trigger

PROCESSED_TOPIC = "processed-text"

# Columns of an archived raw record, kept exactly as the topic delivered them.
RAW_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def lake_records(wire: DataFrame) -> DataFrame:
    """Decode wire records and pack them as lake rows (``language``, ``data``).

    Rows are never filtered by language; a payload that cannot be read lands as an
    all-null envelope, ``{}``.
    """
    return pack_records(decode_messages(wire, keep=[]))


def run_ingest(wire: DataFrame, lake_root: str, checkpoint: str,
               trigger: str = "1 minute") -> StreamingQuery:
    """Append decoded records to the lake in micro-batches, partitioned by language and
    batch label; resumes from ``checkpoint`` and commits each batch exactly once.

    ``trigger`` is a processing-time interval, or ``"available_now"`` to drain what is
    there and stop (backfills and tests). ``StreamingQuery.stop()`` ends the query after
    the running batch.
    """
    rows = stamp_batch(lake_records(wire))
    writer = (rows.writeStream.format("json").outputMode("append")
              .partitionBy("language", "batch")
              .option("path", lake_root).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def archive_raw(topic_stream: Callable[[str], DataFrame], routes: Mapping[str, str],
                zone: str, checkpoint_root: str,
                trigger: str = "1 minute") -> dict[str, StreamingQuery]:
    """Keep every record of each routed topic, parsed or not, under ``raw/<language>/<topic>/``.

    ``routes`` gives each topic's language; topics may share one. One query per topic, each
    with its own folder and checkpoint. The language comes from the route, never from the payload, so
    unreadable payloads are archived too.
    """
    queries = {}
    for topic, language in sorted(routes.items()):
        rows = topic_stream(topic).select(*RAW_COLUMNS)
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{zone}/raw/{language}/{topic}")
                  .option("checkpointLocation", f"{checkpoint_root}/raw-{topic}"))
        queries[topic] = with_trigger(writer, trigger).start()
    return queries


def lake_store(address: str) -> Store:
    """A processed lake that can be rewritten while its ingest goes on."""
    return Store(address, "json", LAKE_FILE, ("language", "batch"))


def raw_store(address: str) -> Store:
    """A raw archive that can be rewritten while its ingest goes on, by route language."""
    fields = [f for f in WIRE.fields if f.name in RAW_COLUMNS]
    return Store(address, "parquet", StructType([*fields, StructField("language", StringType())]), ("language",))


def run_store_ingest(wire: DataFrame, lake: Store, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Like ``run_ingest``, into a store, whose lake may be rewritten under the running query."""
    rows = stamp_batch(lake_records(wire)).select("data", "language", "batch")
    writer = rows.writeStream.foreachBatch(lake.append).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def run_store_archive(wire: DataFrame, routes: Mapping[str, str], raw: Store, checkpoint: str,
                      trigger: str = "1 minute") -> StreamingQuery:
    """Every record of the routed topics, parsed or not, into a store by route language."""
    language = F.create_map(*(F.lit(x) for route in sorted(routes.items()) for x in route))[F.col("topic")]
    rows = wire.where(F.col("topic").isin(*routes)).select(*RAW_COLUMNS, language.alias("language"))
    writer = rows.writeStream.foreachBatch(raw.append).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def compact_store(spark: SparkSession, lake: Store) -> None:
    """Rewrite a lake with few large files per folder and move its readers over in one step."""
    lake.rewrite(spark, write=write_fresh_lake)


def erase_sources(spark: SparkSession, raw: Store, lake: Store, sources: Sequence[str]) -> DataFrame:
    """Erase every record whose metadata names one of ``sources`` as its source.

    Values compare exactly. Records without readable metadata stay. Returns one row per
    store: ``store``, ``n_erased`` and ``left``, folders with old copies that other
    processes wrote and have to delete.
    """
    named = lambda metadata: metadata["source"].isin(*sources).alias("erased")

    def mark_raw(rows: DataFrame) -> DataFrame:
        decoded = decode_messages(rows.select(F.struct("*").alias("row"), "value"), keep=["row"])
        return decoded.select("row.*", named(F.col("metadata")))

    def mark_lake(rows: DataFrame) -> DataFrame:
        return rows.select("*", named(parse_lake_data(F.col("data"))["metadata"]))

    counts = [("raw", *raw.erase(spark, mark_raw)),
              ("processed", *lake.erase(spark, mark_lake, write_fresh_lake, F.octet_length("data")))]
    return spark.createDataFrame(counts, "store string, n_erased long, left array<string>")


def read_raw_archive(spark: SparkSession, zone: str, routes: Mapping[str, str]) -> DataFrame:
    """The raw records of the routed topics, ``language`` taken from the folder name."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WIRE.fields
                       if f.name in RAW_COLUMNS)
    parts = [spark.read.schema(schema).parquet(f"{zone}/raw/{lang}/{topic}")
             .select(F.lit(lang).alias("language"), *RAW_COLUMNS) for topic, lang in sorted(routes.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reprocess_raw(raw: DataFrame, lake_root: str) -> None:
    """Rebuild a lake from archived raw records, as the live ingest would have written it.

    Writes a fresh lake root in one batch; never point it at the live lake.
    """
    write_fresh_lake(stamp_batch(lake_records(raw)), lake_root)


def processed_messages(wire: DataFrame) -> DataFrame:
    """Each decoded record as a message for the processed topic; keys are kept so that
    consumers can drop copies a sink delivers twice."""
    decoded = decode_messages(wire, keep=["key"])
    return decoded.select(F.lit(PROCESSED_TOPIC).alias("topic"), "key",
                          envelope_json().alias("value"))


def publish_processed(wire: DataFrame, transport: Transport, checkpoint: str,
                      trigger: str = "1 minute") -> StreamingQuery:
    """Send decoded records to the processed topic, separately from the lake sink."""
    return publish_stream(processed_messages(wire), transport, checkpoint, trigger)


def drain_backlog(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Drain a capped stream to its end, recording each micro-batch's record count under
    ``out/batch_id=<id>`` (a replayed batch finds its count already written)."""

    def count(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.agg(F.count(F.lit(1)).alias("n_records")), f"{out}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint))
    return with_trigger(writer, "available_now").start()


def batch_sizes(spark: SparkSession, out: str) -> DataFrame:
    """Micro-batches that read at least one record, numbered from 0 in order."""
    from pyspark.sql import Window
    sizes = spark.read.schema("n_records bigint, batch_id bigint").parquet(out).where(F.col("n_records") > 0)
    w = Window.orderBy("batch_id")
    return sizes.select((F.row_number().over(w) - 1).cast("bigint").alias("batch_id"), "n_records")


def stop_after_batch(query: StreamingQuery, poll_seconds: float = 0.2,
                     timeout_seconds: float | None = None) -> None:
    """Stop a running query between micro-batches, once the running batch has committed.

    ``StreamingQuery.stop()`` interrupts a batch in flight; the sink and checkpoint keep
    the interrupted batch exactly once anyway, but stopping between batches leaves no
    batch to replay on restart.
    """
    import time
    waited = 0.0
    while query.isActive and query.status["isTriggerActive"]:
        if timeout_seconds is not None and waited >= timeout_seconds:
            break
        time.sleep(poll_seconds)
        waited += poll_seconds
    query.stop()
