"""Streaming jobs over the input tables.

Each job reads its table as a stream, runs the query until everything available is
processed (``availableNow``), and returns what its sink holds, read back from storage.
Sinks and checkpoints live in a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.decode import decode_messages
from textflow.functions.records import parse_lake_data
from textflow.operators.wire import POSITION
from textflow.plans.common import materialize, subscribed
from textflow.schemas import DELIVERY_REPORT, PREDICTION_LOG, WIRE
from textflow.session import scratch_dir, stream_table, use_utc
from textflow.sources.config import load_routes
from textflow.sources.lake import read_lake
from textflow.sources.parts import Store
from textflow.sources.topics import Transport, read_topics_batch
from textflow.streaming import ingest, monitors, stateful

NOW = "available_now"


def _wire_stream(spark: SparkSession, root: str, only_subscribed: bool = True) -> DataFrame:
    wire = stream_table(spark, root, "wire_messages", WIRE)
    return subscribed(wire, load_routes(spark, root)) if only_subscribed else wire


def lake_view(spark: SparkSession, lake_root: str) -> DataFrame:
    """A lake root read back: folder language and batch, the parsed envelope and ``data``."""
    lake = read_lake(spark, lake_root)
    e = parse_lake_data(F.col("data"))
    return lake.select("language", "batch", e["text"].alias("text"), e["metadata"].alias("metadata"),
                       e["timestamp"].alias("timestamp"), "data")


def stream_ingest_to_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed topics streamed into the JSON lake; the lake read back from its root."""
    use_utc(spark)
    base = scratch_dir(spark, "ingest")
    q = ingest.run_ingest(_wire_stream(spark, root), f"{base}/lake", f"{base}/checkpoint", NOW)
    q.awaitTermination()
    return lake_view(spark, f"{base}/lake")


def archive_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Every subscribed record kept under raw/<language>/, read back from the raw zone."""
    use_utc(spark)
    base = scratch_dir(spark, "archive")
    routes = load_routes(spark, root)
    _archive(spark, root, routes, base)
    return ingest.read_raw_archive(spark, f"{base}/zone", routes.topic_folders())


def _archive(spark, root, routes, base):
    wire = _wire_stream(spark, root)
    queries = ingest.archive_raw(lambda topic: wire.where(F.col("topic") == topic),
                                 routes.topic_folders(), f"{base}/zone", f"{base}/checkpoints", NOW)
    for q in queries.values():
        q.awaitTermination()


def reprocess_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """A fresh lake rebuilt from the raw archive, read back from its root."""
    use_utc(spark)
    base = scratch_dir(spark, "reprocess")
    routes = load_routes(spark, root)
    _archive(spark, root, routes, base)
    raw = ingest.read_raw_archive(spark, f"{base}/zone", routes.topic_folders())
    ingest.reprocess_raw(raw, f"{base}/lake")
    return lake_view(spark, f"{base}/lake").select("language", "text", "metadata", "timestamp", "batch")


def erase_source_texts_job(spark: SparkSession, root: str, sources: Sequence[str] = ("support-mail",)) -> DataFrame:
    """Every record of withdrawn sources erased from the raw archive and the lake; both read back."""
    use_utc(spark)
    base = scratch_dir(spark, "erasure")
    raw, lake = ingest.raw_store(f"{base}/raw"), ingest.lake_store(f"{base}/lake")
    routes = load_routes(spark, root)
    ingest.run_store_archive(_wire_stream(spark, root), routes.topic_folders(), raw, f"{base}/raw-checkpoint",
                             NOW).awaitTermination()
    ingest.run_store_ingest(_wire_stream(spark, root), lake, f"{base}/lake-checkpoint", NOW).awaitTermination()
    ingest.erase_sources(spark, raw, lake, sources).write.parquet(f"{base}/report")
    return stored_texts(spark, raw, lake)


def stored_texts(spark: SparkSession, raw: Store, lake: Store) -> DataFrame:
    """Decoded records of both stores: ``store, language, text, metadata, timestamp``."""
    rows = decode_messages(raw.read(spark).select(F.col("language").alias("folder"), "value"), keep=["folder"])
    columns = ("text", "metadata", "timestamp")
    e = parse_lake_data(F.col("data"))
    return rows.select(F.lit("raw").alias("store"), F.col("folder").alias("language"), *columns).unionByName(
        lake.read(spark).select(F.lit("processed").alias("store"), "language", *(e[c].alias(c) for c in columns)))


def publish_processed_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records sent to the processed topic; the topic read back and parsed."""
    use_utc(spark)
    base = scratch_dir(spark, "processed-topic")
    transport = Transport.files(f"{base}/topics")
    q = ingest.publish_processed(_wire_stream(spark, root), transport, f"{base}/checkpoint", NOW)
    q.awaitTermination()
    topic = read_topics_batch(spark, transport, [ingest.PROCESSED_TOPIC])
    back = decode_messages(topic, keep=["topic", "key"])
    return back.select("topic", "key", "text", "language", "metadata", "timestamp")


def _latest(spark, updates, keys, name):
    """The current rows of an aggregation once everything available is read."""
    base = scratch_dir(spark, name)
    store = monitors.update_store(f"{base}/updates", updates)
    monitors.run_updates(updates, store, f"{base}/checkpoint", NOW).awaitTermination()
    return monitors.latest_rows(store.read(spark), keys).select(*updates.columns)


def _rows(spark, rows, time, name):
    """Rows of a stream, by ``day`` of their time, once everything available is read."""
    base = scratch_dir(spark, name)
    store, dated = monitors.row_store(f"{base}/rows", rows, time)
    monitors.run_rows(dated, store, f"{base}/checkpoint", NOW).awaitTermination()
    return store.read(spark).drop("part")


def windowed_language_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Texts per declared language in one-minute windows of envelope time, as a stream."""
    use_utc(spark)
    counts = monitors.windowed_language_counts(_wire_stream(spark, root))
    return _latest(spark, counts, ["window_start", "language"], "language-windows")


def hot_key_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys that dominate a topic in ten-minute windows of broker time, as a stream."""
    use_utc(spark)
    keys = _wire_stream(spark, root, only_subscribed=False).select(*POSITION, "timestamp", "key")
    return monitors.hot_keys(monitors.key_counts(_rows(spark, keys, "timestamp", "key-windows")))


def ingest_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages, offsets and latency per topic, partition and minute, as a stream."""
    use_utc(spark)
    base = scratch_dir(spark, "ingest-metrics")
    table = monitors.metrics_store(f"{base}/table")
    monitors.run_ingest_metrics(_wire_stream(spark, root), table, f"{base}/checkpoint", NOW).awaitTermination()
    return monitors.ingest_metrics(table.read(spark)).drop("n_late")


def _requests(spark, root, name):
    log = stream_table(spark, root, "prediction_log", PREDICTION_LOG)
    return _rows(spark, log.select("request_id", "requested_at", "model_version", "status_code"), "requested_at", name)


def prediction_error_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows in which a version's server errors pass a fifth of requests."""
    use_utc(spark)
    return monitors.error_alerts(monitors.request_windows(_requests(spark, root, "alert-requests"), "5 minutes"))


def prediction_success_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly success rate and error mix per model version, as a stream."""
    use_utc(spark)
    return monitors.success_rates(monitors.request_windows(_requests(spark, root, "hourly-requests"), "1 hour"))


def running_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Running per-topic totals of records, bytes and corrupt payloads, as a stream."""
    use_utc(spark)
    totals = monitors.running_totals(_wire_stream(spark, root, only_subscribed=False))
    return _latest(spark, totals, ["topic"], "running-totals")


def stream_dedup_retries_job(spark: SparkSession, root: str) -> DataFrame:
    """The stream without producer retries: the first arriving copy of each message."""
    use_utc(spark)
    copies = _wire_stream(spark, root, only_subscribed=False).select(
        *POSITION, "timestamp", "key", stateful.payload_digest().alias("digest"))
    return stateful.kept_rows(stateful.first_copies(_rows(spark, copies, "timestamp", "dedup")))


def late_row_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose envelope time trails the newest one seen before them, as a stream."""
    use_utc(spark)
    base = scratch_dir(spark, "late-rows")
    arrivals, newest = stateful.arrivals_store(f"{base}/arrivals"), stateful.newest_store(f"{base}/newest")
    stateful.run_arrivals(_wire_stream(spark, root), arrivals, newest, f"{base}/checkpoint", NOW).awaitTermination()
    late, on_time = stateful.judge_arrivals(spark, arrivals, newest)
    on_time.write.parquet(f"{base}/on-time")
    return materialize(late, f"{base}/late")


def delivery_wire_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivery reports paired with the records they name, as two streams."""
    use_utc(spark)
    reports = stream_table(spark, root, "delivery_reports", DELIVERY_REPORT).select(
        "attempt_id", *POSITION, "status", "client_id", "sent_at", "acked_at")
    wire = _wire_stream(spark, root, only_subscribed=False).select(*POSITION, "timestamp")
    return stateful.delivery_wire_join(_rows(spark, reports, "acked_at", "reports"),
                                       _rows(spark, wire, "timestamp", "records"))
