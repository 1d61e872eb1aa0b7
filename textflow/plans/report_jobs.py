"""Jobs over delivery reports, the prediction log, labels and the object version listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.decode import decode_messages
from textflow.operators import delivery as dl
from textflow.operators import labels as lb
from textflow.operators import objects as ob
from textflow.operators import predictions as pr
from textflow.operators.wire import once_per_position
from textflow.plans.common import subscribed, wire_table
from textflow.session import read_table, use_utc
from textflow.sources.config import load_routes, load_version_labels


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# Delivery reports.

def delivery_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Every record position on the topics or in an ok report, with the reports naming it."""
    return dl.delivery_reconciliation(wire_table(spark, root), _t(spark, root, "delivery_reports"))


def failed_sends_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed and timed-out sends per topic, status and error kind."""
    return dl.failed_sends_summary(_t(spark, root, "delivery_reports"))


def ack_latency_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact acknowledgement latency percentiles of successful sends per topic and client."""
    return dl.delivery_ack_latency_percentiles(_t(spark, root, "delivery_reports"))


def timeout_but_stored_job(spark: SparkSession, root: str) -> DataFrame:
    """Timed-out sends whose record still reached the topic, the usual source of duplicates."""
    return dl.timeout_but_stored(_t(spark, root, "delivery_reports"), wire_table(spark, root))


# Prediction log.

def prediction_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests, rows, success rate and latency per model version."""
    return pr.prediction_metrics_by_version(_t(spark, root, "prediction_log"))


def prediction_latency_by_batch_size_job(spark: SparkSession, root: str) -> DataFrame:
    """Latency per model version and request size class, to tune inference batching."""
    return pr.prediction_latency_by_batch_size(_t(spark, root, "prediction_log"))


def prediction_latency_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per version label and day."""
    return pr.prediction_latency_approx(_t(spark, root, "prediction_log"))


def unknown_label_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Version labels that were requested but name no model version."""
    log = _t(spark, root, "prediction_log")
    return pr.unknown_label_requests(log, load_version_labels(spark, root))


def prediction_label_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each predicted class per model version and day, to watch for drift."""
    return pr.prediction_label_distribution(_t(spark, root, "prediction_log"))


def staging_production_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest staging and production labels of texts scored by both versions."""
    labels = load_version_labels(spark, root)
    return pr.staging_production_agreement(_t(spark, root, "prediction_log"),
                                           staging=labels["staging"], production=labels["production"])


def texts_without_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed message keys that never got a successful prediction."""
    routes = load_routes(spark, root)
    return pr.texts_without_prediction(subscribed(wire_table(spark, root), routes),
                                       _t(spark, root, "prediction_log"))


def prediction_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscribed keyed records per topic and day that got a successful prediction."""
    routes = load_routes(spark, root)
    return pr.prediction_coverage_by_topic(subscribed(wire_table(spark, root), routes),
                                           _t(spark, root, "prediction_log"))


def prediction_vs_declared_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted classes against the categories producers declared in metadata."""
    pos = ["topic", "partition", "offset"]
    decoded = decode_messages(wire_table(spark, root).select(*pos, "key", "value"), keep=pos + ["key"])
    declared = once_per_position(decoded.select(*pos, "key", F.col("metadata")["category"].alias("declared")))
    return pr.prediction_vs_declared_category(_t(spark, root, "prediction_log"), declared)


def slow_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest classifier requests per model version."""
    return pr.slow_requests_top_k(_t(spark, root, "prediction_log"))


def trace_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Each message key followed from send attempt through topic to classifier."""
    use_utc(spark)
    return dl.trace_keys(*(_t(spark, root, name) for name in ("delivery_reports", "wire_messages", "prediction_log")))


# Annotator labels.

def label_consensus_job(spark: SparkSession, root: str) -> DataFrame:
    """One settled category per annotated text."""
    return lb.label_consensus(_t(spark, root, "text_labels"))


def annotator_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each annotator agrees with the consensus."""
    return lb.annotator_agreement(_t(spark, root, "text_labels"))


# Object version listing.

def current_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """The objects that currently exist, with their current version."""
    return ob.current_versions(_t(spark, root, "text_objects"))


def read_objects_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Current content of every requested object of the text buckets."""
    versions = _t(spark, root, "text_objects")
    requested = versions.where(F.col("bucket").isin(list(ob.TEXT_BUCKETS)))
    return ob.read_objects_by_key(versions, requested)


def list_objects_by_prefix_job(spark: SparkSession, root: str, bucket: str = "raw-bucket",
                               prefix: str = "raw/fr/") -> DataFrame:
    """Every current key of a bucket that starts with a prefix."""
    return ob.list_current_by_prefix(_t(spark, root, "text_objects"), bucket, prefix)


def key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Object keys that break the storage layout."""
    return ob.key_violations(_t(spark, root, "text_objects"))


def content_checksums_job(spark: SparkSession, root: str) -> DataFrame:
    """MD5, byte count, size check and UTF-8 validity of each current object."""
    return ob.content_checksums(_t(spark, root, "text_objects"))


def storage_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Current objects and bytes per bucket and language folder, with subtotals."""
    return ob.storage_usage(_t(spark, root, "text_objects"))


def storage_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Versions, bytes and deletions per bucket and day, with a running total."""
    return ob.storage_growth_by_day(_t(spark, root, "text_objects"))
