"""Jobs over the landed wire records: decoding, validation, formats, keys and lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.decode import decode_messages
from textflow.functions.records import pack_records, stamp_batch
from textflow.operators import envelopes as env
from textflow.operators import wire as w
from textflow.plans.common import materialize, subscribed, wire_table
from textflow.session import scratch_dir, use_utc
from textflow.sources.config import load_routes
from textflow.sources.lake import write_fresh_lake


def decode_wire_job(spark: SparkSession, root: str) -> DataFrame:
    """Every wire record as a typed envelope row, one row out per row in."""
    use_utc(spark)
    return decode_messages(wire_table(spark, root))


def validate_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules each record breaks; invalid records also go to a quarantine table."""
    use_utc(spark)
    routes = load_routes(spark, root)
    result = env.validate_envelopes(wire_table(spark, root), routes.languages, routes.topic_language)
    out = scratch_dir(spark, "validated")
    checked = materialize(result, f"{out}/all")
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return checked


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable payloads with a reason, in their own folder; readable rows go on."""
    use_utc(spark)
    readable, quarantine = env.split_quarantine(wire_table(spark, root))
    out = scratch_dir(spark, "quarantine")
    kept = materialize(quarantine, f"{out}/quarantine")
    envelopes = readable.select("text", "language", "metadata", F.col("event_time").alias("timestamp"))
    write_fresh_lake(stamp_batch(pack_records(envelopes)), f"{out}/lake")
    return kept


def rejected_language_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and declared language, and whether the routes accept it."""
    use_utc(spark)
    routes = load_routes(spark, root)
    return env.rejected_language_counts(wire_table(spark, root), routes.languages)


def language_topic_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose valid language differs from their topic's language."""
    use_utc(spark)
    routes = load_routes(spark, root)
    return env.language_topic_mismatch(wire_table(spark, root), routes.languages,
                                       routes.topic_language)


def timestamp_format_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Which time layouts producers put in envelopes, per topic."""
    use_utc(spark)
    return env.timestamp_format_audit(wire_table(spark, root))


def text_length_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Length profile of subscribed texts per declared language."""
    use_utc(spark)
    routes = load_routes(spark, root)
    return env.text_length_stats_by_language(subscribed(wire_table(spark, root), routes))


def exact_duplicate_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records carrying the same normalised text."""
    use_utc(spark)
    return env.exact_duplicate_texts(wire_table(spark, root))


def metadata_key_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Metadata keys producers send, how often, and how varied their values are."""
    use_utc(spark)
    return env.metadata_key_inventory(wire_table(spark, root))


def source_volume_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Records by language and source, with subtotals and a total."""
    use_utc(spark)
    routes = load_routes(spark, root)
    return env.source_volume_rollup(subscribed(wire_table(spark, root), routes))


def source_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of each metadata source."""
    use_utc(spark)
    return env.source_sessions(wire_table(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Records that reached the broker over an hour after their envelope time."""
    use_utc(spark)
    return env.late_arrivals(wire_table(spark, root))


def producer_lag_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Producer-to-broker lag per topic and hour."""
    use_utc(spark)
    return env.producer_lag_by_hour(wire_table(spark, root))


def producer_lag_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate producer-to-broker lag percentiles per topic."""
    use_utc(spark)
    return env.producer_lag_approx(wire_table(spark, root))


def daily_ingest_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingest quality per topic: volume, keys, invalid, unreadable, retries, late."""
    use_utc(spark)
    routes = load_routes(spark, root)
    return env.daily_ingest_quality_report(wire_table(spark, root), routes.languages,
                                           routes.topic_language)


def exact_replayed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Record positions landed more than once, and whether the copies are identical."""
    use_utc(spark)
    return w.exact_replayed_rows(wire_table(spark, root))


def offset_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges within each topic partition."""
    use_utc(spark)
    return w.offset_gaps(wire_table(spark, root))


def partition_skew_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread of records over partitions and the hottest key's share of each."""
    use_utc(spark)
    return w.partition_skew(wire_table(spark, root))


def top_message_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty keys that carry the most records."""
    use_utc(spark)
    return w.top_message_keys(wire_table(spark, root))


def distinct_keys_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys per topic and day."""
    use_utc(spark)
    return w.distinct_keys_approx(wire_table(spark, root))


def message_size_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Payload size profile per topic."""
    use_utc(spark)
    return w.message_size_report(wire_table(spark, root))


def client_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Records per producing client and topic."""
    use_utc(spark)
    return w.client_volume_by_topic(wire_table(spark, root))


def producer_retry_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once by producer retries."""
    use_utc(spark)
    return w.producer_retry_duplicates(wire_table(spark, root))


def heavy_hitter_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate twenty most frequent words per topic, from bounded-size summaries."""
    use_utc(spark)
    return env.heavy_hitter_tokens(wire_table(spark, root))
