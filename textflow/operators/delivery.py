"""Producer delivery reports reconciled against the records on the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.operators.stats import nearest_rank_percentiles
from textflow.operators.wire import POSITION, key_text
from textflow.session import cut


def once_per_attempt(reports: DataFrame) -> DataFrame:
    """Reports logged twice share an attempt id; keep one row per attempt."""
    return reports.dropDuplicates(["attempt_id"])


def delivery_reconciliation(wire: DataFrame, reports: DataFrame) -> DataFrame:
    """Every position found on a topic or in an ok report, with its report count.

    Both sides are reduced to one row per position before they are added up. Reports
    without a partition or offset form positions of their own, which no record has.
    """
    on_wire = wire.select(*POSITION).distinct().select(*POSITION, F.lit(True).alias("in_wire"), F.lit(0).alias("n_reports"))
    ok = (once_per_attempt(reports.where(F.col("status") == "ok"))
          .groupBy(*POSITION).agg(F.lit(False).alias("in_wire"), F.count(F.lit(1)).alias("n_reports")))
    return (on_wire.union(ok).groupBy(*POSITION)
            .agg(F.max("in_wire").alias("in_wire"), F.sum("n_reports").cast("bigint").alias("n_reports")))


def error_kind() -> F.Column:
    """Error text before its first colon, trimmed; the whole error when it has none."""
    err = F.col("error")
    return F.when(F.instr(err, ":") > 0, F.trim(F.substring_index(err, ":", 1))).otherwise(err)


def failed_sends_summary(reports: DataFrame) -> DataFrame:
    """Failed and timed-out sends per topic, status and error kind."""
    failed = once_per_attempt(reports.where(F.col("status") != "ok"))
    return (failed.groupBy("topic", "status", error_kind().alias("error_kind"))
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("key").alias("n_keys"),
                 F.sum("value_bytes").cast("bigint").alias("total_bytes")))


def ack_latency_ms() -> F.Column:
    """Acknowledgement latency of a send in milliseconds, microseconds kept."""
    return (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / 1000.0


def delivery_ack_latency_percentiles(reports: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 and the maximum ack latency per topic and client."""
    ok = once_per_attempt(reports.where((F.col("status") == "ok") & F.col("sent_at").isNotNull()
                                        & F.col("acked_at").isNotNull()))
    lat = cut(ok.select("topic", "client_id", ack_latency_ms().alias("ms")))
    pct = nearest_rank_percentiles(lat, ["topic", "client_id"], "ms", [0.5, 0.95, 0.99],
                                   ["p50_ms", "p95_ms", "p99_ms"])
    mx = lat.groupBy("topic", "client_id").agg(F.max("ms").alias("max_ms"))
    return pct.join(mx, ["topic", "client_id"]).select(
        "topic", "client_id", F.col("n").cast("bigint").alias("n"), "p50_ms", "p95_ms",
        "p99_ms", "max_ms")


def timeout_but_stored(reports: DataFrame, wire: DataFrame) -> DataFrame:
    """Timed-out sends whose record still reached the topic, with the stored copies.

    The stored count depends only on (topic, key), so the wire side is reduced to one
    row per (topic, key) first; a hot key costs one row, not one row per copy.
    """
    timeouts = (once_per_attempt(reports.where((F.col("status") == "timeout")
                                               & F.col("key").isNotNull()))
                .select("attempt_id", "topic", "key"))
    stored = (wire.where(F.col("key").isNotNull())
              .select("topic", key_text().alias("key"), "partition", "offset")
              .groupBy("topic", "key")
              .agg(F.count_distinct("partition", "offset").alias("n_stored")))
    return timeouts.join(stored, ["topic", "key"]).select("attempt_id", "topic", "key", "n_stored")


def trace_keys(reports: DataFrame, wire: DataFrame, predictions: DataFrame) -> DataFrame:
    """How far each message key got: send attempts, records on the topics, and successful
    scores, with the earliest time of each; 0 and null where there is nothing.

    Repeated rows count once. The three logs are stacked and counted in one aggregation
    that Spark combines map-side, so a key that many messages share needs no join.
    """
    stage = lambda rows, name, key, time, reached=F.lit(True): rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.when(reached, name).alias("stage"), F.col(time).alias("time"))
    events = stage(once_per_attempt(reports.select("attempt_id", "key", "sent_at")), "sent", "key", "sent_at").unionByName(
        stage(wire.select(*POSITION, key_text().alias("key"), "timestamp").dropDuplicates(POSITION), "stored", "key",
              "timestamp")).unionByName(
        stage(predictions.select("request_id", "row_idx", "text_key", "requested_at", "status_code")
              .dropDuplicates(["request_id", "row_idx"]), "scored", "text_key", "requested_at", F.col("status_code") == 200))
    count = lambda name: F.count_if(F.coalesce(F.col("stage") == name, F.lit(False)))
    first = lambda name: F.min(F.when(F.col("stage") == name, F.col("time")))
    return events.groupBy("key").agg(
        count("sent").alias("n_attempts"), first("sent").alias("first_sent_at"),
        count("stored").alias("n_records"), first("stored").alias("first_stored_at"),
        count("scored").alias("n_scored"), first("scored").alias("first_scored_at"))


# Reference SQL (DuckDB) for the reports above, over views named after the input tables.

DELIVERY_RECONCILIATION_SQL = """
WITH w AS (SELECT DISTINCT topic, partition, "offset" FROM wire_messages),
r AS (SELECT topic, partition, "offset", count(DISTINCT attempt_id) AS n
      FROM delivery_reports
      WHERE status = 'ok' GROUP BY ALL)
SELECT coalesce(w.topic, r.topic) AS topic, coalesce(w.partition, r.partition) AS partition,
       coalesce(w."offset", r."offset") AS "offset", w.topic IS NOT NULL AS in_wire,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_reports
FROM w FULL JOIN r ON w.topic = r.topic AND w.partition = r.partition AND w."offset" = r."offset"
"""

FAILED_SENDS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (attempt_id) * FROM delivery_reports WHERE status <> 'ok')
SELECT topic, status,
       CASE WHEN strpos(error, ':') > 0 THEN trim(split_part(error, ':', 1)) ELSE error END
         AS error_kind,
       count(*) AS n_attempts, count(DISTINCT key) AS n_keys,
       CAST(sum(value_bytes) AS BIGINT) AS total_bytes
FROM d GROUP BY ALL
"""

ACK_LATENCY_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT ON (attempt_id) topic, client_id,
                  (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 AS ms
           FROM delivery_reports
           WHERE status = 'ok' AND sent_at IS NOT NULL AND acked_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, client_id ORDER BY ms) AS rn,
             count(*) OVER (PARTITION BY topic, client_id) AS n
      FROM d)
SELECT topic, client_id, CAST(any_value(n) AS BIGINT) AS n,
       max(ms) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_ms,
       max(ms) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_ms,
       max(ms) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99_ms,
       max(ms) AS max_ms
FROM r GROUP BY ALL
"""

TIMEOUT_BUT_STORED_SQL = """
WITH t AS (SELECT DISTINCT ON (attempt_id) attempt_id, topic, key FROM delivery_reports
           WHERE status = 'timeout' AND key IS NOT NULL),
s AS (SELECT topic, decode(key) AS key, count(DISTINCT (partition, "offset")) AS n_stored
      FROM wire_messages WHERE key IS NOT NULL GROUP BY ALL)
SELECT t.attempt_id, t.topic, t.key, s.n_stored FROM t JOIN s USING (topic, key)
"""

TRACE_KEYS_SQL = """
WITH e AS (SELECT DISTINCT ON (attempt_id) key, 'sent' AS stage, sent_at AS time FROM delivery_reports
           UNION ALL
           SELECT DISTINCT ON (topic, partition, "offset") decode(key), 'stored', timestamp FROM wire_messages
           UNION ALL
           SELECT DISTINCT ON (request_id, row_idx) text_key, CASE WHEN status_code = 200 THEN 'scored' END, requested_at
           FROM prediction_log)
SELECT key, count(*) FILTER (stage = 'sent') AS n_attempts, min(time) FILTER (stage = 'sent') AS first_sent_at,
       count(*) FILTER (stage = 'stored') AS n_records, min(time) FILTER (stage = 'stored') AS first_stored_at,
       count(*) FILTER (stage = 'scored') AS n_scored, min(time) FILTER (stage = 'scored') AS first_scored_at
FROM e WHERE key IS NOT NULL GROUP BY key
"""
