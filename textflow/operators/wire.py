"""Reports over landed wire records: positions, keys, payload sizes and headers.

A record's position is (topic, partition, offset). Rows sharing a position are copies of
one record (a landing file copied twice), so most reports first keep one row per
position. That dedup shuffles on the position, which spreads evenly even when one
message key or one topic partition holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]

# Offsets are processed in blocks of this many, so no window ever spans a whole
# topic partition (one partition may hold a large share of a hot key's records).
OFFSET_BLOCK = 1 << 20


def once_per_position(wire: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), pruned to ``cols`` before the shuffle.

    Copies of a record are identical, so reports derive their small columns first and
    dedup those: the shuffle then carries a few values per record, not the payload.
    """
    if cols is not None:
        wire = wire.select(*dict.fromkeys(POSITION + cols))
    return wire.dropDuplicates(POSITION)


def key_text(key: Column | str = "key") -> Column:
    """A message key read as UTF-8 text (invalid bytes become U+FFFD)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(key.cast("string"))


def exact_replayed_rows(wire: DataFrame) -> DataFrame:
    """Positions held by two or more rows, and whether those rows are identical.

    Each row is reduced to a SHA-256 of all its columns (nulls included) before the
    shuffle; the rows of a position are identical when their smallest and largest
    digests agree.
    """
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in wire.columns]), exact), 256)
    return (wire.select(*POSITION, digest.alias("_h")).groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
            .where(F.col("n_rows") >= 2)
            .select(*POSITION, "n_rows", (F.col("_lo") == F.col("_hi")).alias("all_equal")))


def offset_gaps(wire: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each topic partition.

    Gaps inside a block of offsets come from a window over that block; gaps across
    blocks come from a window over per-block minima and maxima, which is small.
    """
    part = ["topic", "partition"]
    d = (wire.select(*POSITION).distinct()
         .withColumn("_block", F.floor(F.col("offset") / block)))
    inner_w = Window.partitionBy(*part, "_block").orderBy("offset")
    inner = (d.withColumn("_next", F.lead("offset").over(inner_w))
             .select(*part, F.col("offset").alias("a"), F.col("_next").alias("b")))
    blocks = d.groupBy(*part, "_block").agg(F.min("offset").alias("_lo"),
                                            F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy(*part).orderBy("_block")
    across = (blocks.withColumn("_next", F.lead("_lo").over(outer_w))
              .select(*part, F.col("_hi").alias("a"), F.col("_next").alias("b")))
    pairs = inner.unionByName(across).where(F.col("b") > F.col("a") + 1)
    return pairs.select(*part, (F.col("a") + 1).alias("gap_start"),
                        (F.col("b") - 1).alias("gap_end"),
                        (F.col("b") - F.col("a") - 1).alias("n_missing"))


def partition_skew(wire: DataFrame) -> DataFrame:
    """Spread of records over each topic's partitions and the hottest key's share.

    Counts per (topic, partition, key) are combined map-side, so a key that holds a
    large share of a partition costs one counter, not a shuffle of its rows.
    """
    d = once_per_position(wire, ["key"])
    per_key = d.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    # Smallest (-count, key) is the key with most rows; ties go to the smaller key bytes.
    best = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), "key")))
    parts = (per_key.groupBy("topic", "partition")
             .agg(F.sum("n").cast("bigint").alias("n_rows"), best.alias("_best"),
                  F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0))
                  .cast("bigint").alias("n_null_keys")))
    topic_w = Window.partitionBy("topic")
    return parts.select(
        "topic", "partition", "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(topic_w)).alias("topic_share"),
        key_text(F.col("_best.key")).alias("top_key"),
        F.coalesce(-F.col("_best.neg") / F.col("n_rows"), F.lit(0.0)).alias("top_key_share"),
        "n_null_keys")


def top_message_keys(wire: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most records; ties go to the smaller key."""
    d = once_per_position(wire, ["key"]).where(F.col("key").isNotNull())
    counts = (d.select("topic", key_text().alias("key"))
              .groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_distinct("topic").alias("n_topics")))
    w = Window.orderBy(F.col("n_rows").desc(), F.col("key").asc())
    top = counts.orderBy(F.col("n_rows").desc(), F.col("key").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "n_rows", "n_topics")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def distinct_keys_approx(wire: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per topic and UTC day, plus exact rows."""
    return (wire.where(F.col("key").isNotNull())
            .groupBy("topic", utc_day("timestamp").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).alias("approx_keys"),
                 F.count(F.lit(1)).alias("n_rows")))


MIB = 1 << 20


def message_size_report(wire: DataFrame) -> DataFrame:
    """Payload size profile per topic: nulls, empties, mean and largest, over 1 MiB."""
    sized = wire.select(*POSITION, F.octet_length("value").alias("n"))
    return (once_per_position(sized)
            .select("topic", "n")
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("n").isNull()).alias("n_null"),
                 F.count_if(F.col("n") == 0).alias("n_empty"),
                 F.avg("n").alias("avg_bytes"),
                 F.max("n").cast("bigint").alias("max_bytes"),
                 F.count_if(F.col("n") > MIB).alias("n_over_1mib")))


def header_value(name: str, headers: Column | str = "headers") -> Column:
    """UTF-8 value of the first header whose key is exactly ``name``; null if none."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    first = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))
    return F.make_valid_utf8(first["value"].cast("string"))


def client_volume_by_topic(wire: DataFrame) -> DataFrame:
    """Records per producing client (the ``client`` header) and topic, with time span."""
    clients = wire.select(*POSITION, header_value("client").alias("client"), "timestamp")
    return (once_per_position(clients)
            .select("topic", "client", "timestamp")
            .groupBy("topic", "client")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at")))


def producer_retry_duplicates(wire: DataFrame) -> DataFrame:
    """Records delivered more than once: same topic, key and payload at several positions.

    Payloads are grouped by their SHA-256 and length rather than shuffled whole.
    """
    hashed = (wire.where(F.col("key").isNotNull() & F.col("value").isNotNull())
              .select(*POSITION, "key", F.sha2("value", 256).alias("_h"),
                      F.octet_length("value").alias("value_bytes"), "timestamp"))
    d = once_per_position(hashed)
    return (d.groupBy("topic", "key", "_h", "value_bytes")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("offset").alias("first_offset"),
                 F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
            .where(F.col("n_copies") >= 2)
            .select("topic", key_text().alias("key"), F.col("value_bytes").cast("int"),
                    "n_copies", "first_offset", "first_at", "last_at"))


# Reference SQL (DuckDB) for the reports above, over views named after the input tables.

EXACT_REPLAYED_ROWS_SQL = """
SELECT topic, partition, "offset", count(*) AS n_rows,
       count(DISTINCT (key, value, topic, partition, "offset", timestamp, timestampType,
                       headers)) = 1 AS all_equal
FROM wire_messages
GROUP BY topic, partition, "offset"
HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM wire_messages),
n AS (SELECT topic, partition, "offset" AS a,
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS b
      FROM d)
SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS n_missing
FROM n WHERE b > a + 1
"""

PARTITION_SKEW_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key
           FROM wire_messages),
k AS (SELECT topic, partition, key, count(*) AS n FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, partition
                                   ORDER BY (key IS NULL), n DESC, key) AS rk
      FROM k),
p AS (SELECT topic, partition, sum(n) AS n_rows,
             coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS n_null_keys,
             max(CASE WHEN rk = 1 AND key IS NOT NULL THEN decode(key) END) AS top_key,
             max(CASE WHEN rk = 1 AND key IS NOT NULL THEN n END) AS top_n
      FROM r GROUP BY ALL)
SELECT topic, partition, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY topic) AS topic_share,
       top_key, coalesce(top_n / n_rows, 0.0) AS top_key_share,
       CAST(n_null_keys AS BIGINT) AS n_null_keys
FROM p
"""

TOP_MESSAGE_KEYS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key FROM wire_messages),
k AS (SELECT decode(key) AS key, count(*) AS n_rows, count(DISTINCT topic) AS n_topics
      FROM d WHERE key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, key) AS INTEGER) AS rank,
       key, n_rows, n_topics
FROM k QUALIFY rank <= 20
"""

MESSAGE_SIZE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, octet_length(value) AS n
           FROM wire_messages)
SELECT topic, count(*) AS n_rows, count(*) FILTER (WHERE n IS NULL) AS n_null,
       count(*) FILTER (WHERE n = 0) AS n_empty, avg(n) AS avg_bytes,
       CAST(max(n) AS BIGINT) AS max_bytes, count(*) FILTER (WHERE n > 1048576) AS n_over_1mib
FROM d GROUP BY topic
"""

CLIENT_VOLUME_BY_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, headers, timestamp
           FROM wire_messages)
SELECT topic, decode(list_filter(headers, lambda h: h.key = 'client')[1].value) AS client,
       count(*) AS n_rows, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM d GROUP BY ALL
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM wire_messages
           WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT topic, decode(key) AS key, CAST(octet_length(value) AS INTEGER) AS value_bytes,
       count(*) AS n_copies, min("offset") AS first_offset, min(timestamp) AS first_at,
       max(timestamp) AS last_at
FROM d GROUP BY topic, key, value HAVING count(*) >= 2
"""

DISTINCT_KEYS_EXACT_SQL = """
SELECT topic, CAST(timestamp AS DATE) AS day, count(DISTINCT key) AS approx_keys,
       count(*) AS n_rows
FROM wire_messages WHERE key IS NOT NULL GROUP BY ALL
"""
