"""Reports over the classifier's prediction log.

Each logged row is one text of one request; rows of a request share its time, label,
version, latency and status. Rows logged twice share (request_id, row_idx).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.operators.stats import join_null_safe, nearest_rank_percentiles
from textflow.operators.wire import key_text, once_per_position, utc_day
from textflow.session import cut

DEFAULT_LABEL = "production"


def once_per_row(log: DataFrame) -> DataFrame:
    """One row per (request_id, row_idx): rows logged twice count once."""
    return log.dropDuplicates(["request_id", "row_idx"])


def requests(log: DataFrame) -> DataFrame:
    """One row per request, with its shared fields and its number of distinct rows."""
    return (log.groupBy("request_id")
            .agg(F.first("model_version", ignorenulls=True).alias("model_version"),
                 F.first("version_label", ignorenulls=True).alias("version_label"),
                 F.min("requested_at").alias("requested_at"),
                 F.first("latency_ms", ignorenulls=True).alias("latency_ms"),
                 F.first("status_code", ignorenulls=True).alias("status_code"),
                 F.count_distinct("row_idx").alias("n_rows")))


def resolved_label(label: Column | str = "version_label") -> Column:
    """A request's version label; a missing label means the default label."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(label, F.lit(DEFAULT_LABEL))


def predicted_label(prediction: Column | str = "prediction") -> Column:
    """The string ``label`` field of a prediction JSON object; null for anything else."""
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    v = F.variant_get(F.try_parse_json(prediction), "$.label", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def prediction_metrics_by_version(log: DataFrame) -> DataFrame:
    """Requests, rows, success rate, mean and nearest-rank p95 latency per model version."""
    req = cut(requests(log))
    base = (req.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("n_rows").cast("bigint").alias("n_rows"),
                 (F.count_if(F.col("status_code") == 200) / F.count(F.lit(1))).alias("success_rate"),
                 F.avg("latency_ms").alias("avg_latency_ms")))
    p95 = nearest_rank_percentiles(req, ["model_version"], "latency_ms", [0.95], ["p95_latency_ms"])
    return join_null_safe(base, p95.select("model_version", "p95_latency_ms"), ["model_version"],
                          "left")


# Request size classes (texts per request) for latency reports: upper bounds, inclusive.
SIZE_CLASSES = (1, 8, 32, 64, 128)


def size_class(n: Column) -> Column:
    """``1``, ``2-8``, ``9-32``, ``33-64``, ``65-128`` or ``129+`` texts per request."""
    out, low = None, 1
    for high in SIZE_CLASSES:
        label = F.lit(str(high) if high == low else f"{low}-{high}")
        out = F.when(n <= high, label) if out is None else out.when(n <= high, label)
        low = high + 1
    return out.otherwise(F.lit(f"{low}+"))


def prediction_metrics(log: DataFrame) -> DataFrame:
    """Response time and success rate per model version (see ``prediction_metrics_by_version``)."""
    return prediction_metrics_by_version(log)


def prediction_latency_by_batch_size(log: DataFrame) -> DataFrame:
    """Per model version and request size class: requests, mean and nearest-rank p95
    latency of requests with a latency, to see how batching shapes response time."""
    req = cut(requests(log).withColumn("size_class", size_class(F.col("n_rows"))))
    base = (req.groupBy("model_version", "size_class")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.avg("latency_ms").alias("avg_latency_ms")))
    p95 = nearest_rank_percentiles(req, ["model_version", "size_class"], "latency_ms", [0.95],
                                   ["p95_latency_ms"])
    return join_null_safe(base, p95.select("model_version", "size_class", "p95_latency_ms"),
                          ["model_version", "size_class"], "left")


def prediction_latency_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per resolved label and UTC day of request."""
    req = requests(log).where(F.col("latency_ms").isNotNull())
    p = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (req.groupBy(resolved_label().alias("version_label"), utc_day("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
            .select("version_label", "day", "n", F.col("_p")[0].alias("p50_ms"),
                    F.col("_p")[1].alias("p90_ms"), F.col("_p")[2].alias("p99_ms")))


def unknown_label_requests(log: DataFrame, labels: Mapping[str, int]) -> DataFrame:
    """Requested labels that resolve to no model version (labels match exactly)."""
    req = requests(log).withColumn("version_label", resolved_label())
    return (req.where(~F.col("version_label").isin(list(labels)))
            .groupBy("version_label")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))


def prediction_label_distribution(log: DataFrame) -> DataFrame:
    """Share of each predicted class per model version and UTC day of request."""
    ok = once_per_row(log.where(F.col("status_code") == 200))
    counts = (ok.groupBy("model_version", utc_day("requested_at").alias("day"),
                         predicted_label().alias("predicted"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = Window.partitionBy("model_version", "day")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total))


def staging_production_agreement(log: DataFrame, staging: int = 1, production: int = 2) -> DataFrame:
    """Latest staging and production labels of texts scored by both, and if they agree."""
    ok = once_per_row(log.where((F.col("status_code") == 200) & F.col("text_key").isNotNull()))
    latest = F.struct("requested_at", "request_id", "row_idx", predicted_label().alias("label"))

    def last_of(version: int) -> Column:
        return F.max(F.when(F.col("model_version") == version, latest))

    per_text = (ok.groupBy("text_key")
                .agg(last_of(staging).alias("_s"), last_of(production).alias("_p"))
                .where(F.col("_s").isNotNull() & F.col("_p").isNotNull()))
    v1, v2 = F.col("_s.label"), F.col("_p.label")
    return per_text.select("text_key", v1.alias("label_v1"), v2.alias("label_v2"),
                           F.when(v1.isNotNull() & v2.isNotNull(), v1 == v2).alias("agree"))


def texts_without_prediction(wire: DataFrame, log: DataFrame) -> DataFrame:
    """Keys of wire records that no successful prediction names, with their records."""
    keyed = (once_per_position(wire, ["key"]).where(F.col("key").isNotNull())
             .groupBy(key_text().alias("key")).agg(F.count(F.lit(1)).alias("n_messages")))
    scored = (log.where((F.col("status_code") == 200) & F.col("text_key").isNotNull())
              .select(F.col("text_key").alias("key")).distinct())
    return keyed.join(scored, "key", "left_anti")


def prediction_coverage_by_topic(wire: DataFrame, log: DataFrame) -> DataFrame:
    """Per topic and UTC day of broker time: keyed records, and how many of them have a
    key that some successful prediction names (``coverage`` = their share).

    Records are counted per key before the join, so a key on many records joins once."""
    keyed = (once_per_position(wire.where(F.col("key").isNotNull())
                               .select("topic", "partition", "offset", key_text().alias("k"),
                                       utc_day("timestamp").alias("day")))
             .groupBy("topic", "day", "k").agg(F.count(F.lit(1)).alias("_n")))
    scored = (log.where((F.col("status_code") == 200) & F.col("text_key").isNotNull())
              .select(F.col("text_key").alias("k")).distinct().withColumn("_scored", F.lit(True)))
    flagged = keyed.join(scored, "k", "left")
    return (flagged.groupBy("topic", "day")
            .agg(F.sum("_n").alias("n_keyed"),
                 F.sum(F.when(F.col("_scored"), F.col("_n")).otherwise(0)).alias("n_scored"))
            .withColumn("coverage", F.col("n_scored") / F.col("n_keyed")))


def prediction_vs_declared_category(log: DataFrame, declared: DataFrame) -> DataFrame:
    """Pairs of (declared category, predicted class) over successful predictions and the
    wire records sharing their key; ``declared`` has one row per record with ``key``
    (bytes) and ``declared``.

    Each side is first counted per (key, label); the pair count of a key is the product
    of its two counts, so a hot key never expands into all its pairs.
    """
    preds = (once_per_row(log.where(F.col("status_code") == 200))
             .where(F.col("text_key").isNotNull())
             .groupBy(F.col("text_key").alias("k"), predicted_label().alias("predicted"))
             .agg(F.count(F.lit(1)).alias("_np")))
    decl = (declared.where(F.col("key").isNotNull())
            .groupBy(key_text().alias("k"), "declared")
            .agg(F.count(F.lit(1)).alias("_nw")))
    return (preds.join(decl, "k")
            .groupBy("declared", "predicted")
            .agg(F.sum(F.col("_np") * F.col("_nw")).cast("bigint").alias("n")))


def slow_requests_top_k(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests per model version; ties go to the smaller request id."""
    req = requests(log).where(F.col("latency_ms").isNotNull())
    w = Window.partitionBy("model_version").orderBy(F.col("latency_ms").desc(), F.col("request_id"))
    return (req.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model_version", F.col("rank").cast("int").alias("rank"), "request_id",
                    "latency_ms", "status_code", "n_rows"))


# Reference SQL (DuckDB) for the reports above, over views named after the input tables.

_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, row_idx) * FROM prediction_log),
q AS (SELECT request_id, any_value(model_version) AS model_version,
             any_value(version_label) AS version_label, min(requested_at) AS requested_at,
             any_value(latency_ms) AS latency_ms, any_value(status_code) AS status_code,
             count(*) AS n_rows
      FROM r GROUP BY request_id)
"""

_LABEL_SQL = """CASE WHEN json_valid(prediction)
                  AND json_type(prediction::JSON, '$.label') = 'VARCHAR'
                THEN json_extract_string(prediction, '$.label') END"""

PREDICTION_METRICS_BY_VERSION_SQL = _REQUESTS_SQL + """,
l AS (SELECT model_version, latency_ms,
             row_number() OVER (PARTITION BY model_version ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY model_version) AS n
      FROM q WHERE latency_ms IS NOT NULL),
p AS (SELECT model_version, max(latency_ms) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95
      FROM l GROUP BY model_version)
SELECT q.model_version, count(*) AS n_requests, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE status_code = 200) / count(*) AS success_rate,
       avg(latency_ms) AS avg_latency_ms, any_value(p.p95) AS p95_latency_ms
FROM q LEFT JOIN p ON q.model_version IS NOT DISTINCT FROM p.model_version
GROUP BY q.model_version
"""

UNKNOWN_LABEL_REQUESTS_SQL = _REQUESTS_SQL + """
SELECT coalesce(version_label, 'production') AS version_label, count(*) AS n_requests,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM q
WHERE coalesce(version_label, 'production') NOT IN
      (SELECT label FROM model_versions WHERE label IS NOT NULL)
GROUP BY 1
"""

PREDICTION_LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, row_idx) * FROM prediction_log WHERE status_code = 200),
p AS (SELECT model_version, CAST(requested_at AS DATE) AS day, """ + _LABEL_SQL + """ AS predicted
      FROM r)
SELECT model_version, day, predicted, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, day) AS share
FROM p GROUP BY model_version, day, predicted
"""

STAGING_PRODUCTION_AGREEMENT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, row_idx) * FROM prediction_log
           WHERE status_code = 200 AND text_key IS NOT NULL),
p AS (SELECT text_key, model_version, """ + _LABEL_SQL + """ AS label,
             row_number() OVER (PARTITION BY text_key, model_version
                                ORDER BY requested_at DESC, request_id DESC, row_idx DESC) AS rn
      FROM r WHERE model_version IN (1, 2)),
b AS (SELECT text_key, max(label) FILTER (WHERE model_version = 1) AS label_v1,
             max(label) FILTER (WHERE model_version = 2) AS label_v2,
             count(DISTINCT model_version) AS nv
      FROM p WHERE rn = 1 GROUP BY text_key)
SELECT text_key, label_v1, label_v2,
       CASE WHEN label_v1 IS NOT NULL AND label_v2 IS NOT NULL THEN label_v1 = label_v2 END AS agree
FROM b WHERE nv = 2
"""

TEXTS_WITHOUT_PREDICTION_SQL = """
WITH w AS (SELECT decode(key) AS key, count(DISTINCT (topic, partition, "offset")) AS n_messages
           FROM wire_messages
           WHERE key IS NOT NULL AND topic IN (SELECT topic FROM topic_routes WHERE subscribed)
           GROUP BY 1)
SELECT key, n_messages FROM w
WHERE key NOT IN (SELECT text_key FROM prediction_log
                  WHERE status_code = 200 AND text_key IS NOT NULL)
"""

SLOW_REQUESTS_TOP_K_SQL = _REQUESTS_SQL + """
SELECT model_version,
       CAST(row_number() OVER (PARTITION BY model_version
                               ORDER BY latency_ms DESC, request_id) AS INTEGER) AS rank,
       request_id, latency_ms, status_code, n_rows
FROM q WHERE latency_ms IS NOT NULL QUALIFY rank <= 10
"""

PREDICTION_COVERAGE_SQL = """
WITH w AS (SELECT DISTINCT ON (topic, partition, "offset") topic, decode(key) AS k,
                  CAST(timestamp AS DATE) AS day
           FROM wire_messages WHERE key IS NOT NULL
             AND topic IN (SELECT topic FROM topic_routes WHERE subscribed)),
s AS (SELECT DISTINCT text_key AS k FROM prediction_log WHERE status_code = 200 AND text_key IS NOT NULL)
SELECT topic, day, count(*) AS n_keyed, count(s.k) AS n_scored, count(s.k) / count(*) AS coverage
FROM w LEFT JOIN s USING (k) GROUP BY topic, day
"""


PREDICTION_LATENCY_BY_BATCH_SIZE_SQL = _REQUESTS_SQL + """,
c AS (SELECT *, CASE WHEN n_rows <= 1 THEN '1' WHEN n_rows <= 8 THEN '2-8' WHEN n_rows <= 32 THEN '9-32'
                     WHEN n_rows <= 64 THEN '33-64' WHEN n_rows <= 128 THEN '65-128' ELSE '129+' END
                AS size_class
      FROM q),
l AS (SELECT model_version, size_class, latency_ms,
             row_number() OVER (PARTITION BY model_version, size_class ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY model_version, size_class) AS n
      FROM c WHERE latency_ms IS NOT NULL),
p AS (SELECT model_version, size_class, max(latency_ms) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95
      FROM l GROUP BY ALL)
SELECT c.model_version, c.size_class, count(*) AS n_requests, avg(c.latency_ms) AS avg_latency_ms,
       any_value(p.p95) AS p95_latency_ms
FROM c LEFT JOIN p ON c.model_version IS NOT DISTINCT FROM p.model_version AND c.size_class = p.size_class
GROUP BY c.model_version, c.size_class
"""
