"""Reports over the bucket version listing: current objects, keys, checksums and usage.

A listing row is one version of one (bucket, key). The newest version by
``last_modified`` (ties: greatest ``version_id``) is current; a current delete marker
means the key does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_BUCKETS = ("raw-bucket", "processed-bucket")
# Key prefix each text bucket's objects must start with.
ZONE_PREFIX = {"raw-bucket": "raw/", "processed-bucket": "processed/"}

_VERSION_FIELDS = ["last_modified", "version_id", "is_delete_marker", "size"]


def current_versions(versions: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per existing (bucket, key) with its current version and version count.

    The newest version is picked by a max over (last_modified, version_id, ...), which
    Spark combines map-side: a key with many versions never gathers them in one place.
    Only then is its content fetched, by a join that hashes the narrow side, so object
    bytes are neither compared nor sorted; without ``with_content`` they are never read.
    """
    newest = F.max(F.struct(*_VERSION_FIELDS))
    per_key = (versions.groupBy("bucket", "key")
               .agg(newest.alias("_v"), F.count(F.lit(1)).alias("n_versions")))
    current = (per_key.where(~F.col("_v.is_delete_marker"))
               .select("bucket", "key", F.col("_v.version_id").alias("version_id"),
                       F.col("_v.last_modified").alias("last_modified"), F.col("_v.size").alias("size"), "n_versions"))
    columns = ["bucket", "key", "version_id", "last_modified", "size"]
    if not with_content:
        return current.select(*columns, F.lit(None).cast("binary").alias("content"), "n_versions")
    content = versions.select("bucket", "key", "version_id", "content")
    return content.join(current.hint("shuffle_hash"), ["bucket", "key", "version_id"]).select(
        *columns, "content", "n_versions")


def content_text(content: Column | str = "content") -> Column:
    """Object bytes decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    content = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(content.cast("string"))


def read_objects_by_key(versions: DataFrame, requested: DataFrame) -> DataFrame:
    """Current content of each requested (bucket, key); missing keys are reported."""
    cur = current_versions(versions).select("bucket", "key", "size", "content", F.lit(True).alias("exists"))
    return (requested.select("bucket", "key").distinct().join(cur, ["bucket", "key"], "left")
            .select("bucket", "key", F.coalesce("exists", F.lit(False)).alias("found"),
                    content_text().alias("content_text"), "size"))


def list_current_by_prefix(versions: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Every existing key of ``bucket`` starting with ``prefix`` (byte-wise, case-sensitive)."""
    listed = versions.where((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
    return current_versions(listed, with_content=False).select("key", "size", "last_modified")


def key_violations(versions: DataFrame) -> DataFrame:
    """Keys of the text buckets that break the layout, one row per (bucket, key, kind)."""
    keys = versions.where(F.col("bucket").isin(list(TEXT_BUCKETS))).select("bucket", "key").distinct()
    segments = F.split("key", "/")
    last = F.element_at(segments, -1)
    prefix = F.try_element_at(F.create_map(*[F.lit(x) for kv in ZONE_PREFIX.items() for x in kv]),
                              F.col("bucket"))
    kinds = F.array(
        F.when(F.array_contains(segments, ".."), F.lit("escapes_zone")),
        F.when(last.startswith("_") | last.startswith("."), F.lit("hidden_name")),
        F.when(~F.col("key").startswith(prefix), F.lit("missing_zone_prefix")),
        F.when(F.instr("key", " ") > 0, F.lit("blank_in_name")))
    flagged = keys.select("bucket", "key", F.explode(F.array_compact(kinds)).alias("kind"))
    exists = current_versions(versions, with_content=False).select("bucket", "key", F.lit(True).alias("exists"))
    return (flagged.join(exists, ["bucket", "key"], "left")
            .select("bucket", "key", "kind", F.coalesce("exists", F.lit(False)).alias("exists")))


def content_checksums(versions: DataFrame) -> DataFrame:
    """MD5, byte count, size check and UTF-8 validity of each current object."""
    cur = current_versions(versions)
    n = F.octet_length("content")
    return cur.select("bucket", "key", F.md5("content").alias("md5"), n.cast("bigint").alias("n_bytes"),
                      F.coalesce(F.col("size") == n, F.lit(False)).alias("size_matches"),
                      F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(True))
                      .alias("valid_utf8"))


def zone_language(key: Column | str = "key") -> Column:
    """First folder of a key after its zone prefix; null when no folder remains."""
    key = F.col(key) if isinstance(key, str) else key
    rest = F.regexp_replace(key, r"^(raw|processed)/", "")
    return F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))


def storage_usage(versions: DataFrame) -> DataFrame:
    """Current objects and bytes per bucket and language folder, with subtotals."""
    cur = current_versions(versions, with_content=False).select("bucket", zone_language().alias("language"), "size")
    g = (cur.rollup("bucket", "language")
         .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_objects"),
              F.sum("size").cast("bigint").alias("total_bytes")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "bucket", "language", "n_objects", "total_bytes")


def zone_storage_usage(listing: DataFrame, zone: str) -> DataFrame:
    """Objects and bytes per language folder of one zone's listing (``key``, ``size``),
    as ``list_objects`` returns it, with a zone total."""
    rows = listing.select(F.lit(zone).alias("bucket"), zone_language().alias("language"), "size")
    g = (rows.rollup("bucket", "language")
         .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_objects"),
              F.sum("size").cast("bigint").alias("total_bytes")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return g.where(F.col("_g") < 3).select(level.cast("int").alias("level"), "bucket", "language",
                                           "n_objects", "total_bytes")


def storage_growth_by_day(versions: DataFrame) -> DataFrame:
    """Versions written, bytes added and deletions per bucket and UTC day, with a running total."""
    live = ~F.col("is_delete_marker")
    daily = (versions.groupBy("bucket", F.to_date("last_modified").alias("day"))
             .agg(F.count_if(live).alias("n_versions"),
                  F.coalesce(F.sum(F.when(live, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes_added"),
                  F.count_if(F.col("is_delete_marker")).alias("n_deletes")))
    w = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_bytes_added", F.sum("bytes_added").over(w).cast("bigint"))


# Reference SQL (DuckDB) for the reports above, over a view of the version listing.

_CURRENT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY bucket, key
                                        ORDER BY last_modified DESC, version_id DESC) AS rn,
                  count(*) OVER (PARTITION BY bucket, key) AS n_versions
           FROM text_objects),
cur AS (SELECT bucket, key, version_id, last_modified, size, content, n_versions
        FROM r WHERE rn = 1 AND NOT is_delete_marker)
"""

OBJECT_CURRENT_VERSIONS_SQL = _CURRENT_SQL + "SELECT * FROM cur"

LIST_OBJECTS_BY_PREFIX_SQL = _CURRENT_SQL + """
SELECT key, size, last_modified FROM cur
WHERE bucket = 'raw-bucket' AND starts_with(key, 'raw/fr/')
"""

OBJECT_KEY_VIOLATIONS_SQL = _CURRENT_SQL + """,
k AS (SELECT DISTINCT bucket, key FROM text_objects
      WHERE bucket IN ('raw-bucket', 'processed-bucket')),
f AS (SELECT bucket, key, 'escapes_zone' AS kind FROM k
      WHERE list_contains(string_split(key, '/'), '..')
      UNION ALL
      SELECT bucket, key, 'hidden_name' FROM k
      WHERE string_split(key, '/')[-1] LIKE '\\_%' ESCAPE '\\'
         OR string_split(key, '/')[-1] LIKE '.%'
      UNION ALL
      SELECT bucket, key, 'missing_zone_prefix' FROM k
      WHERE NOT starts_with(key, CASE bucket WHEN 'raw-bucket' THEN 'raw/' ELSE 'processed/' END)
      UNION ALL
      SELECT bucket, key, 'blank_in_name' FROM k WHERE strpos(key, ' ') > 0)
SELECT f.bucket, f.key, f.kind, cur.key IS NOT NULL AS exists
FROM f LEFT JOIN cur USING (bucket, key)
"""

STORAGE_USAGE_SQL = _CURRENT_SQL + """,
l AS (SELECT bucket, size,
             CASE WHEN strpos(regexp_replace(key, '^(raw|processed)/', ''), '/') > 0
                  THEN split_part(regexp_replace(key, '^(raw|processed)/', ''), '/', 1) END
               AS language
      FROM cur)
SELECT CAST(CASE GROUPING(bucket, language) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS level,
       bucket, language, count(*) AS n_objects, CAST(sum(size) AS BIGINT) AS total_bytes
FROM l GROUP BY ROLLUP (bucket, language)
"""

STORAGE_GROWTH_SQL = """
WITH d AS (SELECT bucket, CAST(last_modified AS DATE) AS day,
                  count(*) FILTER (WHERE NOT is_delete_marker) AS n_versions,
                  CAST(coalesce(sum(size) FILTER (WHERE NOT is_delete_marker), 0) AS BIGINT)
                    AS bytes_added,
                  count(*) FILTER (WHERE is_delete_marker) AS n_deletes
           FROM text_objects GROUP BY ALL)
SELECT *, CAST(sum(bytes_added) OVER (PARTITION BY bucket ORDER BY day) AS BIGINT)
          AS cum_bytes_added
FROM d
"""
