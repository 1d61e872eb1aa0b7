"""Jobs that write: text objects, lake exports and rewrites, and publishing to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.decode import decode_messages
from textflow.functions.envelope import (
    assign_message_key, build_envelope, encode_messages, route_by_language, validate_language,
)
from textflow.operators import lake as lk
from textflow.plans.common import materialize
from textflow.session import land, read_table, scratch_dir, use_utc
from textflow.sources import objects as zones
from textflow.sources.config import load_routes
from textflow.sources.lake import read_lake
from textflow.sources.topics import Transport, publish_messages, read_topics_batch


def document_objects(documents: DataFrame) -> DataFrame:
    """Documents as text objects keyed ``<lang>/<doc_id>.txt`` (no key without a language)."""
    key = F.when(F.col("lang").isNotNull(), F.concat("lang", F.lit("/"), F.col("doc_id").cast("string"),
                                                     F.lit(".txt")))
    return documents.select(key.alias("key"), "text")


def listing_as_text(spark: SparkSession, zone: str) -> DataFrame:
    """A zone's objects with content decoded as UTF-8 (invalid bytes replaced)."""
    objs = zones.list_objects(spark, zone, content=True)
    return objs.select("key", F.make_valid_utf8(F.col("content").cast("string")).alias("content"), "size")


def write_text_objects_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document stored as one UTF-8 object in the raw zone; the zone listed after.

    Rejected rows (no text or language, keys escaping the zone, keys given twice) go to a
    side table with their reason.
    """
    use_utc(spark)
    base = scratch_dir(spark, "objects")
    rejected = zones.write_text_objects(document_objects(read_table(spark, root, "documents")),
                                        {"raw": f"{base}/raw", "processed": f"{base}/processed"})
    rejected.write.parquet(f"{base}/rejected")
    return listing_as_text(spark, f"{base}/raw")


def export_keys(envelopes: DataFrame, languages=lk.DEFAULT_LANGUAGES) -> DataFrame:
    """Distinct (language, text) pairs as content-addressed keys, with their lake rows."""
    texts = envelopes.where(F.col("language").isin(list(languages)) & F.col("text").isNotNull())
    key = F.concat(F.lit("processed/"), F.col("language"), F.lit("/"), F.sha2("text", 256), F.lit(".txt"))
    return (texts.groupBy(key.alias("key"))
            .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("n_records")))


def export_lake_to_objects(envelopes: DataFrame, zone: str) -> DataFrame:
    """Write each distinct lake text to the processed zone once; returns the per-key counts.

    Keys are content hashes, so an existing key already holds the same text: only keys
    missing from the zone are written, and a rerun writes nothing new. The keys are kept in
    a table, with the texts still to write, so the lake is parsed and grouped once.
    """
    spark = envelopes.sparkSession
    present = zones.list_objects(spark, zone, prefix="processed/").select("key", F.lit(True).alias("present"))
    new_text = F.when(F.col("present").isNull(), F.col("text"))
    wanted = land(export_keys(envelopes).join(present, "key", "left")
                  .select("key", new_text.alias("new_text"), "n_records"), "export-keys")
    new = wanted.where(F.col("new_text").isNotNull())
    zones.write_objects(new.select("key", F.encode("new_text", "UTF-8").alias("content")), zone)
    return wanted.select("key", "n_records")


def export_lake_to_objects_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct lake text written once to the processed zone; the zone listed after,
    with the lake rows per key."""
    use_utc(spark)
    base = scratch_dir(spark, "export")
    envelopes = lk.read_lake_envelopes(read_table(spark, root, "lake_records"))
    counts = export_lake_to_objects(envelopes, f"{base}/processed-bucket")
    counts.write.parquet(f"{base}/counts")
    listing = listing_as_text(spark, f"{base}/processed-bucket")
    return listing.join(spark.read.parquet(f"{base}/counts"), "key", "left").select(
        "key", "content", "size", "n_records")


def lake_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """The lake rewritten with few large files per folder, read back from its new root,
    with the number of files now holding each row's folder."""
    use_utc(spark)
    base = scratch_dir(spark, "compacted")
    lk.compact_lake(read_table(spark, root, "lake_records"), f"{base}/lake")
    # Many small files are opened once, not for each use of their lines.
    back = materialize(read_lake(spark, f"{base}/lake"), f"{base}/read-back")
    files = back.groupBy("language", "batch").agg(F.count_distinct("file_name").alias("n_files_after"))
    from textflow.operators.stats import join_null_safe
    return join_null_safe(back.select("language", "batch", "data"), files, ["language", "batch"])


def publish_texts_to_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents wrapped as envelopes, admitted by language, routed, keyed by doc id and
    appended to the topics; the topics read back. Rejected documents go to a side table."""
    use_utc(spark)
    base = scratch_dir(spark, "publish")
    routes = load_routes(spark, root)
    docs = read_table(spark, root, "documents")
    meta = F.map_filter(F.create_map(F.lit("source"), F.col("source"),
                                     F.lit("doc_id"), F.col("doc_id").cast("string")),
                        lambda k, v: v.isNotNull())
    env = build_envelope(docs, "text", "lang", metadata=meta, keep=["doc_id"])
    valid, rejected = validate_language(env, routes.languages, on_invalid="split")
    rejected.select("doc_id", "language", "reason").write.parquet(f"{base}/rejected")
    routed = assign_message_key(route_by_language(valid, routes.language_topics()), ["doc_id"])
    transport = Transport.files(f"{base}/topics")
    publish_messages(encode_messages(routed), transport)
    back = decode_messages(read_topics_batch(spark, transport), keep=["topic", "key"])
    return back.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("metadata")["doc_id"].cast("bigint").alias("doc_id"),
                       "text", "language", "metadata", "timestamp")


def repair_misfiled_job(spark: SparkSession, root: str) -> DataFrame:
    """Lake records moved to the folder of their own envelope language; only folders that
    hold misfiled records are rewritten."""
    use_utc(spark)
    base = scratch_dir(spark, "repaired")
    return lk.repair_misfiled(read_table(spark, root, "lake_records"), base)
