"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the folder with
the label table, and returns the documents that go on; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.llm import mixing, near_dups, packing, secret_scan, toxicity
from textflow.llm.common import land, pick, whole_text, word_count
from textflow.session import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    docs = pick(docs, *COLUMNS)
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of it if it is repeated.

    Rows without an id or without words are no duplicates of each other.
    """
    docs = pick(docs, *COLUMNS)
    linked = land(near_dups.link_documents(docs), "linked")
    staying = docs.join(linked.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)
    repeated = land(linked.where("kept and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return staying
    copies = staying.join(repeated, "doc_id", "left_semi")
    worded = word_count(whole_text("text")) > 0
    once = copies.where(worded).groupBy("doc_id", "text").agg(F.min(F.struct("lang", "source", "n_chars")).alias("rest"))
    return staying.join(repeated, "doc_id", "left_anti").select(*COLUMNS).unionByName(
        copies.where(~worded).select(*COLUMNS)).unionByName(once.select("doc_id", "text", "rest.*").select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    text = F.col("text")
    found = secret_scan.with_secrets(pick(docs, *COLUMNS))
    clean = F.when(F.size("spans") > 0, secret_scan.redact(text, F.col("spans"))).otherwise(text)
    masked = found.select("doc_id", clean.alias("text"), "lang", "source", "n_chars", F.size("spans").alias("n"))
    return masked.withColumn("n_chars", F.when(F.col("n") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    docs = pick(docs, *COLUMNS)
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    repeated = docs.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")))
    return repeated.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences; the vocabulary lies in TOKENIZER_DIR."""
    return packing.pack_documents(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates), ("secrets", mask_secrets),
          ("mixing", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
    return docs
