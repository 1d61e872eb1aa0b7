"""One job per training-data operator, each over a whole table of the given folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textflow.llm import (curve_packing, fingerprints, mixing, near_dups, packing, pii, quality, resampling,
                          secret_scan, spelling, toxicity, vectors, warc)
from textflow.session import read_table


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return pii.personal_data_digest(pii.find_personal_data(read_table(spark, root, "documents")))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by cosine."""
    return vectors.nearest_vectors(read_table(spark, root, "embeddings"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of all sources at their target weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).drop("copies")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, read_table(spark, root, "labels")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_dups.link_documents(read_table(spark, root, "documents"))


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into training sequences.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return packing.pack_documents(spark, read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, root, "labels")))


def archive_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of every captured page."""
    return warc.derive_records(warc.page_responses(read_table(spark, root, "pages")))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return secret_scan.secrets_digest(secret_scan.find_secrets(read_table(spark, root, "documents")))


def resampling_job(spark: SparkSession, root: str) -> DataFrame:
    """A weighted draw of the documents that most resemble the benchmark texts."""
    return resampling.draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def spelling_job(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent form it is a variant of."""
    return spelling.group_variants(read_table(spark, root, "documents"))


def curve_packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences shared by similar documents.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return curve_packing.pack_along_curve(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
