"""Classifier jobs: scoring with a labelled version, training new versions, language ID."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.decode import decode_messages
from textflow.functions.records import parse_lake_data
from textflow.functions.text import is_blank
from textflow.operators import inference as inf
from textflow.operators import objects as ob
from textflow.operators import training as tr
from textflow.operators.labels import clean_label
from textflow.operators.wire import once_per_position
from textflow.plans.common import subscribed, wire_table
from textflow.schemas import LAKE_RECORD
from textflow.session import read_table, scratch_dir, stream_table, use_utc
from textflow.sources.config import load_routes, load_version_labels
from textflow.sources.topics import with_trigger

MODEL_NAME = "text_classifier"


POSITION = ["topic", "partition", "offset"]


def _texts(spark: SparkSession, root: str) -> DataFrame:
    wire = subscribed(wire_table(spark, root), load_routes(spark, root))
    return decode_messages(wire.select(*POSITION, "value"))


def classify_wire_job(spark: SparkSession, root: str, label: str = "production") -> DataFrame:
    """Every subscribed wire text scored by the version ``label`` resolves to."""
    use_utc(spark)
    labels = load_version_labels(spark, root, MODEL_NAME)
    texts = _texts(spark, root).select("topic", "partition", "offset", "text")
    scored = inf.classify_texts(texts, inf.stand_in_models(), labels, label, output="score")
    return scored.select("topic", "partition", "offset", "model_version", "score")


def classify_objects_job(spark: SparkSession, root: str, label: str = "staging") -> DataFrame:
    """Every current object of the text buckets scored by the version ``label`` resolves to."""
    use_utc(spark)
    labels = load_version_labels(spark, root, MODEL_NAME)
    cur = ob.current_versions(read_table(spark, root, "text_objects")
                              .where(F.col("bucket").isin(list(ob.TEXT_BUCKETS))))
    texts = cur.select("bucket", "key", ob.content_text().alias("text"))
    scored = inf.classify_texts(texts, inf.stand_in_models(), labels, label, output="score")
    return scored.select("bucket", "key", "model_version", "score")


def lake_texts(lake: DataFrame) -> DataFrame:
    """Batch label, envelope language and text of lake rows."""
    e = parse_lake_data(F.col("data"))
    return lake.select("batch", e["language"].alias("language"), e["text"].alias("text"))


def classify_lake_stream_job(spark: SparkSession, root: str, label: str = "production") -> DataFrame:
    """Lake records scored as they arrive; predictions appended to a table with a
    checkpoint, so a restart never scores a record twice."""
    use_utc(spark)
    labels = load_version_labels(spark, root, MODEL_NAME)
    base = scratch_dir(spark, "lake-scores")
    stream = lake_texts(stream_table(spark, root, "lake_records", LAKE_RECORD))
    scored = inf.classify_texts(stream, inf.stand_in_models(), labels, label, output="score")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{base}/scores").option("checkpointLocation", f"{base}/checkpoint"))
    with_trigger(writer, "available_now").start().awaitTermination()
    return spark.read.schema(scored.schema).parquet(f"{base}/scores")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_labels")


def train_topic_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a topic classifier on labelled texts, save it as a new version with its
    held-out quality, and predict a category for every subscribed wire text."""
    use_utc(spark)
    rows = (_labelled(spark, root).where(F.col("text").isNotNull())
            .select("sample_id", "text", clean_label().alias("label"))
            .where(F.col("label").isNotNull()))
    train, test = rows.where(~tr.held_out()), rows.where(tr.held_out())
    model = tr.fit(tr.word_bayes_stages(), train)
    quality = tr.evaluate(tr.predict(model, test))
    versions = read_table(spark, root, "model_versions").agg(F.max("version")).first()[0] or 0
    tr.save_version(model, f"{scratch_dir(spark, 'models')}", MODEL_NAME, versions + 1,
                    {"held_out": quality})
    # Copies of a record score alike, so rows are scored first and deduplicated after,
    # which shuffles a label per record instead of its text.
    texts = _texts(spark, root).where(F.col("text").isNotNull())
    scored = tr.predict(model, texts.select(*POSITION, "text")).select(*POSITION, "predicted")
    return once_per_position(scored)


def language_identification_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn languages from labelled samples and flag records whose declared language
    differs from the language their text is written in."""
    use_utc(spark)
    rows = (_labelled(spark, root).where(F.col("text").isNotNull() & ~is_blank(F.col("text")))
            .select("sample_id", "text", F.col("language").alias("label")))
    train, test = rows.where(~tr.held_out()), rows.where(tr.held_out())
    model = tr.fit(tr.language_stages(), train)
    quality = tr.evaluate(tr.predict(model, test))
    tr.save_version(model, scratch_dir(spark, "models"), "language_identifier", 1, {"held_out": quality})
    texts = (_texts(spark, root)
             .where(F.col("text").isNotNull() & ~is_blank(F.col("text")))
             .select("topic", "partition", "offset", "text", F.col("language").alias("declared")))
    detected = tr.predict(model, texts, output="detected")
    clean = F.lower(F.trim(F.col("declared")))
    flagged = detected.select(*POSITION, "declared", "detected",
                              F.when(F.col("declared").isNotNull(), F.col("detected") != clean).alias("mismatch"))
    return once_per_position(flagged)


def _topic_samples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled texts to learn and test topics on: ``sample_id, text, label``."""
    return (_labelled(spark, root).select("sample_id", "text", clean_label().alias("label"))
            .where("text is not null and label is not null"))


def train_served_versions(samples: DataFrame, models: str) -> None:
    """Train versions 1 (naive Bayes) and 2 (logistic regression) of the topic classifier on
    the samples that are not held out, and save both under ``models``."""
    train = samples.where(~tr.held_out())
    for version, stages in {1: tr.word_bayes_stages(), 2: tr.topic_stages()}.items():
        tr.save_version(tr.fit(stages, train), models, MODEL_NAME, version, {"n_train": train.count()})


def served_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Every wire record's topic according to the trained versions behind each version label."""
    use_utc(spark)
    models = scratch_dir(spark, "models")
    train_served_versions(_topic_samples(spark, root), models)
    labels = {label: v for label, v in load_version_labels(spark, root, MODEL_NAME).items() if v in (1, 2)}
    scored = decode_messages(wire_table(spark, root).select(*POSITION, "value")).select(*POSITION, "text")
    for label in labels:
        scored = tr.serve(scored, models, MODEL_NAME, labels, label, output=f"_{labels[label]}")
    answers = F.array(*(F.struct(F.lit(label).alias("version_label"), F.lit(v).alias("model_version"),
                                 F.col(f"_{v}").alias("prediction")) for label, v in labels.items()))
    return scored.select(*POSITION, F.inline(answers))


def evaluate_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each trained version gives which answer per category, on texts it has not seen."""
    use_utc(spark)
    models = scratch_dir(spark, "models")
    samples = _topic_samples(spark, root)
    train_served_versions(samples, models)
    return confusion(spark, samples, models, (1, 2))


def confusion(spark: SparkSession, samples: DataFrame, models: str, versions: Sequence[int]) -> DataFrame:
    """``model_version, actual, predicted, n`` over the held-out samples.

    A held-out text that also occurs among the training samples was seen, and is left out.
    """
    seen = samples.where(~tr.held_out()).select(F.sha2("text", 256).alias("digest")).distinct()
    unseen = samples.where(tr.held_out()).withColumn("digest", F.sha2("text", 256)).join(seen, "digest", "left_anti")
    counts = [tr.predict(tr.load_version(models, MODEL_NAME, v), unseen).groupBy(
        F.lit(v).alias("model_version"), F.col("label").alias("actual"), "predicted").agg(F.count("*").alias("n"))
        for v in versions]
    return reduce(DataFrame.unionByName, counts)
