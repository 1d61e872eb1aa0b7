"""Topics: reading several topics as one stream, and publishing keyed records to them.

A ``Transport`` names where topics live. In production it is a Kafka cluster (Spark's
Kafka source and sink, which need the spark-sql-kafka package on the classpath).
Offline it is a landing folder of wire records in Parquet, one ``topic=<name>``
sub-folder per topic, read with Spark's file stream source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textflow.schemas import WIRE

# Landed records are laid out by topic; the folder value restores the column.
_LANDED = WIRE


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``kind`` is ``"kafka"`` or ``"files"``.

    For Kafka, ``options`` carries the ``kafka.*`` client settings. For files, ``path``
    is the landing root and ``records_per_file`` bounds the records in one landed file,
    which lets a reader cap the records of a micro-batch by capping its files.
    """

    kind: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    records_per_file: int = 10_000

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> Transport:
        return cls("kafka", options={"kafka.bootstrap.servers": bootstrap_servers, **options})

    @classmethod
    def files(cls, path: str, records_per_file: int = 10_000) -> Transport:
        return cls("files", path=path, records_per_file=records_per_file)


def read_topics(spark: SparkSession, transport: Transport, topics: Sequence[str],
                max_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of ``topics`` as one DataFrame of wire records.

    Reading starts from the earliest retained record when the query has no checkpoint.
    ``max_per_trigger`` caps the records of each micro-batch at the source.
    """
    if transport.kind == "kafka":
        reader = (spark.readStream.format("kafka").options(**transport.options)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest")
                  .option("includeHeaders", "true"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*[f.name for f in WIRE.fields])
    if transport.kind == "files":
        reader = spark.readStream.schema(_LANDED)
        if max_per_trigger:
            files = max_per_trigger // transport.records_per_file
            if files < 1:
                raise ValueError(f"a cap of {max_per_trigger} records is below the {transport.records_per_file} "
                                 "records of one landed file; land smaller files")
            reader = reader.option("maxFilesPerTrigger", files)
        stream = reader.parquet(transport.path)
        return stream.where(F.col("topic").isin(list(topics))).select(*[f.name for f in WIRE.fields])
    raise ValueError(f"unknown transport kind {transport.kind!r}")


def read_topics_batch(spark: SparkSession, transport: Transport,
                      topics: Sequence[str] | None = None) -> DataFrame:
    """Batch read of everything currently on ``topics`` (all topics when None)."""
    if transport.kind == "kafka":
        reader = (spark.read.format("kafka").options(**transport.options)
                  .option("startingOffsets", "earliest").option("includeHeaders", "true"))
        reader = reader.option("subscribe", ",".join(topics)) if topics else \
            reader.option("subscribePattern", ".*")
        return reader.load().select(*[f.name for f in WIRE.fields])
    from textflow.session import path_exists
    if not path_exists(spark, transport.path):
        # Nothing was ever published to this landing folder.
        return spark.createDataFrame([], WIRE)
    df = spark.read.schema(_LANDED).parquet(transport.path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select(*[f.name for f in WIRE.fields])


def _landed(df: DataFrame) -> DataFrame:
    """Wire form of outgoing records; the landing stamps its own time as broker time."""
    headers = F.col("headers") if "headers" in df.columns else F.lit(None).cast(WIRE["headers"].dataType)
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     "topic", F.lit(None).cast("int").alias("partition"),
                     F.lit(None).cast("bigint").alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"),
                     headers.alias("headers"))


def _check_routed(df: DataFrame) -> DataFrame:
    """A record without a topic cannot be sent: fail the job instead of dropping it."""
    return df.where(F.when(F.col("topic").isNotNull(), F.lit(True))
                    .otherwise(F.raise_error(F.lit("record has no destination topic"))))


def publish_messages(df: DataFrame, transport: Transport) -> None:
    """Append keyed records (``topic``, ``key``, ``value``) to their topics, in batch.

    A failed send fails the job; the Kafka sink retries per its producer settings.
    """
    df = _check_routed(df)
    if transport.kind == "kafka":
        (df.select("topic", "key", "value").write.format("kafka")
         .options(**transport.options).save())
        return
    (_landed(df).write.mode("append").option("maxRecordsPerFile", transport.records_per_file)
     .partitionBy("topic").parquet(transport.path))


def publish_stream(df: DataFrame, transport: Transport, checkpoint: str,
                   trigger: str = "1 minute") -> StreamingQuery:
    """Append a stream of keyed records to their topics, with its own checkpoint."""
    df = _check_routed(df)
    if transport.kind == "kafka":
        writer = (df.select("topic", "key", "value").writeStream.format("kafka")
                  .options(**transport.options))
    else:
        writer = (_landed(df).writeStream.format("parquet").partitionBy("topic")
                  .option("path", transport.path)
                  .option("maxRecordsPerFile", transport.records_per_file))
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, trigger).start()


def with_trigger(writer, trigger: str):
    """``"available_now"`` drains what is there and stops; anything else is an interval."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def land_records(wire: DataFrame, transport: Transport) -> None:
    """Copy wire records unchanged (positions, broker times, headers) into a landing
    folder, at most ``records_per_file`` records per file, e.g. to replay a topic's
    retained backlog from files."""
    if transport.kind != "files":
        raise ValueError("records can only be landed into a files transport")
    (wire.select(*[f.name for f in WIRE.fields]).write.mode("append")
     .option("maxRecordsPerFile", transport.records_per_file)
     .partitionBy("topic").parquet(transport.path))
