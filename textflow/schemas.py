"""Record shapes shared by the jobs."""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)

# A wire record, as a topic source (Kafka or a landing folder of the same shape) delivers it.
WIRE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("headers", ArrayType(StructType([
        StructField("key", StringType()),
        StructField("value", BinaryType()),
    ]))),
])

# The message envelope: one text with its language, free-form metadata and producer time.
ENVELOPE = StructType([
    StructField("text", StringType()),
    StructField("language", StringType()),
    StructField("metadata", MapType(StringType(), StringType())),
    StructField("timestamp", TimestampType()),
])

ENVELOPE_FIELDS = [f.name for f in ENVELOPE.fields]

# One line of the processed lake, with its folder values and the file it sits in.
LAKE_RECORD = StructType([
    StructField("data", StringType()),
    StructField("language", StringType()),
    StructField("batch", StringType()),
    StructField("file_name", StringType()),
])

DELIVERY_REPORT = StructType([
    StructField("attempt_id", LongType()),
    StructField("key", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("sent_at", TimestampType()),
    StructField("acked_at", TimestampType()),
    StructField("status", StringType()),
    StructField("error", StringType()),
    StructField("client_id", StringType()),
    StructField("value_bytes", LongType()),
])

PREDICTION_LOG = StructType([
    StructField("request_id", StringType()),
    StructField("row_idx", IntegerType()),
    StructField("text_key", StringType()),
    StructField("model_name", StringType()),
    StructField("version_label", StringType()),
    StructField("model_version", IntegerType()),
    StructField("requested_at", TimestampType()),
    StructField("latency_ms", DoubleType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("prediction", StringType()),
])

# A listing row of a text object zone: key relative to the zone root, bytes and size.
OBJECT = StructType([
    StructField("key", StringType()),
    StructField("content", BinaryType()),
    StructField("size", LongType()),
    StructField("modified", TimestampType()),
])

TOPIC_ROUTE = StructType([
    StructField("topic", StringType()),
    StructField("language", StringType()),
    StructField("partitions", IntegerType()),
    StructField("subscribed", BooleanType()),
])
