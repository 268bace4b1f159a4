"""Topic sources for streaming jobs.

A topic message has the columns topic, partition, offset, arrival_ts, msg_key
and value. Messages can come from Kafka (``kafka_topic``, which needs the
Kafka connector on the classpath) or from Parquet files landing in a folder
(``landed_topic``), read in arrival order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key string, value string"
)
ALERT_TOPIC_SCHEMA = "topic string, partition int, offset bigint, arrival_ts timestamp, value string"


def landed_topic(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                 schema: str = TOPIC_SCHEMA) -> DataFrame:
    """Streams topic messages from Parquet files landing under ``path``.

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """Streams a Kafka topic as topic messages (key and value read as UTF-8 text)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
