"""Message-log sources: a Kafka topic, or a table holding the same columns.

Both give the columns ``kafka_partition, kafka_offset, topic, kafka_ts, msg_key,
value``.  A message is identified by ``(kafka_partition, kafka_offset)``; copies of
one message delivered twice are dropped, keeping one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import decode_utf8_lenient

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "clicks", group_id: str | None = None,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` as a stream with Spark's Kafka connector.

    Offsets are kept in the query's checkpoint, so a restart resumes where the last
    committed batch stopped; ``group_id`` names the consumer group.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "topic",
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Keep one copy of each message of a batch table."""
    return messages.dropDuplicates(MESSAGE_ID)


def message_lines(messages: DataFrame) -> DataFrame:
    """Each message's body as text; invalid UTF-8 becomes U+FFFD, a null body stays null."""
    return messages.select(
        "kafka_partition", "kafka_offset", "kafka_ts", decode_utf8_lenient(F.col("value")).alias("line")
    )
