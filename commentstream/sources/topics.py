"""Comment topics as batch or streaming DataFrames, and publishing to topics.

A topic is either a Kafka topic (``format="kafka"`` with the caller's
connection options) or a folder of Parquet files holding the message
envelope (``msg_id, topic, topic_partition, msg_offset, msg_key, msg_value,
broker_ts``), which is how topics are stored and replayed offline. Both give
the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.functions.json import utf8_text
from commentstream.schema import TOPIC_SCHEMA
from commentstream.sources.tables import read_table, stream_table


def _from_kafka(frame: DataFrame) -> DataFrame:
    """Kafka's record columns renamed to the envelope; ``msg_id`` is a stable
    64-bit hash of (topic, partition, offset)."""
    return frame.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"))


def read_topic(spark: SparkSession, folder: str, name: str = "comment_messages",
               topics: Sequence[str] | None = None, streaming: bool = False,
               max_files_per_trigger: int | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Messages of one or more topics, batch or streaming, earliest first.

    ``topics`` keeps only the named topics (all by default); duplicates stay.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        if topics:
            opts.setdefault("subscribe", ",".join(topics))
        reader = spark.readStream if streaming else spark.read
        frame = _from_kafka(reader.format("kafka").options(**opts).load())
    elif streaming:
        frame = stream_table(spark, folder, name, TOPIC_SCHEMA, max_files_per_trigger)
    else:
        frame = read_table(spark, folder, name, TOPIC_SCHEMA)
    if topics and fmt != "kafka":
        frame = frame.where(F.col("topic").isin(*topics))
    return frame


def decode_messages(messages: DataFrame, with_topic: bool = False) -> DataFrame:
    """``msg_id, [topic,] value, timestamp``: payloads as UTF-8 text (invalid
    bytes become U+FFFD, null stays null) with the broker time."""
    cols = ["msg_id"] + (["topic"] if with_topic else [])
    return messages.select(*cols, utf8_text("msg_value").alias("value"),
                           F.col("broker_ts").alias("timestamp"))


def _next_offset(spark: SparkSession, target: str, topic: str) -> int:
    """An offset above all that the topic folder holds for ``topic``."""
    try:
        stored = spark.read.schema("topic string, msg_offset long").parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = stored.where(F.col("topic") == topic).agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def publish(frame: DataFrame, value: str, target: str, topic: str, key: str | None = None,
            fmt: str = "parquet", options: dict[str, str] | None = None,
            extra: Sequence[str] = ()) -> None:
    """Appends one message per row: ``value`` as the payload, ``key`` (or a
    null key) as the message key.

    ``fmt="kafka"`` writes to Kafka with the caller's options; otherwise
    messages are appended to the Parquet topic folder ``target`` with a full
    envelope, so ``read_topic`` can consume them, and with the ``extra``
    columns beside it. Offsets go on from the topic's last one.
    """
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    if fmt == "kafka":
        (frame.select(key_col.alias("key"), F.col(value).cast("string").alias("value"))
         .write.format("kafka").options(**(options or {})).option("topic", topic).save())
        return
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    sent = frame.select(*extra, F.lit(topic).alias("topic"), F.spark_partition_id().alias("topic_partition"),
                        (row_in_partition + _next_offset(frame.sparkSession, target, topic)).alias("msg_offset"), key_col.alias("msg_key"),
                        F.col(value).alias("msg_value"), F.current_timestamp().alias("broker_ts"))
    (sent.withColumn("msg_id", F.xxhash64("topic", "topic_partition", "msg_offset", "broker_ts"))
     .write.mode("append").parquet(target))
