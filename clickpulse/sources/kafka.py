"""Broker topics as envelope DataFrames, through Spark's Kafka connector.

The jobs in this package read topics as Parquet folders of envelopes. On a
cluster with the Kafka connector on the classpath, ``kafka_envelopes``
gives the same envelope columns straight from the brokers (batch or
streaming), so ``operators.wire.decode_topic`` and the streaming jobs can
consume live topics unchanged; ``publish_to_kafka`` writes keyed messages
back. Without the connector both raise a clear error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConnectorMissing(RuntimeError):
    """The Kafka data source is not on the classpath."""


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source: kafka" in text


def kafka_envelopes(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """topic, topic_partition, topic_offset, msg_key, msg_value, arrived_at of ``topics``.

    Reads from the earliest retained offset by default, as a replay needs.
    """
    reader = spark.readStream if streaming else spark.read
    try:
        raw = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
        )
    except AnalysisException as exc:
        if _missing(exc):
            raise ConnectorMissing("the Kafka connector is not on the classpath") from exc
        raise
    return raw.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Write ``msg_key``/``msg_value`` rows to ``topic`` (batch, or streaming with a checkpoint)."""
    out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    try:
        if out.isStreaming:
            return (
                out.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic)
                .option("checkpointLocation", checkpoint)
                .start()
            )
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    except AnalysisException as exc:
        if _missing(exc):
            raise ConnectorMissing("the Kafka connector is not on the classpath") from exc
        raise
    return None
