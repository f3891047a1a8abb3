"""Jobs over the encoded topics: decode, classify, encode and key messages."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS, TOPICS, TopicContract
from clickpulse.functions.avro import framed_record
from clickpulse.functions.validation import reject_reason
from clickpulse.operators import wire
from clickpulse.operators.publish import keyed_messages, message_key
from clickpulse.operators.quality import union_all
from clickpulse.plans.common import job_dir, write_parquet, write_quarantine
from clickpulse.sources.landed import TOPIC_RECORDS, read_landed, read_table
from clickpulse.sources.registry import Registry

POSITION = ["topic", "topic_partition", "topic_offset"]


def all_fields() -> list[tuple[str, T.DataType]]:
    """Union of the three contracts' fields (shared names have one type)."""
    seen: dict[str, T.DataType] = {}
    for c in TOPICS:
        for n, t in c.fields:
            seen.setdefault(n, t)
    return list(seen.items())


def decode_envelopes(envelopes: DataFrame, registry: Registry) -> DataFrame:
    """Every message, decoded into one wide row or tagged.

    One pass over the messages: header checks in the JVM, bodies in the Arrow
    decoder. Columns: topic, topic_partition, topic_offset, arrived_at,
    schema_id, reject_reason, msg_value (rejected ones only), then the fields
    of all three contracts.
    """
    envelopes = envelopes.select(*POSITION, "msg_value", "arrived_at")
    decoded = wire.decode_messages(wire.classify_headers(envelopes, registry), registry, all_fields())
    # Rejected messages keep their bytes, so that they can be decoded once their schema is known.
    return decoded.withColumn("msg_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")))


def stage_decoded(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Decode once into ``folder/decoded`` and return the stored rows.

    The table is partitioned by topic and outcome: ``outcome=decoded``
    folders are the typed rows of each topic, ``outcome=rejected`` folders
    the quarantine with each message's reason. One write serves both, and
    reading the stored copy cuts the lineage, so nothing decodes twice.
    """
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejected"))
    staged = decode_envelopes(read_table(spark, root, TOPIC_RECORDS), Registry.load(spark, root)).withColumn("outcome", outcome)
    return write_parquet(staged, os.path.join(folder, "decoded"), ("topic", "outcome"))


def typed_rows(decoded: DataFrame, contract: TopicContract) -> DataFrame:
    """Decoded rows of one topic in the contract's columns (prunes to one partition)."""
    return decoded.where((F.col("topic") == contract.topic) & (F.col("outcome") == "decoded")).select(
        *contract.field_names, "topic_partition", "topic_offset", "schema_id"
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected messages as received, with their reason (the ``outcome=rejected`` partitions)."""
    return decoded.where(F.col("outcome") == "rejected").select(
        *POSITION, "schema_id", "reject_reason", "msg_value", "arrived_at"
    )


def decode_topic_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every encoded message with its header schema id and rejection reason.

    The stored table holds the typed rows of each topic and the quarantine
    (see ``stage_decoded``).
    """
    folder = job_dir(spark, "decode_topic_messages", out, root)
    decoded = stage_decoded(spark, root, folder)
    return decoded.select(*POSITION, "schema_id", "reject_reason")


def rejected_message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and outcome ('ok' or the rejection reason)."""
    registry = Registry.load(spark, root)
    envelopes = read_table(spark, root, TOPIC_RECORDS).select(*POSITION, "msg_value")
    classified = wire.decode_messages(wire.classify_headers(envelopes, registry), registry, [])
    return classified.groupBy("topic", F.coalesce("reject_reason", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def _read_topic(spark: SparkSession, root: str, contract: TopicContract, out: str | None) -> DataFrame:
    """Decode one topic into a table partitioned by outcome (typed rows and quarantine)."""
    folder = job_dir(spark, f"read_{contract.name}_topic", out, root)
    registry = Registry.load(spark, root)
    envelopes = read_table(spark, root, TOPIC_RECORDS)
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejected"))
    decoded = wire.decode_topic(envelopes, registry, contract).withColumn("outcome", outcome)
    stored = write_parquet(decoded, os.path.join(folder, "decoded"), ("outcome",))
    return stored.where(F.col("outcome") == "decoded").select(
        *contract.field_names, "topic_partition", "topic_offset", "schema_id"
    )


def read_click_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed click rows, one per decodable click message."""
    return _read_topic(spark, root, CLICKS, out)


def read_payment_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed payment rows, one per decodable payment message."""
    return _read_topic(spark, root, PAYMENTS, out)


def read_server_metric_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed reading rows, one per decodable server metric message."""
    return _read_topic(spark, root, READINGS, out)


def encode_messages(rows: DataFrame, contract: TopicContract, schema_id: int) -> tuple[DataFrame, DataFrame]:
    """(encoded messages, rows rejected for a missing field with the reason)."""
    tagged = rows.withColumn("reject_reason", reject_reason(contract))
    encoded = tagged.where(F.col("reject_reason").isNull()).select(
        "topic_partition", "topic_offset", framed_record(schema_id, list(contract.fields)).alias("msg_value")
    )
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return encoded, rejected


def _encode(spark: SparkSession, root: str, contract: TopicContract, schema_id: int | None, out: str | None):
    folder = job_dir(spark, f"encode_{contract.name}", out, root)
    sid = schema_id if schema_id is not None else Registry.load(spark, root).latest_id(contract.subject)
    encoded, rejected = encode_messages(read_landed(spark, root, contract), contract, sid)
    rejected.write.mode("overwrite").parquet(os.path.join(folder, "rejected"))
    return encoded


def encode_click_messages(spark: SparkSession, root: str, schema_id: int | None = None, out: str | None = None):
    """Framed Avro click messages; rows with a missing field go to ``rejected``."""
    return _encode(spark, root, CLICKS, schema_id, out)


def encode_payment_messages(spark: SparkSession, root: str, schema_id: int | None = None, out: str | None = None):
    """Framed Avro payment messages; rows with a missing field go to ``rejected``."""
    return _encode(spark, root, PAYMENTS, schema_id, out)


def encode_server_metric_messages(
    spark: SparkSession, root: str, schema_id: int | None = None, out: str | None = None
):
    """Framed Avro reading messages; rows with a missing field go to ``rejected``."""
    return _encode(spark, root, READINGS, schema_id, out)


def topic_messages(rows: DataFrame, contract: TopicContract, schema_id: int) -> DataFrame:
    """Complete messages, key and framed value, of the rows without a missing field."""
    return rows.where(reject_reason(contract).isNull()).select(
        F.lit(contract.topic).alias("topic"),
        "topic_partition",
        "topic_offset",
        message_key(contract.key).alias("msg_key"),
        framed_record(schema_id, list(contract.fields)).alias("msg_value"),
    )


def _store_topics(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the landed events as complete messages by topic, and rows with a missing field to ``quarantine``."""
    registry = Registry.load(spark, root)
    write_quarantine(spark, root, os.path.join(folder, "quarantine"))
    events = [topic_messages(read_landed(spark, root, c), c, registry.latest_id(c.subject)) for c in TOPICS]
    return write_parquet(union_all(events), os.path.join(folder, "topics"), ("topic",))


def key_topic_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the landed events under their keys; returns the key of every row that has one."""
    _store_topics(spark, root, job_dir(spark, "key_topic_messages", out, root))
    return union_all([keyed_messages(read_landed(spark, root, c), c) for c in TOPICS])


def publish_event_topics(
    spark: SparkSession, root: str, out: str | None = None, send: Callable[[DataFrame, str], object] | None = None
) -> DataFrame:
    """Publish the landed events to their topics, key and value together.

    Messages are stored by topic; ``send(messages, topic)`` also gets each
    topic's, for a live broker (see ``sources.kafka.publish_to_kafka``). Rows
    with a missing field go to ``quarantine`` with the reason.
    """
    stored = _store_topics(spark, root, job_dir(spark, "publish_event_topics", out, root))
    if send:
        for c in TOPICS:
            send(stored.where(F.col("topic") == c.topic), c.topic)
    return stored.select("topic", "topic_partition", "topic_offset", "msg_key", "msg_value")
