"""Turning rows into topic messages: message keys and enriched JSON values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.contracts import ENRICHED_COLUMNS, TopicContract


def message_key(key: str | Column) -> Column:
    """UTF-8 bytes of the key as stored; the empty string becomes a null key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.length(k) > 0, F.encode(k, "UTF-8"))


def keyed_messages(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """topic, topic_partition, topic_offset, msg_key for rows with a key."""
    return rows.where(F.col(contract.key).isNotNull()).select(
        F.lit(contract.topic).alias("topic"),
        "topic_partition",
        "topic_offset",
        message_key(contract.key).alias("msg_key"),
    )


def enriched_message() -> Column:
    """An enriched row as one seven-field JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in ENRICHED_COLUMNS]))


def enriched_json(enriched: DataFrame) -> DataFrame:
    """window_start, user_id, msg_value: the message of each row."""
    return enriched.select("window_start", "user_id", enriched_message().alias("msg_value"))
