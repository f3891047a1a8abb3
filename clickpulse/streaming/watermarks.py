"""Event time and watermarks for the three event streams.

Each stream gets an ``event_time`` instant from its epoch-ms field and a
watermark of its own delay (5 s clicks and payments, 10 s readings). A
query with several streams advances one global watermark, the minimum of
the streams' watermarks, so a slow stream holds windows open for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.contracts import TopicContract
from clickpulse.functions.time import duration, event_time


def with_watermark(rows: DataFrame, contract: TopicContract, delay_ms: int | None = None) -> DataFrame:
    """Add ``event_time`` and bound the stream's disorder by its delay."""
    delay = contract.delay_ms if delay_ms is None else delay_ms
    return rows.withColumn("event_time", event_time(contract.time_field)).withWatermark(
        "event_time", duration(delay)
    )
