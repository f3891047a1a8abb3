"""Per-window views of the three event streams.

Batch input is keyed by ``window_start`` (epoch ms), computed with long
arithmetic. Streaming input must carry a watermarked ``event_time`` column
(see ``clickpulse.streaming.watermarks``); it is keyed by Spark's ``window``
struct, which keeps the watermark so the windows can close and be joined.
``flat_window`` turns either form into ``window_start``/``window_end``.

All three are hash aggregates with a map-side partial step, so a hot key
such as the shared guest account is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.contracts import WINDOW_MS
from clickpulse.functions.time import duration, to_epoch_ms, window_start


def window_key(df: DataFrame, time_field: str, size_ms: int = WINDOW_MS) -> tuple[DataFrame, str]:
    """Add the window grouping key for ``time_field`` and return its name."""
    if df.isStreaming:
        return df.withColumn("window", F.window("event_time", duration(size_ms))), "window"
    return df.withColumn("window_start", window_start(time_field, size_ms)), "window_start"


def flat_window(df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Replace the window key by ``window_start`` and ``window_end`` in epoch ms."""
    if "window" in df.columns:
        rest = [c for c in df.columns if c != "window"]
        return df.select(
            to_epoch_ms("window.start").alias("window_start"),
            to_epoch_ms("window.end").alias("window_end"),
            *rest,
        )
    rest = [c for c in df.columns if c != "window_start"]
    return df.select(
        "window_start",
        (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        *rest,
    )


def _aggregate(df: DataFrame, time_field: str, key: str, size_ms: int, *aggs: Column) -> DataFrame:
    keyed, wkey = window_key(df, time_field, size_ms)
    return keyed.groupBy(wkey, key).agg(*aggs)


def click_activity(clicks: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and user: the greatest device string and the number of clicks.

    ``max`` compares UTF-8 bytes, which is Unicode code-point order, so
    'tablet' > 'mobile' > 'desktop' and 'Mobile' < 'desktop'. Retried
    messages are counted again.
    """
    return _aggregate(
        clicks,
        "event_ts",
        "user_id",
        size_ms,
        F.max("device_type").alias("device_type"),
        F.count(F.lit(1)).alias("click_count"),
    )


def payment_spend(payments: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and user: the greatest checkout server and the summed amount."""
    return _aggregate(
        payments,
        "txn_ts",
        "user_id",
        size_ms,
        F.max("server_id").alias("server_id"),
        F.sum("amount").alias("total_spend"),
    )


def server_latency(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and server: the unweighted mean latency of its readings."""
    return _aggregate(
        readings,
        "reading_ts",
        "server_id",
        size_ms,
        F.avg("latency_ms").alias("avg_latency"),
    )


def windowed_clicks(clicks: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """window_start, window_end, user_id, device_type, click_count."""
    return flat_window(click_activity(clicks, size_ms), size_ms).select(
        "window_start", "window_end", "user_id", "device_type", "click_count"
    )


def windowed_payments(payments: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """window_start, window_end, user_id, server_id, total_spend."""
    return flat_window(payment_spend(payments, size_ms), size_ms).select(
        "window_start", "window_end", "user_id", "server_id", "total_spend"
    )


def windowed_server_latency(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """window_start, window_end, server_id, avg_latency."""
    return flat_window(server_latency(readings, size_ms), size_ms).select(
        "window_start", "window_end", "server_id", "avg_latency"
    )
