"""The enrichment join: one record per window and clicking user.

Clicks drive the output. A user's spend in the window comes from their
payments; their latency is the window's mean latency of the greatest
checkout server they paid through. Users who paid without clicking in the
window are absent, and missing spend or latency is reported as 0.0.

Join order. Spend is joined to latency first, on (window, server), and the
result to click activity on (window, user). Only buyers take part in the
server join, so the clicking users who bought nothing (most rows, all with
no server) never pile into one partition. When the latency view is small,
adaptive execution turns the server join into a broadcast at run time,
measured on the actual shuffle output.

Skew. One checkout server can take a large share of all payments, so its
(window, server) key would put all of its buyers into one partition. The
latency view has one row per window and server, so it is copied to
``salts`` sub-keys and each buyer picks one by a hash of the user: the
busy server's buyers spread over ``salts`` partitions, in batch and in
streaming state alike, and every buyer still meets exactly one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.contracts import ENRICHED_COLUMNS, WINDOW_MS
from clickpulse.operators.windowed import (
    click_activity,
    flat_window,
    payment_spend,
    server_latency,
)


def _wkey(df: DataFrame) -> str:
    return "window" if "window" in df.columns else "window_start"


# Sub-keys per (window, server) in the server join.
LATENCY_SALTS = 8


def spend_with_latency(spend: DataFrame, latency: DataFrame, salts: int = LATENCY_SALTS) -> DataFrame:
    """Each buyer's window spend with the mean latency of their checkout server."""
    w = _wkey(spend)
    if salts <= 1:
        return spend.join(latency, [w, "server_id"], "left")
    salted_spend = spend.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)).cast("int"))
    copies = latency.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_spend.join(copies, [w, "server_id", "salt"], "left").drop("salt")


def join_activity(activity: DataFrame, spend_latency: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Left-join buyers' spend and latency onto click activity and project the output."""
    w = _wkey(activity)
    joined = activity.join(spend_latency, [w, "user_id"], "left")
    projected = joined.select(
        w,
        "user_id",
        "device_type",
        "click_count",
        F.coalesce(F.col("total_spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.col("avg_latency"), F.lit(0.0)).alias("avg_latency_ms"),
    )
    return flat_window(projected, size_ms).select(*ENRICHED_COLUMNS)


def enrich(
    clicks: DataFrame,
    payments: DataFrame,
    readings: DataFrame,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Enriched events from valid click, payment and reading rows.

    Aggregates first and joins after: joining raw rows would multiply counts
    and sums. Columns: window_start, window_end, user_id, device_type,
    click_count, total_spend, avg_latency_ms.
    """
    activity = click_activity(clicks, size_ms)
    spend = payment_spend(payments, size_ms)
    latency = server_latency(readings, size_ms)
    return join_activity(activity, spend_with_latency(spend, latency), size_ms)
