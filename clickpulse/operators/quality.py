"""Data-quality reports over the landed topics.

Each report is a grouped aggregate or an anti-join on (window, key), so it
costs one shuffle of pre-aggregated rows whatever the input size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.contracts import FAILED_PROBE_LATENCY, KNOWN_DEVICES, WINDOW_MS, TopicContract
from clickpulse.functions.time import window_start
from clickpulse.functions.validation import reject_reason


def validation_report(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """topic_partition, topic_offset, reject_reason (null when valid), one per row."""
    return rows.select("topic_partition", "topic_offset", reject_reason(contract).alias("reject_reason"))


def quarantine_counts(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """source, reason, rejected for one landed table."""
    tagged = rows.select(reject_reason(contract).alias("reason"))
    return (
        tagged.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .select(F.lit(contract.name).alias("source"), "reason", "rejected")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_ids(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """Ids delivered more than once: copies and first/last arrival."""
    return (
        rows.where(F.col(contract.id_field).isNotNull())
        .groupBy(F.col(contract.id_field).alias("event_key"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived_at").alias("first_offset_at"),
            F.max("arrived_at").alias("last_offset_at"),
        )
        .where(F.col("copies") >= 2)
        .select(F.lit(contract.name).alias("source"), "event_key", "copies", "first_offset_at", "last_offset_at")
    )


def late_arrivals(valid: DataFrame, contract: TopicContract, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window: rows, and rows that arrived after the window could have closed.

    A row is late when it reached the broker at or after its window end
    plus the stream's watermark delay.
    """
    ws = window_start(contract.time_field, size_ms)
    closes = ws + F.lit(size_ms + contract.delay_ms)
    tagged = valid.select(ws.alias("window_start"), (F.unix_millis("arrived_at") >= closes).alias("late"))
    return tagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows_in_window"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
    ).select(F.lit(contract.name).alias("source"), "window_start", "rows_in_window", "late_rows")


def clicked_windows(clicks: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Distinct (window_start, user_id) pairs with at least one valid click."""
    return (
        clicks.select(window_start("event_ts", size_ms).alias("window_start"), "user_id")
        .groupBy("window_start", "user_id")
        .agg(F.lit(True).alias("clicked"))
    )


def buyer_windows(payments: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and paying user: payment rows, summed amount, greatest server."""
    return (
        payments.withColumn("window_start", window_start("txn_ts", size_ms))
        .groupBy("window_start", "user_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount"),
            F.max("server_id").alias("server_id"),
        )
    )


def lost_buyer_windows(clicks: DataFrame, payments: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window and user whose payments vanish for want of a click in that window."""
    return (
        buyer_windows(payments, size_ms)
        .join(clicked_windows(clicks, size_ms), ["window_start", "user_id"], "left_anti")
        .select("window_start", "user_id", "payments", "amount")
    )


def spend_reconciliation(clicks: DataFrame, payments: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window: all payments, the spend enrichment keeps, the gap, lost buyers."""
    per_user = buyer_windows(payments, size_ms).join(
        clicked_windows(clicks, size_ms), ["window_start", "user_id"], "left"
    )
    kept = F.coalesce(F.col("clicked"), F.lit(False))
    out = per_user.groupBy("window_start").agg(
        F.sum("amount").alias("paid"),
        F.sum(F.when(kept, F.col("amount")).otherwise(F.lit(0.0))).alias("processed"),
        F.count(F.when(~kept, 1)).alias("lost_buyers"),
    )
    return out.select(
        "window_start", "paid", "processed", (F.col("paid") - F.col("processed")).alias("lost"), "lost_buyers"
    )


def latency_coverage_gaps(
    clicks: DataFrame, payments: DataFrame, readings: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Clicking buyers whose checkout server sent no reading in the window."""
    buyers = buyer_windows(payments, size_ms).join(
        clicked_windows(clicks, size_ms), ["window_start", "user_id"], "left_semi"
    )
    reporting = (
        readings.select(window_start("reading_ts", size_ms).alias("window_start"), "server_id")
        .groupBy("window_start", "server_id")
        .agg(F.lit(True).alias("reported"))
    )
    return buyers.join(reporting, ["window_start", "server_id"], "left_anti").select(
        "window_start", "user_id", "server_id"
    )


def failed_probe_report(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and server with failed probes: how they move the mean latency.

    Enrichment averages every reading, so a failed probe (latency -1.0)
    pulls the checkout latency down; ``avg_latency_ok`` is the mean without
    them (null when every reading failed).
    """
    failed = F.col("latency_ms") == F.lit(FAILED_PROBE_LATENCY)
    per_server = (
        readings.withColumn("window_start", window_start("reading_ts", size_ms))
        .groupBy("window_start", "server_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(failed, 1)).alias("failed_probes"),
            F.avg("latency_ms").alias("avg_latency"),
            F.avg(F.when(~failed, F.col("latency_ms"))).alias("avg_latency_ok"),
        )
    )
    return per_server.where(F.col("failed_probes") > 0)


def device_variant_report(clicks: DataFrame) -> DataFrame:
    """Per raw device string: clicks, distinct users, and whether it is a case or
    spacing variant of a known device name."""
    normalized = F.lower(F.trim(F.col("device_type")))
    per_user = clicks.groupBy("device_type", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    per_device = per_user.groupBy("device_type").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users")
    )
    return per_device.select(
        "device_type",
        normalized.alias("normalized"),
        "clicks",
        "users",
        (normalized.isin(*KNOWN_DEVICES) & (normalized != F.col("device_type"))).alias("variant"),
    )


# Rank accuracy of the latency percentiles: relative rank error 1/10,000.
PERCENTILE_ACCURACY = 10_000


def latency_percentiles(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window and server: readings, mean, median and 95th-percentile latency.

    The mean is what enrichment reports; a few spikes move it far from the
    median. Percentiles come from a bounded-memory quantile sketch merged
    across tasks, so a server with a huge share of the readings is never
    gathered into one task.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        readings.withColumn("window_start", window_start("reading_ts", size_ms))
        .groupBy("window_start", "server_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("latency_ms").alias("avg_latency"), q.alias("q"))
        .select(
            "window_start",
            "server_id",
            "readings",
            "avg_latency",
            F.col("q")[0].alias("p50_latency"),
            F.col("q")[1].alias("p95_latency"),
        )
    )
