"""Batch enrichment jobs over the landed topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, ENRICHED_COLUMNS, HOUR_MS, PAYMENTS, READINGS
from clickpulse.functions.time import in_windows, window_start
from clickpulse.functions.validation import only_valid
from clickpulse.operators import panels, serving, windowed
from clickpulse.operators.enrich import enrich, join_activity, spend_with_latency
from clickpulse.operators.publish import enriched_json
from clickpulse.plans.common import job_dir, side_by_side, valid_inputs, valid_rows, write_parquet, write_quarantine
from clickpulse.sources import hourly
from clickpulse.sources.landed import read_landed

# What names an enriched row.
ROW_KEY = ["window_start", "user_id"]


def enriched_from_logs(
    spark: SparkSession, root: str, from_ms: int | None = None, to_ms: int | None = None
) -> DataFrame:
    """Enriched rows of the windows in ``[from_ms, to_ms)`` from the three landed tables (no writes)."""
    return enrich(*valid_inputs(spark, root, from_ms, to_ms))


def publish_enriched(enriched: DataFrame, topic: str) -> DataFrame:
    """Append the JSON messages of rows that the enriched topic doesn't hold yet; returns all of them."""
    messages = enriched_json(enriched)
    hourly.append_missing(messages, topic, ROW_KEY)
    return messages


def enrich_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship job: enrich the landed topics, publish the rows and load the serving table.

    Invalid input rows go to ``quarantine`` with their reason. The enriched
    rows are computed once; those whose window and user are new are appended
    to the hour-partitioned serving table and, as JSON messages, to the
    enriched topic. A rerun adds nothing, and rows of earlier runs stay when
    the landed topics have moved on. Returns the rows of this run.
    """
    folder = job_dir(spark, "enrich_events", out, root)
    enriched, _ = side_by_side(
        lambda: write_parquet(enriched_from_logs(spark, root), os.path.join(folder, "enriched")),
        lambda: write_quarantine(spark, root, os.path.join(folder, "quarantine")),
    )
    side_by_side(
        lambda: hourly.append_missing(enriched, os.path.join(folder, "serving"), ROW_KEY),
        lambda: publish_enriched(enriched, os.path.join(folder, "enriched_topic")),
    )
    return enriched


def windowed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Per window and user: click count and greatest device."""
    return windowed.windowed_clicks(only_valid(read_landed(spark, root, CLICKS), CLICKS))


def windowed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per window and user: summed amount and greatest checkout server."""
    return windowed.windowed_payments(only_valid(read_landed(spark, root, PAYMENTS), PAYMENTS))


def windowed_server_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per window and server: mean latency of its readings."""
    return windowed.windowed_server_latency(only_valid(read_landed(spark, root, READINGS), READINGS))


def write_enriched_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the enriched rows to the enriched topic as JSON messages; returns this run's messages."""
    folder = job_dir(spark, "write_enriched_json", out, root)
    enriched = write_parquet(enriched_from_logs(spark, root), os.path.join(folder, "enriched"))
    return publish_enriched(enriched, os.path.join(folder, "enriched_topic"))


def hour_start(ms: int) -> int:
    """Start of the hour holding ``ms`` (the serving partition value)."""
    return int(ms) - int(ms) % HOUR_MS


def backfill(enriched: DataFrame, table: str, from_ms: int | None = None, to_ms: int | None = None) -> DataFrame:
    """Replace ``[from_ms, to_ms)`` of the serving table with ``enriched`` rows.

    The recomputed rows are written with those rows of the two boundary
    hours that lie outside the range; then all hours of the range are
    exchanged in one step, also those that now have no row. Other hours are
    untouched, and rerunning with the same input leaves the table as it was.
    Returns the rows of the range as stored.
    """
    spark = enriched.sparkSession
    rows = hourly.with_partition(enriched.where(in_windows("window_start", from_ms, to_ms)))
    edges = {hour_start(ms) for ms in (from_ms, None if to_ms is None else to_ms - 1) if ms is not None}
    if edges:
        old = hourly.read(spark, table, serving.TABLE_SCHEMA, edges)
        rows = rows.unionByName(old.where(~in_windows("window_start", from_ms, to_ms)).select(*rows.columns))

    def covered(hour: int | None) -> bool:
        if hour is None:
            return from_ms is None and to_ms is None
        return (from_ms is None or hour + HOUR_MS > from_ms) and (to_ms is None or hour < to_ms)

    hourly.replace(rows, table, covered)
    stored = hourly.read(spark, table, serving.TABLE_SCHEMA)
    return stored.where(in_windows("window_start", from_ms, to_ms)).select(*ENRICHED_COLUMNS)


def backfill_serving_table(
    spark: SparkSession,
    root: str,
    from_ms: int | None = None,
    to_ms: int | None = None,
    out: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Recompute enriched rows for ``[from_ms, to_ms)`` from all input and replace them.

    ``None`` leaves that side of the range open. Uses every input row
    whatever its arrival time, so late and replayed messages are included.
    """
    folder = job_dir(spark, "backfill_serving_table", out, root)
    return backfill(enriched_from_logs(spark, root, from_ms, to_ms), table or os.path.join(folder, "serving"), from_ms, to_ms)


# Dashboard numbers straight from the landed topics, without the serving table.


def clicks_by_device_from_logs(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    """Clicks per window and device, device being each user's greatest in the window."""
    clicks = valid_rows(spark, root, CLICKS, from_ms)
    return panels.clicks_by_device(windowed.windowed_clicks(clicks), from_ms)


def revenue_by_device_from_logs(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    """Spend of clicking users per device, with enrichment's rules."""
    clicks, payments, _ = valid_inputs(spark, root, from_ms)
    activity = windowed.click_activity(clicks)
    spend = windowed.payment_spend(payments).select("window_start", "user_id", "total_spend")
    pairs = activity.join(spend, ["window_start", "user_id"], "left").select(
        "window_start", "device_type", F.coalesce("total_spend", F.lit(0.0)).alias("total_spend")
    )
    return panels.revenue_by_device(pairs, from_ms)


def active_users_from_logs(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    """Distinct clicking users with a window start at or after ``from_ms``."""
    clicks = valid_rows(spark, root, CLICKS, from_ms)
    keyed = clicks.select(window_start("event_ts").alias("window_start"), "user_id")
    return panels.active_users(keyed, from_ms)


def total_processed_spend_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Spend of payments whose user clicked in the same window; null without clicks."""
    clicks, payments, _ = valid_inputs(spark, root)
    activity = windowed.click_activity(clicks).select("window_start", "user_id")
    spend = windowed.payment_spend(payments).select("window_start", "user_id", "total_spend")
    pairs = activity.join(spend, ["window_start", "user_id"], "left")
    return pairs.agg(
        F.when(F.count(F.lit(1)) > 0, F.coalesce(F.sum("total_spend"), F.lit(0.0))).alias("total_spend")
    )


def average_latency_from_logs(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    """Mean enriched latency over windows since ``from_ms``, zeros included."""
    return panels.average_metric(enriched_from_logs(spark, root, from_ms), from_ms, "avg_latency_ms")


def latest_latency_from_logs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest ``n`` enriched rows' latency, with their user.

    The order depends on window and user only, so the clicks alone decide
    which rows these are; payments and readings of others are left out
    before they are aggregated.
    """
    clicks, payments, readings = valid_inputs(spark, root)
    newest = windowed.click_activity(clicks).orderBy(F.desc("window_start"), "user_id").limit(n)
    paid = payments.withColumn("window_start", window_start("txn_ts"))
    spend = windowed.payment_spend(paid.join(newest, ["window_start", "user_id"], "left_semi").drop("window_start"))
    probed = readings.withColumn("window_start", window_start("reading_ts"))
    latency = windowed.server_latency(probed.join(spend, ["window_start", "server_id"], "left_semi").drop("window_start"))
    return panels.latest_latency(join_activity(newest, spend_with_latency(spend, latency)), n, with_user=True)

