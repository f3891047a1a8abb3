"""Jobs that keep a stored serving table: load, expire, answer panels, repair late windows.

The table is partitioned by hour and outlives a run: pass ``table`` to work
on an existing one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, ENRICHED_COLUMNS, PAYMENTS, READINGS, RETENTION_MS, WINDOW_MS
from clickpulse.functions.time import event_time, window_start
from clickpulse.operators import panels, serving
from clickpulse.operators.enrich import enrich
from clickpulse.plans.common import job_dir, valid_inputs, write_parquet
from clickpulse.plans.serving import load_new_messages, messages
from clickpulse.sources import hourly

# Spend or latency that differs by no more than this counts as the same.
TOLERANCE = 1e-6


def dashboard(rows: DataFrame, from_ms: int | None = None) -> DataFrame:
    """All six panels in one table: ``panel``, ``position``, ``window_start``, ``device_type``, ``value``."""

    def panel(name: str, df: DataFrame, value: str, **keys: Column) -> DataFrame:
        kinds = {"position": "int", "window_start": "bigint", "device_type": "string"}
        return df.select(
            F.lit(name).alias("panel"),
            *[keys.get(k, F.lit(None)).cast(t).alias(k) for k, t in kinds.items()],
            F.col(value).cast("double").alias("value"),
        )

    window, device = F.col("window_start"), F.col("device_type")
    # Ten rows at most, so one task may number them.
    newest = panels.latest_latency(rows, 10, with_user=True).withColumn(
        "place",
        F.row_number().over(W.orderBy(F.desc("window_start"), F.asc_nulls_last("user_id"), F.asc_nulls_last("avg_latency_ms"))),
    )
    parts = [
        panel("clicks_by_device", panels.clicks_by_device(rows, from_ms), "clicks", window_start=window, device_type=device),
        panel("revenue_by_device", panels.revenue_by_device(rows, from_ms), "revenue", device_type=device),
        panel("active_users", panels.active_users(rows, from_ms), "active_users"),
        panel("average_latency", panels.average_metric(rows, from_ms), "average"),
        panel("total_spend", panels.total_processed_spend(rows), "total_spend"),
        panel("latest_latency", newest, "avg_latency_ms", window_start=window, position=F.col("place")),
    ]
    return reduce(DataFrame.unionByName, parts)


def serve_stored_dashboard(
    spark: SparkSession,
    root: str,
    as_of_ms: int | None = None,
    from_ms: int | None = None,
    table: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load new enriched messages into the stored table, expire old hours, answer all panels from it.

    Rows stay for a day before ``as_of_ms``, by default the arrival of the
    newest message. Messages that aren't JSON objects go to ``quarantine``.
    """
    folder = job_dir(spark, "serve_stored_dashboard", out, root)
    table = table or os.path.join(folder, "serving")
    msgs = messages(spark, root)
    if as_of_ms is None:
        as_of_ms = msgs.agg(F.unix_millis(F.max("arrived_at"))).first()[0] or 0
    cutoff = int(as_of_ms) - RETENTION_MS
    write_parquet(serving.quarantined_messages(msgs), os.path.join(folder, "quarantine"))
    load_new_messages(msgs, table, cutoff)
    hourly.expire(spark, table, serving.expired(cutoff))
    return dashboard(serving.since(hourly.read(spark, table, serving.LOADED_SCHEMA), cutoff), from_ms)


def late_corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows of ``corrected`` that ``published`` lacks (``is_new``) or has with other values."""
    old = published.select("window_start", "user_id", F.struct("device_type", "click_count", "total_spend", "avg_latency_ms").alias("old"))

    def moved(c: str) -> Column:
        return F.abs(F.col(c) - F.col(f"old.{c}")) > TOLERANCE

    differs = (
        (F.col("device_type") != F.col("old.device_type"))
        | (F.col("click_count") != F.col("old.click_count"))
        | moved("total_spend")
        | moved("avg_latency_ms")
    )
    return (
        corrected.join(old, ["window_start", "user_id"], "left")
        .where(F.col("old").isNull() | differs)
        .select(*ENRICHED_COLUMNS, F.col("old").isNull().alias("is_new"))
    )


def replace_rows(rows: DataFrame, table: str) -> None:
    """Put ``rows`` into ``table`` in place of those with the same window and user.

    Only the hours that ``rows`` touch are read and rewritten, in one step.
    """
    key = ["window_start", "user_id"]
    other = lambda fresh, held: fresh.unionByName(held.join(fresh.select(*key), key, "left_anti"))
    hourly.merge(rows.select(*ENRICHED_COLUMNS), table, other)


def correct_late_windows(spark: SparkSession, root: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Find the enriched rows that late events changed and repair exactly those in the serving table.

    What was published counts only events that arrived before their window
    closed, the stream's delay included. Without an existing ``table`` the
    published rows are written first. A rerun leaves the table unchanged.
    """
    folder = job_dir(spark, "correct_late_windows", out, root)
    table = table or os.path.join(folder, "serving")
    inputs = valid_inputs(spark, root)
    in_time = [
        rows.where(F.col("arrived_at") < event_time(window_start(c.time_field) + F.lit(WINDOW_MS + c.delay_ms)))
        for rows, c in zip(inputs, (CLICKS, PAYMENTS, READINGS), strict=True)
    ]
    published = write_parquet(enrich(*in_time), os.path.join(folder, "published"))
    if not hourly.current(spark, table).number:
        hourly.append(published, table)
    fixes = write_parquet(late_corrections(published, enrich(*inputs)), os.path.join(folder, "corrections"))
    replace_rows(fixes, table)
    return fixes
