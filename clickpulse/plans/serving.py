"""Serving-table jobs over the enriched JSON topic, and the dashboard panels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.contracts import ENRICHED_COLUMNS, RETENTION_MS
from clickpulse.operators import panels, serving
from clickpulse.operators.rollup import hourly_rollup
from clickpulse.plans.common import job_dir, write_parquet
from clickpulse.sources import hourly
from clickpulse.sources.landed import ENRICHED_MESSAGES, read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The enriched topic, from its earliest retained offset."""
    return read_table(spark, root, ENRICHED_MESSAGES)


def rows_from_topic(spark: SparkSession, root: str, keep_arrival: bool = False) -> DataFrame:
    """Serving rows parsed straight from the enriched topic."""
    return serving.serving_rows(messages(spark, root), keep_arrival)


def read_enriched_json(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null enriched message typed by the serving schema, corrupt ones flagged."""
    return serving.read_enriched_json(messages(spark, root))


def load_new_messages(msgs: DataFrame, table: str, cutoff_ms: int | None = None) -> None:
    """Append the serving rows of messages that ``table`` doesn't hold yet.

    A message is known by its topic position, so a load that is repeated, or
    was interrupted halfway, adds only what is missing. Rows of windows
    before ``cutoff_ms`` have expired and aren't loaded.
    """
    rows = hourly.with_partition(serving.serving_rows(msgs, keep_arrival=True))
    if cutoff_ms is not None:
        rows = serving.since(rows, cutoff_ms)
    hourly.append_missing(rows.select(*serving.LOADED_SCHEMA.names), table, serving.POSITION)


def load_serving(spark: SparkSession, root: str, folder: str) -> str:
    """Load new messages of the enriched topic into ``folder/serving``; quarantine the rest."""
    msgs = messages(spark, root)
    write_parquet(serving.quarantined_messages(msgs), os.path.join(folder, "quarantine"))
    table = os.path.join(folder, "serving")
    load_new_messages(msgs, table)
    return table


def append_serving_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the enriched topic's new messages to the hour-partitioned table; returns the table."""
    table = load_serving(spark, root, job_dir(spark, "append_serving_table", out, root))
    return hourly.read(spark, table, serving.LOADED_SCHEMA).select(*ENRICHED_COLUMNS)


def newest_in_table(
    spark: SparkSession, table: str, column: str = "window_start", schema: T.StructType = serving.TABLE_SCHEMA
) -> int | None:
    """The largest ``column`` value in the newest hour of a stored table; only that hour is read."""
    now = hourly.current(spark, table)
    hours = [h for h in now.parts if h is not None]
    if not hours:
        return None
    value = hourly.read(spark, table, schema, [max(hours)], now).agg(F.max(column)).first()[0]
    return None if value is None else int(value)


def newest_window_end(spark: SparkSession, table: str) -> int | None:
    """The end of the newest window in a stored table (see ``newest_in_table``)."""
    return newest_in_table(spark, table, "window_end")


def apply_serving_retention(
    spark: SparkSession,
    root: str,
    as_of_ms: int | None = None,
    keep_ms: int = RETENTION_MS,
    out: str | None = None,
) -> DataFrame:
    """Expire serving rows whose window started more than ``keep_ms`` before ``as_of_ms``.

    Loads the table, empties the hours that lie wholly before the cutoff
    (and the partition of rows with no window), and returns the rows
    that remain at or after the cutoff. ``as_of_ms=None`` means the newest
    window start in the table.
    """
    table = load_serving(spark, root, job_dir(spark, "apply_serving_retention", out, root))
    if as_of_ms is None:
        newest = newest_in_table(spark, table)
        as_of_ms = newest if newest is not None else 0
    cutoff = int(as_of_ms) - int(keep_ms)
    hourly.expire(spark, table, serving.expired(cutoff))
    return serving.since(hourly.read(spark, table, serving.LOADED_SCHEMA), cutoff).select(*ENRICHED_COLUMNS)


def merge_serving(incoming: DataFrame, table: str) -> None:
    """Merge serving rows (with arrival columns) into an upserted table.

    Only the hours that ``incoming`` touches are read and replaced, in one
    step; applying messages in several merges gives the same table as one pass.
    """
    keyed = incoming.where(F.col("window_start").isNotNull() & F.col("user_id").isNotNull())
    newest = lambda fresh, held: hourly.with_partition(serving.latest_per_key(fresh.unionByName(held)))
    hourly.merge(keyed, table, newest)


def upsert_serving_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per window and user, the most recently arrived message's values."""
    folder = job_dir(spark, "upsert_serving_rows", out, root)
    table = os.path.join(folder, "serving")
    merge_serving(rows_from_topic(spark, root, keep_arrival=True), table)
    return hourly.read(spark, table, serving.TABLE_SCHEMA).select(*ENRICHED_COLUMNS)


def serving_rows_since(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    """Serving rows with ``window_start >= from_ms`` (duplicates kept)."""
    return serving.since(rows_from_topic(spark, root), from_ms)


def clicks_by_device(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    return panels.clicks_by_device(rows_from_topic(spark, root), from_ms)


def revenue_by_device(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    return panels.revenue_by_device(rows_from_topic(spark, root), from_ms)


def active_users(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    return panels.active_users(rows_from_topic(spark, root), from_ms)


def approx_active_users(spark: SparkSession, root: str, from_ms: int | None = None) -> DataFrame:
    return panels.approx_active_users(rows_from_topic(spark, root), from_ms)


def average_latency(
    spark: SparkSession, root: str, from_ms: int | None = None, column: str = "avg_latency_ms"
) -> DataFrame:
    return panels.average_metric(rows_from_topic(spark, root), from_ms, column)


def total_processed_spend(spark: SparkSession, root: str) -> DataFrame:
    return panels.total_processed_spend(rows_from_topic(spark, root))


def latest_latency(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return panels.latest_latency(rows_from_topic(spark, root), n)


def serving_hourly_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly rollup of the serving rows by device, stored beside the serving table."""
    folder = job_dir(spark, "serving_hourly_rollup", out, root)
    return write_parquet(hourly_rollup(rows_from_topic(spark, root)), os.path.join(folder, "rollup"))
