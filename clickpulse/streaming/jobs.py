"""Continuous jobs over the landed topics.

Every job reads its input as a file stream or takes the caller's streams of
landed rows, keeps its progress in a checkpoint below the job folder and
writes to a sink whose commits are tied to that checkpoint, so a stopped or
failed job resumes after the last committed micro-batch without losing or
repeating output. The job functions run until the input available at start
is processed (``availableNow``) and return the sink's contents; ``trigger``
can be set to a processing-time interval for an always-on deployment, and
``max_files`` bounds the files a micro-batch takes, so replaying a large
backlog runs as a series of bounded batches instead of one huge one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, ENRICHED_COLUMNS, PAYMENTS, READINGS, TOPICS, WINDOW_MS, TopicContract
from clickpulse.functions.time import duration, window_start
from clickpulse.functions.validation import only_valid
from clickpulse.operators import windowed
from clickpulse.operators.enrich import enrich
from clickpulse.plans.common import job_dir, valid_rows
from clickpulse.session import path_exists
from clickpulse.sources.landed import stream_landed
from clickpulse.streaming.runs import append_parquet, read_progress, read_sink, stateful_settings
from clickpulse.streaming.watermarks import with_watermark

# Streams of landed rows by topic name, in place of the table folders.
Streams = dict[str, DataFrame] | None


def watermarked(
    spark: SparkSession, root: str, contract: TopicContract, max_files: int | None = None, streams: Streams = None
) -> DataFrame:
    """Valid rows of one landed topic as a watermarked stream."""
    rows = (streams or {}).get(contract.topic)
    rows = stream_landed(spark, root, contract, max_files) if rows is None else rows
    return with_watermark(only_valid(rows, contract), contract)


def _windowed_stream(spark, root, contract, view: Callable[[DataFrame], DataFrame], job: str, out, trigger, max_files, streams):
    stateful_settings(spark)
    folder = job_dir(spark, job, out, root)
    sink = os.path.join(folder, "sink")
    stream = view(watermarked(spark, root, contract, max_files, streams))
    append_parquet(stream, sink, os.path.join(folder, "checkpoint"), trigger, os.path.join(folder, "progress"))
    return read_sink(spark, sink, stream.schema)


def windowed_clicks_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    streams: Streams = None,
) -> DataFrame:
    """Clicks per window and user, appended as each window closes (5 s watermark)."""
    return _windowed_stream(spark, root, CLICKS, windowed.windowed_clicks, "windowed_clicks_stream", out, trigger, max_files, streams)


def windowed_payments_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    streams: Streams = None,
) -> DataFrame:
    """Spend per window and user, appended as each window closes (5 s watermark)."""
    return _windowed_stream(spark, root, PAYMENTS, windowed.windowed_payments, "windowed_payments_stream", out, trigger, max_files, streams)


def windowed_server_latency_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    streams: Streams = None,
) -> DataFrame:
    """Mean latency per window and server, appended as each window closes (10 s watermark)."""
    return _windowed_stream(spark, root, READINGS, windowed.windowed_server_latency, "windowed_server_latency_stream", out, trigger, max_files, streams)


def enrichment_stream(spark: SparkSession, root: str, max_files: int | None = None, streams: Streams = None) -> DataFrame:
    """The flagship enrichment over watermarked streams (append mode)."""
    return enrich(*[watermarked(spark, root, c, max_files, streams) for c in (CLICKS, PAYMENTS, READINGS)])


def enrich_events_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    streams: Streams = None,
) -> DataFrame:
    """Run the enrichment continuously; each window's rows are appended once it closes.

    Three windowed aggregates and two stream-stream joins hold state until
    the global watermark passes a window's end; then its rows are emitted
    and its state dropped. Returns the sink's rows.
    """
    stateful_settings(spark)
    folder = job_dir(spark, "enrich_events_stream", out, root)
    sink = sink or os.path.join(folder, "sink")
    checkpoint = checkpoint or os.path.join(folder, "checkpoint")
    stream = enrichment_stream(spark, root, max_files, streams)
    append_parquet(stream, sink, checkpoint, trigger, os.path.join(os.path.dirname(checkpoint.rstrip("/")), "progress"))
    return read_sink(spark, sink, stream.schema).select(*ENRICHED_COLUMNS)


def replay_enrichment(
    spark: SparkSession,
    root: str,
    mode: str = "resume",
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    streams: Streams = None,
) -> DataFrame:
    """Restart the continuous enrichment.

    ``resume`` restarts from the existing checkpoint: only input not yet
    processed is read and no closed window is emitted again. ``replay``
    reads every retained message again into a fresh sink with a fresh
    checkpoint, leaving the earlier output untouched.
    """
    folder = job_dir(spark, "replay_enrichment", out, root)
    if mode == "resume":
        sink, checkpoint = os.path.join(folder, "sink"), os.path.join(folder, "checkpoint")
    elif mode == "replay":
        n = 0
        while path_exists(spark, os.path.join(folder, f"replay-{n}")):
            n += 1
        base = os.path.join(folder, f"replay-{n}")
        sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    else:
        raise ValueError("mode must be 'resume' or 'replay'")
    return enrich_events_stream(spark, root, out, trigger, sink=sink, checkpoint=checkpoint, max_files=max_files, streams=streams)


def _counted(rows: DataFrame) -> DataFrame:
    """Rows per window, as the stream counts them before it closes the window."""
    return windowed.flat_window(rows.groupBy(F.window("event_time", duration(WINDOW_MS))).agg(F.count("*").alias("counted")))


def _drops(spark: SparkSession, root: str, contract: TopicContract, folder: str, trigger, max_files) -> DataFrame:
    """Rows of each closed window of one topic, and how many of them the watermark dropped."""
    folder = os.path.join(folder, contract.name)
    counts, log = os.path.join(folder, "counts"), os.path.join(folder, "progress")
    stream = _counted(watermarked(spark, root, contract, max_files))
    append_parquet(stream, counts, os.path.join(folder, "checkpoint"), trigger, log)
    emitted = read_sink(spark, counts, stream.schema).select("window_start", "counted")
    closed = read_progress(spark, log).agg(F.unix_millis(F.max(F.to_timestamp("watermark")))).first()[0] or 0
    rows = valid_rows(spark, root, contract).groupBy(window_start(contract.time_field).alias("window_start"))
    rows = rows.agg(F.count("*").alias("rows_in_window")).where(F.col("window_start") + WINDOW_MS <= closed)
    dropped = F.col("rows_in_window") - F.coalesce("counted", F.lit(0))
    return rows.join(emitted, "window_start", "left").select(
        F.lit(contract.name).alias("source"), "window_start", "rows_in_window", dropped.alias("dropped_rows")
    )


def late_event_drops(
    spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None, max_files: int | None = None
) -> DataFrame:
    """Per topic and closed window, its rows and how many came too late to count.

    Each topic runs as a watermarked stream that counts rows per window. What
    it emitted is compared with all rows of the window, since Spark's own
    metric counts late rows only after joining those of one window.
    """
    stateful_settings(spark)
    folder = job_dir(spark, "late_event_drops", out, root)
    return reduce(DataFrame.unionByName, [_drops(spark, root, c, folder, trigger, max_files) for c in TOPICS])
