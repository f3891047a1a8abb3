"""Continuous jobs over encoded topics and the enriched topic.

Every job takes its messages from a table folder or, as ``messages``, from
any streaming DataFrame with the same columns, such as a live topic (see
``sources.kafka``). Progress is kept in a checkpoint, and every step can be
repeated without adding rows: messages are known by their topic position,
enriched rows by window and user. A stopped job resumes after its last whole
micro-batch, and a message that the source holds twice counts once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.contracts import CLICKS, ENRICHED_COLUMNS, ENRICHED_SCHEMA, PAYMENTS, READINGS, TOPICS, TopicContract
from clickpulse.functions.time import window_start
from clickpulse.functions.validation import only_valid
from clickpulse.operators import panels, serving
from clickpulse.operators.enrich import enrich
from clickpulse.operators.publish import enriched_message
from clickpulse.operators.wire import decode_topic
from clickpulse.plans.common import job_dir, side_by_side, write_parquet
from clickpulse.plans.enrichment import ROW_KEY
from clickpulse.plans.serving import load_new_messages, merge_serving, newest_in_table
from clickpulse.plans.stored import late_corrections, replace_rows
from clickpulse.plans.wire import decode_envelopes, typed_rows
from clickpulse.sources import hourly
from clickpulse.sources.landed import ENRICHED_MESSAGES, TOPIC_RECORDS, stream_table
from clickpulse.sources.registry import Registry
from clickpulse.streaming.runs import each_batch, read_sink, write_batch

LOOKBACK_MS = 5 * 60 * 1000


def _outcome(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("outcome", F.when(F.col("reject_reason").isNull(), "decoded").otherwise("rejected"))


def _typed_topic(spark: SparkSession, root: str, contract: TopicContract, out, trigger, max_files, messages) -> DataFrame:
    folder = job_dir(spark, f"read_{contract.name}_topic_stream", out, root)
    table = os.path.join(folder, "decoded")
    stream = stream_table(spark, root, TOPIC_RECORDS, max_files) if messages is None else messages

    def decode(batch: DataFrame, batch_id: int) -> None:
        # The registry is read anew each time: schemas may be registered while the job runs.
        write_batch(_outcome(decode_topic(batch, Registry.load(spark, root), contract)), table, batch_id, "outcome")

    each_batch(stream, decode, os.path.join(folder, "checkpoint"), trigger)
    position = [T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType())]
    kept = [T.StructField("schema_id", T.LongType()), T.StructField("outcome", T.StringType())]
    schema = T.StructType([*contract.payload_schema.fields, *position, *kept])
    return read_sink(spark, table, schema).where("outcome = 'decoded'").select(*schema.names[:-1])


def read_click_topic_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode the click topic continuously into a typed table (exactly once per message)."""
    return _typed_topic(spark, root, CLICKS, out, trigger, max_files, messages)


def read_payment_topic_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode the payment topic continuously into a typed table (exactly once per message)."""
    return _typed_topic(spark, root, PAYMENTS, out, trigger, max_files, messages)


def read_server_metric_topic_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode the server metric topic continuously into a typed table (exactly once per message)."""
    return _typed_topic(spark, root, READINGS, out, trigger, max_files, messages)


def _serving_job(
    spark: SparkSession, job: str, root: str, out, trigger, max_files, messages, after: Callable[[str, str, int], None] | None = None
) -> tuple[str, str]:
    """Load the enriched topic into a serving table, then call ``after(folder, table, batch id)``."""
    folder = job_dir(spark, job, out, root)
    table = os.path.join(folder, "serving")
    stream = stream_table(spark, root, ENRICHED_MESSAGES, max_files) if messages is None else messages

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(serving.quarantined_messages(batch), os.path.join(folder, "quarantine"), batch_id)
        load_new_messages(batch, table)
        if after:
            after(folder, table, batch_id)

    each_batch(stream, load, os.path.join(folder, "checkpoint"), trigger)
    return folder, table


def serving_ingest_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Load the enriched topic continuously into the hour-partitioned serving table, each message once."""
    _, table = _serving_job(spark, "serving_ingest_stream", root, out, trigger, max_files, messages)
    return hourly.read(spark, table, serving.LOADED_SCHEMA).select(*ENRICHED_COLUMNS)


def serving_upsert_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Keep an upserted serving table current: one row per window and user, latest arrival.

    Each micro-batch of enriched messages is merged into the table: only
    the hours it touches are read, merged and replaced (``merge_serving``),
    so a replayed batch merges to the same result and the table always
    equals one pass over every message seen.
    """
    folder = job_dir(spark, "serving_upsert_stream", out, root)
    table = os.path.join(folder, "serving")
    stream = stream_table(spark, root, ENRICHED_MESSAGES, max_files) if messages is None else messages
    merge = lambda batch, _: merge_serving(serving.serving_rows(batch, keep_arrival=True), table)
    each_batch(stream, merge, os.path.join(folder, "checkpoint"), trigger)
    return hourly.read(spark, table, serving.TABLE_SCHEMA).select(*ENRICHED_COLUMNS)


# Per hour of the serving table: its rows and spend, and the writes that they were counted from.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("serving_rows", T.LongType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("writes", T.StringType()),
        T.StructField(hourly.PARTITION, T.LongType()),
    ]
)


def update_totals(spark: SparkSession, table: str, totals: str) -> DataFrame:
    """Bring the totals per hour up to date; only hours that changed since are read."""
    now, counted = hourly.current(spark, table), hourly.read(spark, totals, TOTALS_SCHEMA)
    writes = {hour: ",".join(names) for hour, names in now.parts.items()}
    known = {r[hourly.PARTITION]: r.writes for r in counted.select(hourly.PARTITION, "writes").collect()}
    changed = [hour for hour in writes if known.get(hour) != writes[hour]]
    if changed or known.keys() - writes.keys():
        rows = hourly.read(spark, table, serving.TABLE_SCHEMA, changed, now)
        sums = rows.groupBy(hourly.PARTITION).agg(F.count("*").alias("serving_rows"), F.sum("total_spend").alias("spend"))
        names = spark.createDataFrame([(h, writes[h]) for h in changed], "hour long, writes string")
        sums = sums.join(names, F.col(hourly.PARTITION).eqNullSafe(F.col("hour"))).select(*TOTALS_SCHEMA.names)
        hourly.replace(sums, totals, lambda hour: hour not in writes)
    return hourly.read(spark, totals, TOTALS_SCHEMA)


def current_panels(spark: SparkSession, table: str, totals: str, lookback_ms: int, newest: int = 10) -> tuple[int, dict[str, DataFrame]]:
    """The range's start and the six panels of a serving table, without reading its old hours.

    The range ends at the newest window and reaches back ``lookback_ms``.
    Total spend comes from the totals per hour, the other panels from the
    hours of the range and those that hold the ``newest`` rows.
    """
    per_hour = update_totals(spark, table, totals)
    now = hourly.current(spark, table)
    from_ms = (newest_in_table(spark, table, "window_end") or 0) - int(lookback_ms)
    counts = {r[0]: r[1] for r in per_hour.select(hourly.PARTITION, "serving_rows").collect() if r[0] is not None}
    latest, found = [], 0
    for hour in sorted(counts, reverse=True):
        if found < newest:
            latest.append(hour)
            found += counts[hour]
    in_range = [hour for hour in counts if hour >= from_ms - from_ms % serving.HOUR_MS]
    rows = hourly.read(spark, table, serving.TABLE_SCHEMA, in_range, now)
    return from_ms, {
        "clicks_by_device": panels.clicks_by_device(rows, from_ms),
        "revenue_by_device": panels.revenue_by_device(rows, from_ms),
        "active_users": panels.active_users(rows, from_ms),
        "average_latency": panels.average_metric(rows, from_ms),
        "total_processed_spend": per_hour.agg(F.sum("spend").alias("total_spend")),
        "latest_latency": panels.latest_latency(hourly.read(spark, table, serving.TABLE_SCHEMA, latest, now), newest),
    }


REFRESH_SCHEMA = "as_of_ms long, from_ms long, panel string, rows long, batch_id long"


def _refresh(spark: SparkSession, lookback_ms: int) -> Callable[[str, str, int], None]:
    def refresh(folder: str, table: str, batch_id: int) -> None:
        if not any(hour is not None for hour in hourly.current(spark, table).parts):
            return
        from_ms, found = current_panels(spark, table, os.path.join(folder, "totals"), lookback_ms)

        def store(name: str, panel: DataFrame) -> tuple:
            stored = write_parquet(panel, os.path.join(folder, "panels", name))
            return from_ms + int(lookback_ms), from_ms, name, stored.count()

        entries = side_by_side(*(partial(store, *named) for named in found.items()))
        log = spark.createDataFrame(entries, REFRESH_SCHEMA.rpartition(",")[0])
        write_batch(log.coalesce(1), os.path.join(folder, "refresh_log"), batch_id)

    return refresh


def refresh_panels(
    spark: SparkSession,
    root: str,
    lookback_ms: int = LOOKBACK_MS,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """After each append to the serving table, recompute the six dashboard panels.

    The range ends at the newest window in the table and reaches back
    ``lookback_ms`` (5 minutes, as the dashboard asks). Each panel's latest
    snapshot is written to ``panels/<name>``; a refresh log records, per
    micro-batch, the range used and the rows each panel returned, and is
    what this job returns.
    """
    folder, _ = _serving_job(spark, "refresh_panels", root, out, trigger, max_files, messages, _refresh(spark, lookback_ms))
    log = read_sink(spark, os.path.join(folder, "refresh_log"), REFRESH_SCHEMA)
    return log.select("batch_id", "as_of_ms", "from_ms", "panel", "rows")


# The published enriched topic: each row's message, and the version of the topic that it came with.
PUBLISHED_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields
    + [T.StructField("msg_value", T.StringType()), T.StructField("revision", T.LongType()), T.StructField(hourly.PARTITION, T.LongType())]
)


def closed_before(spark: SparkSession, typed: dict[TopicContract, str]) -> int | None:
    """Windows that end by this instant are closed: every topic's newest event, less its delay, has passed it."""
    newest = [
        newest_in_table(spark, table, c.time_field, T.StructType([T.StructField(c.time_field, T.LongType()), T.StructField(hourly.PARTITION, T.LongType())]))
        for c, table in typed.items()
    ]
    return None if None in newest else min(n - c.delay_ms for n, c in zip(newest, typed))


def publish_closed(
    spark: SparkSession, table: str, topic: str, closed_ms: int, touched: set[int], send: Callable[[DataFrame], object] | None = None
) -> None:
    """Publish the rows of closed windows that are new or have changed since they were published.

    Looks at the ``touched`` hours and at those from the newest published
    window on; all others were published before.
    """
    last, rows = newest_in_table(spark, topic), hourly.current(spark, table)
    hours = {h for h in rows.parts if h is not None and (h in touched or last is None or h + serving.HOUR_MS > last)}
    closed = hourly.read(spark, table, serving.TABLE_SCHEMA, hours, rows).where(F.col("window_end") <= closed_ms)
    said = hourly.read(spark, topic, PUBLISHED_SCHEMA, hours)
    newest = said.groupBy(*ROW_KEY).agg(F.max_by(F.struct(*ENRICHED_COLUMNS), "revision").alias("row")).select("row.*")
    revision = F.lit(hourly.current(spark, topic).next).cast("long")
    fresh = late_corrections(newest, closed).withColumns({"msg_value": enriched_message(), "revision": revision})
    fresh = hourly.with_partition(fresh).select(*PUBLISHED_SCHEMA.names)
    if send:
        send(fresh.select(*ROW_KEY, "msg_value"))
    hourly.append(fresh, topic)


def _enrich_live(
    spark: SparkSession, job: str, root: str, out, trigger, max_files, messages, send, after: Callable[[str, str, int], None] | None = None
) -> DataFrame:
    folder = job_dir(spark, job, out, root)
    table, topic = os.path.join(folder, "serving"), os.path.join(folder, "enriched_topic")
    typed = {c: os.path.join(folder, "typed", c.name) for c in TOPICS}
    stream = stream_table(spark, root, TOPIC_RECORDS, max_files) if messages is None else messages

    def absorb(batch: DataFrame, batch_id: int) -> None:
        decoded = _outcome(decode_envelopes(batch, Registry.load(spark, root)))
        decoded = write_batch(decoded, os.path.join(folder, "decoded"), batch_id, "outcome", "topic")
        events = {
            c: hourly.with_partition(
                only_valid(typed_rows(decoded, c), c).withColumn("window_start", window_start(c.time_field))
            )
            for c in TOPICS
        }
        for c, rows in events.items():
            hourly.append_missing(rows.dropDuplicates(serving.POSITION), typed[c], serving.POSITION)
        windows = reduce(DataFrame.union, [rows.select("window_start", hourly.PARTITION) for rows in events.values()])
        windows = write_parquet(windows.distinct(), os.path.join(folder, "touched"))
        # One value per hour that the batch has events of; each is a folder of the tables above.
        hours = {r[0] for r in windows.select(hourly.PARTITION).distinct().collect()}
        whole = [
            hourly.read(spark, typed[c], events[c].schema, hours).join(windows.select("window_start"), "window_start", "left_semi")
            for c in (CLICKS, PAYMENTS, READINGS)
        ]
        replace_rows(enrich(*whole), table)
        closed = closed_before(spark, typed)
        if closed is not None:
            publish_closed(spark, table, topic, closed, hours, send)
        if after:
            after(folder, table, batch_id)

    each_batch(stream, absorb, os.path.join(folder, "checkpoint"), trigger)
    return hourly.read(spark, table, serving.TABLE_SCHEMA).select(*ENRICHED_COLUMNS)


def enrich_live_topics(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
    send: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Enrich the encoded topics continuously, and amend published windows when late events arrive.

    Each micro-batch is decoded with the schemas registered by then, and its
    events join the typed tables, each once. The windows that it touches are
    then enriched again from all their events, however late some came, and
    take the place of their old rows in the serving table. Rows of closed
    windows are published as JSON messages, and again when they change;
    ``send(messages)`` also gets them, for a live broker, where a message may
    repeat after a failure. Returns the serving table, open windows included.
    """
    return _enrich_live(spark, "enrich_live_topics", root, out, trigger, max_files, messages, send)


def end_to_end_stream(
    spark: SparkSession,
    root: str,
    lookback_ms: int = LOOKBACK_MS,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Encoded topics to dashboard numbers, continuously.

    Does what ``enrich_live_topics`` does and refreshes the six panels after
    each micro-batch. Returns the serving table's rows.
    """
    return _enrich_live(spark, "end_to_end_stream", root, out, trigger, max_files, messages, None, _refresh(spark, lookback_ms))
