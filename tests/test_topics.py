"""Streams over encoded and enriched topics: equal to batch, each message once, late events amended."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.contracts import ENRICHED_COLUMNS
from clickpulse.operators import panels, serving
from clickpulse.plans import end_to_end, wire
from clickpulse.plans import serving as serving_jobs
from clickpulse.plans.common import job_dir
from clickpulse.sources import hourly
from clickpulse.sources.landed import ENRICHED_MESSAGES, TOPIC_RECORDS, stream_table
from clickpulse.streaming import topics
from tests.compare import assert_same
from tests.conftest import data_dir


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet"))


def put(folder, name, rows, part):
    """Add a file to a table folder."""
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    pq.write_table(rows, os.path.join(folder, f"{name}.parquet", f"{part}.parquet"))


def same(left, right):
    assert_same(left.toPandas(), right.toPandas())


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (topics.read_click_topic_stream, wire.read_click_topic),
        (topics.read_payment_topic_stream, wire.read_payment_topic),
        (topics.read_server_metric_topic_stream, wire.read_server_metric_topic),
    ],
)
def test_typed_topics_equal_batch_across_restarts(spark, scratch, stream_job, batch_job):
    root = data_dir("odd")
    streamed = stream_job(spark, root, out=scratch).count()
    restarted = stream_job(spark, root, out=scratch)
    assert streamed == restarted.count()
    same(restarted, batch_job(spark, root, out=scratch))


def test_a_schema_registered_between_batches_is_used(spark, scratch):
    root, folder = data_dir("sf0.01"), os.path.join(scratch, "data")
    records, schemas = table(root, "topic_records"), table(root, "schema_registry")
    newer = {i.to_bytes(4, "big") for i in schemas.filter(pa.compute.equal(schemas["version"], 2))["schema_id"].to_pylist()}
    # Half of the messages with the old schema come first; all others are late or newer.
    early = [i % 2 == 0 and (value or b"")[1:5] not in newer for i, value in enumerate(records["msg_value"].to_pylist())]
    put(folder, "topic_records", records.filter(early), "a")
    put(folder, "schema_registry", schemas.filter(pa.compute.equal(schemas["version"], 1)), "a")
    stream = stream_table(spark, folder, TOPIC_RECORDS)
    seen = []

    def register(messages):
        """Called while the job runs, after its first batch was enriched."""
        if not seen:
            put(folder, "schema_registry", schemas.filter(pa.compute.equal(schemas["version"], 2)), "b")
            put(folder, "topic_records", records.filter([not e for e in early]), "b")
        seen.append(messages.count())

    topics.enrich_live_topics(spark, folder, out=scratch, messages=stream, send=register)
    live = topics.enrich_live_topics(spark, folder, out=scratch, messages=stream, send=register)
    same(live, end_to_end.end_to_end_dashboard(spark, root, out=scratch))
    # Every closed row was published with its last values, however often it changed.
    topic = os.path.join(job_dir(spark, "enrich_live_topics", scratch, folder), "enriched_topic")
    said = hourly.read(spark, topic, topics.PUBLISHED_SCHEMA)
    last = said.groupBy("window_start", "user_id").agg(F.max_by("total_spend", "revision").alias("said"), F.count("*").alias("times"))
    both = live.join(last, ["window_start", "user_id"])
    assert both.count() == last.count() > 0.9 * live.count()
    assert both.where(F.abs(F.col("said") - F.col("total_spend")) > 1e-6).count() == 0
    assert sum(seen) == said.count() and last.agg(F.max("times")).first()[0] > 1


def test_messages_written_twice_count_once(spark, scratch):
    root, folder = data_dir("sf0.001"), os.path.join(scratch, "data")
    os.makedirs(folder)
    shutil.copyfile(os.path.join(root, "schema_registry.parquet"), os.path.join(folder, "schema_registry.parquet"))
    put(folder, "topic_records", table(root, "topic_records"), "a")
    put(folder, "enriched_messages", table(root, "enriched_messages"), "a")
    batch = serving_jobs.append_serving_table(spark, root, out=scratch)
    for part in ("b", "c"):
        same(topics.serving_ingest_stream(spark, folder, out=scratch), batch)
        live = topics.end_to_end_stream(spark, folder, out=scratch)
        same(live, end_to_end.end_to_end_dashboard(spark, root, out=scratch))
        # A producer that was stopped writes its batch again: the same positions in a new file.
        put(folder, "topic_records", table(root, "topic_records"), part)
        put(folder, "enriched_messages", table(root, "enriched_messages"), part)


def test_upsert_stream_equals_one_pass(spark, scratch):
    root, folder = data_dir("odd"), os.path.join(scratch, "data")
    messages = table(root, "enriched_messages")
    half = messages.num_rows // 2
    put(folder, "enriched_messages", messages.slice(0, half), "a")
    topics.serving_upsert_stream(spark, folder, out=scratch)
    put(folder, "enriched_messages", messages.slice(half), "b")
    streamed = topics.serving_upsert_stream(spark, folder, out=scratch)
    same(streamed, serving.latest_per_key(serving_jobs.rows_from_topic(spark, root, keep_arrival=True)).select(*ENRICHED_COLUMNS))


def test_panels_follow_the_table_and_leave_old_hours_unread(spark, scratch, monkeypatch):
    root, folder = data_dir("odd"), os.path.join(scratch, "data")
    messages = table(root, "enriched_messages")
    lookback = 3_600_000
    put(folder, "enriched_messages", messages, "a")
    topics.refresh_panels(spark, folder, lookback, out=scratch)
    # Made up for the test: one more buyer in the newest window, and one three hours before.
    newest = serving_jobs.rows_from_topic(spark, root).agg(F.max("window_start")).first()[0]
    buyer = '{"window_start":%d,"window_end":%d,"user_id":"made-up","device_type":"tablet","click_count":2,"total_spend":5.5,"avg_latency_ms":1.0}'
    more = [(0, 10**9 + i, buyer % (t, t + 300_000), messages["arrived_at"][0].as_py()) for i, t in enumerate((newest, newest - 3 * lookback))]
    put(folder, "enriched_messages", pa.Table.from_pylist([dict(zip(messages.schema.names, m)) for m in more], schema=messages.schema), "b")
    read, asked = hourly.read, []

    def noted(spark, path, schema, hours=None, version=None):
        if schema is serving.TABLE_SCHEMA:
            asked.append(hours)
        return read(spark, path, schema, hours, version)

    monkeypatch.setattr(topics.hourly, "read", noted)
    log = topics.refresh_panels(spark, folder, lookback, out=scratch).where("batch_id = 1").collect()
    monkeypatch.undo()
    base = job_dir(spark, "refresh_panels", scratch, folder)
    whole = hourly.read(spark, os.path.join(base, "serving"), serving.TABLE_SCHEMA)
    assert all(hours is not None and len(set(hours)) < len(hourly.current(spark, os.path.join(base, "serving")).parts) for hours in asked)
    from_ms = whole.agg(F.max("window_end")).first()[0] - lookback
    expected = end_to_end.dashboard(whole, from_ms)
    assert {r.panel for r in log} == set(expected) and {r.from_ms for r in log} == {from_ms}
    for name, panel in expected.items():
        same(spark.read.parquet(os.path.join(base, "panels", name)), panel)


def test_empty_topics_give_empty_tables(spark, scratch):
    root, folder = data_dir("sf0.001"), os.path.join(scratch, "data")
    for name in ("topic_records", "enriched_messages", "schema_registry"):
        put(folder, name, table(root, name).slice(0, None if name == "schema_registry" else 0), "a")
    messages = stream_table(spark, folder, ENRICHED_MESSAGES)
    assert topics.serving_ingest_stream(spark, folder, out=scratch, messages=messages).count() == 0
    assert topics.refresh_panels(spark, folder, out=scratch).count() == 0
    assert topics.end_to_end_stream(spark, folder, out=scratch).count() == 0
