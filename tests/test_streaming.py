"""Streams over landed topics: equal to batch when nothing is late, exactly once across restarts, late rows counted."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS
from clickpulse.plans import enrichment
from clickpulse.plans.common import job_dir
from clickpulse.streaming import jobs
from clickpulse.streaming.runs import read_progress
from tests.conftest import data_dir


def _copy_tables(root: str, folder: str, names=("click_log", "payment_log", "server_readings")) -> str:
    """The landed tables as folders of files, the layout a stream watches."""
    for name in names:
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        shutil.copy(os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
    return folder


def _sentinel(folder: str, far_ms: int) -> None:
    """Append one far-future row to each landed table so every window closes.

    The rows are made up for the test: a dummy user and server whose own
    window never closes, so they never reach the output.
    """
    rows = {
        "click_log": dict(event_id="tick", user_id="tick", session_id="tick", page_url="tick", event_ts=far_ms, device_type="tick"),
        "payment_log": dict(txn_id="tick", user_id="tick", amount=0.0, server_id="tick", txn_ts=far_ms),
        "server_readings": dict(metric_id="tick", server_id="tick", cpu_utilization=0.0, latency_ms=0.0, reading_ts=far_ms),
    }
    for name, row in rows.items():
        base = pq.read_table(os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
        last = max(base.column("arrived_at").to_pylist())
        extra = pa.Table.from_pylist(
            [{**row, "topic_partition": 0, "topic_offset": 10**12, "arrived_at": last}], schema=base.schema
        )
        pq.write_table(extra, os.path.join(folder, f"{name}.parquet", "part-1.parquet"))


def test_enrichment_stream_equals_batch_once_flushed(spark, scratch):
    root = data_dir("sf0.01")
    folder = _copy_tables(root, os.path.join(scratch, "data"))
    first = jobs.enrich_events_stream(spark, folder, out=scratch)
    batch = enrichment.enriched_from_logs(spark, root)
    assert first.exceptAll(batch).count() == 0  # each emitted row is final
    _sentinel(folder, 4_000_000_000_000)
    flushed = jobs.enrich_events_stream(spark, folder, out=scratch).where(F.col("user_id") != "tick")
    assert flushed.count() == batch.count()
    assert flushed.exceptAll(batch).count() == 0


def test_replay_resumes_or_starts_fresh(spark, scratch):
    root = data_dir("sf0.01")
    folder = _copy_tables(root, os.path.join(scratch, "data"))
    first = jobs.replay_enrichment(spark, folder, "resume", out=scratch)
    n = first.count()
    resumed = jobs.replay_enrichment(spark, folder, "resume", out=scratch)
    assert resumed.count() == n  # nothing emitted twice
    assert resumed.groupBy("window_start", "user_id").count().where("count > 1").count() == 0
    fresh = jobs.replay_enrichment(spark, folder, "replay", out=scratch)
    assert fresh.count() == n and fresh.exceptAll(resumed).count() == 0


def test_windowed_streams_emit_closed_windows_once(spark, scratch):
    root = data_dir("sf0.01")
    folder = _copy_tables(root, os.path.join(scratch, "data"))
    out = jobs.windowed_clicks_stream(spark, folder, out=scratch)
    again = jobs.windowed_clicks_stream(spark, folder, out=scratch)
    assert out.count() == again.count()
    batch = enrichment.windowed_clicks(spark, root)
    assert out.exceptAll(batch).count() == 0
    for fn, view in ((jobs.windowed_payments_stream, enrichment.windowed_payments),
                     (jobs.windowed_server_latency_stream, enrichment.windowed_server_latency)):
        assert fn(spark, folder, out=scratch).exceptAll(view(spark, root)).count() == 0


def test_streams_over_empty_topics_return_empty_tables(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "empty")
    for name in ("click_log", "payment_log", "server_readings"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        base = pq.read_table(os.path.join(root, f"{name}.parquet"))
        pq.write_table(base.slice(0, 0), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
    assert jobs.windowed_clicks_stream(spark, folder, out=scratch).count() == 0
    assert jobs.enrich_events_stream(spark, folder, out=scratch).count() == 0


def made_up_clicks(schema, arrived, clicks):
    """Clicks made up for the test: user, device and event time."""
    rows = [
        dict(event_id=f"e{i}", user_id=u, session_id="s", page_url="/p", event_ts=t, device_type=d, topic_partition=0, topic_offset=i, arrived_at=arrived)
        for i, (u, d, t) in enumerate(clicks)
    ]
    return pa.Table.from_pylist(rows, schema=schema)


def test_late_clicks_are_dropped_and_all_counted(spark, scratch):
    folder = os.path.join(scratch, "late")
    for name in ("click_log", "payment_log", "server_readings"):
        base = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        pq.write_table(base.slice(0, 0), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
        if name == "click_log":
            schema, arrived = base.schema, base.column("arrived_at")[0].as_py()
    t0 = 1_704_067_200_000
    parts = [
        [("u1", "mobile", t0), ("tick", "tick", t0 + 400_000)],
        [("tick", "tick", t0 + 410_000)],
        [("u1", "tablet", t0 + i) for i in range(50)] + [("u2", "mobile", t0 + 5)],
        *[[("tick", "tick", t0 + 500_000 + i)] for i in range(6)],
    ]
    # Spark remembers two batches only; the log must know them all.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for n, clicks in enumerate(parts):
            path = os.path.join(folder, "click_log.parquet", f"part-{n + 1}.parquet")
            pq.write_table(made_up_clicks(schema, arrived, clicks), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        os.utime(os.path.join(folder, "click_log.parquet", "part-0.parquet"), (1_600_000_000,) * 2)
        first = jobs.windowed_clicks_stream(spark, folder, out=scratch, max_files=1).where("user_id like 'u%'").collect()
        drops = jobs.late_event_drops(spark, folder, out=scratch, max_files=1).collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert [(r.window_start - t0, r.click_count, r.device_type) for r in first] == [(0, 1, "mobile")]
    assert [(r.source, r.window_start - t0, r.rows_in_window, r.dropped_rows) for r in drops] == [("click_log", 0, 52, 51)]
    log = read_progress(spark, os.path.join(job_dir(spark, "windowed_clicks_stream", scratch, folder), "progress"))
    assert log.where("input_rows > 0").count() == len(parts)
    assert log.agg(F.sum("input_rows")).first()[0] == sum(map(len, parts))


def test_a_passed_in_stream_resumes(spark, scratch):
    folder = _copy_tables(data_dir("sf0.001"), os.path.join(scratch, "data"), ("click_log",))
    clicks = lambda: {CLICKS.topic: spark.readStream.schema(CLICKS.landed_schema).parquet(os.path.join(folder, "click_log.parquet"))}
    nowhere = os.path.join(scratch, "no-table-here")
    first = jobs.windowed_clicks_stream(spark, nowhere, out=scratch, streams=clicks()).count()
    again = jobs.windowed_clicks_stream(spark, nowhere, out=scratch, streams=clicks()).count()
    assert first == again == jobs.windowed_clicks_stream(spark, folder, out=scratch).count() > 0


def test_max_files_bounds_each_micro_batch(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "data")
    os.makedirs(os.path.join(folder, "click_log.parquet"))
    table = pq.read_table(os.path.join(root, "click_log.parquet"))
    third = table.num_rows // 3
    for i in range(3):
        part = table.slice(i * third, third if i < 2 else table.num_rows - 2 * third)
        pq.write_table(part, os.path.join(folder, "click_log.parquet", f"part-{i}.parquet"))
    out = jobs.windowed_clicks_stream(spark, folder, out=scratch, max_files=1)
    progress = read_progress(spark, os.path.join(job_dir(spark, "windowed_clicks_stream", scratch, folder), "progress"))
    assert progress.where("input_rows > 0").count() == 3
    assert out.count() > 0
