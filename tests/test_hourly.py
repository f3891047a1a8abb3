"""Versioned hourly tables: stopped and repeated writes, rotated inputs, rerun jobs on changed input."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import serving
from clickpulse.plans import enrichment, quality, wire
from clickpulse.plans import serving as serving_jobs
from clickpulse.plans.common import job_dir
from clickpulse.sources import hourly
from tests.conftest import data_dir

HOUR = 3_600_000


def rows(spark, values):
    """Made-up rows: hour, user, clicks."""
    frame = spark.createDataFrame(values, "hour long, user_id string, click_count long")
    return frame.select((F.col("hour") * HOUR).alias("window_start"), "user_id", "click_count")


def held(spark, table):
    schema = hourly.with_partition(rows(spark, [(0, "", 0)])).schema
    return sorted((r.window_start and r.window_start // HOUR, r.user_id, r.click_count) for r in hourly.read(spark, table, schema).collect())


def test_a_stopped_write_changes_nothing(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "table")
    hourly.append(rows(spark, [(1, "a", 1), (2, "b", 2)]), table)
    before = held(spark, table)

    def stopped(*args, **kwargs):
        raise InterruptedError

    newer = lambda fresh, old: fresh.unionByName(old.join(fresh, "user_id", "left_anti"))
    with monkeypatch.context() as patch:
        patch.setattr(hourly, "write_text", stopped)
        for change in (hourly.append, hourly.replace, lambda r, t: hourly.merge(r, t, newer)):
            with pytest.raises(InterruptedError):
                change(rows(spark, [(1, "a", 5)]), table)
            assert held(spark, table) == before
    # A version that was cut off while it was written doesn't count.
    with open(os.path.join(table, "versions", f"{2:020d}"), "w") as file:
        file.write('[[1, ["write')
    assert held(spark, table) == before and hourly.current(spark, table).number == 1
    assert len(hourly.unused(spark, table)) == 4
    hourly.append(rows(spark, [(3, "c", 3)]), table)
    assert held(spark, table) == [*before, (3, "c", 3)]
    # Two writers: the slower one fails, so that it can't undo the other's change.
    old = hourly.current(spark, table)
    hourly.append(rows(spark, [(4, "d", 4)]), table)
    with pytest.raises(Exception, match="exists"):
        hourly.commit(spark, table, old, drops=lambda hour: True)


def test_small_writes_are_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(hourly, "MOST_WRITES", 3)
    table = os.path.join(scratch, "table")
    for n in (0, 1, 1, 2, 3, 4, 4):
        hourly.append_missing(rows(spark, [(1, "a", n), (None, "b", n)]), table, ["user_id", "click_count"])
    hourly.append(rows(spark, [(1, "other", 0)]), table)
    counts = hourly.read(spark, table, hourly.with_partition(rows(spark, [(0, "", 0)])).schema).groupBy("user_id").count().collect()
    assert dict(counts) == {"a": 5, "b": 5, "other": 1}
    assert all(len(writes) <= 3 for writes in hourly.current(spark, table).parts.values())


def copied(root, folder, names):
    os.makedirs(folder)
    for name in names:
        shutil.copyfile(os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_reruns_over_a_rotated_log_keep_earlier_rows(spark, scratch):
    folder = copied(data_dir("sf0.001"), os.path.join(scratch, "data"), ["enriched_messages", "click_log", "payment_log", "server_readings"])
    loaded = serving_jobs.append_serving_table(spark, folder, out=scratch).count()
    enriched = enrichment.enrich_events(spark, folder, out=scratch)
    before = enriched.count()
    # The logs moved on: their older half is gone.
    for name in ("enriched_messages", "click_log"):
        path = os.path.join(folder, f"{name}.parquet")
        log = pq.read_table(path)
        pq.write_table(log.slice(log.num_rows // 2), path)
    assert serving_jobs.append_serving_table(spark, folder, out=scratch).count() == loaded
    assert enrichment.enrich_events(spark, folder, out=scratch).count() < before
    base = job_dir(spark, "enrich_events", scratch, folder)
    assert hourly.read(spark, os.path.join(base, "serving"), serving.TABLE_SCHEMA).count() == before


def test_reruns_on_changed_input_return_one_row_per_input_row(spark, scratch):
    folder = copied(data_dir("sf0.001"), os.path.join(scratch, "data"), ["topic_records", "schema_registry", "click_log"])
    registry = os.path.join(folder, "schema_registry.parquet")
    schemas = pq.read_table(registry)
    # One schema isn't registered yet in the first run.
    pq.write_table(schemas.slice(1), registry)
    total = pq.read_table(os.path.join(folder, "topic_records.parquet")).num_rows
    assert wire.decode_topic_messages(spark, folder, out=scratch).count() == total
    pq.write_table(schemas, registry)
    again = wire.decode_topic_messages(spark, folder, out=scratch)
    assert again.count() == total == again.select("topic", "topic_partition", "topic_offset").distinct().count()

    path = os.path.join(folder, "click_log.parquet")
    clicks = pq.read_table(path)
    quality.validate_click_records(spark, folder, out=scratch).count()
    whole = clicks.drop_null()
    pq.write_table(whole, path)
    assert quality.validate_click_records(spark, folder, out=scratch).count() == whole.num_rows
