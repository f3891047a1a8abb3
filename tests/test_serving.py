"""Serving-table jobs: partitioning, idempotent writes, retention, upsert, panels."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from clickpulse.operators import panels, serving
from clickpulse.plans import enrichment
from clickpulse.plans.common import job_dir
from clickpulse.plans import serving as jobs
from clickpulse.sources import hourly
from tests.conftest import data_dir


def test_append_is_partitioned_and_retry_adds_nothing(spark, scratch):
    root = data_dir("odd")
    first = jobs.append_serving_table(spark, root, out=scratch).count()
    again = jobs.append_serving_table(spark, root, out=scratch).count()
    assert first == again
    folder = job_dir(spark, "append_serving_table", scratch, root)
    table = os.path.join(folder, "serving")
    assert len(hourly.current(spark, table).parts) > 1
    quarantine = spark.read.parquet(os.path.join(folder, "quarantine"))
    msgs = pd.read_parquet(os.path.join(root, "enriched_messages.parquet"))
    assert quarantine.count() + first == len(msgs)


def test_retention_drops_whole_expired_hours(spark, scratch):
    root = data_dir("sf0.01")
    rows = jobs.rows_from_topic(spark, root)
    newest = rows.agg(F.max("window_start")).first()[0]
    kept = jobs.apply_serving_retention(spark, root, as_of_ms=newest, out=scratch)
    cutoff = newest - 86_400_000
    assert kept.where(F.col("window_start") < cutoff).count() == 0
    assert kept.count() == rows.where(F.col("window_start") >= cutoff).count()
    table = os.path.join(job_dir(spark, "apply_serving_retention", scratch, root), "serving")
    assert all(hour + 3_600_000 > cutoff for hour in hourly.current(spark, table).parts)
    everything = spark.read.parquet(os.path.join(table, "rows"))
    assert everything.count() == hourly.read(spark, table, serving.TABLE_SCHEMA).count() > 0


def test_upsert_in_two_merges_equals_one_pass(spark, scratch):
    root = data_dir("odd")
    rows = jobs.rows_from_topic(spark, root, keep_arrival=True)
    middle = rows.agg(F.expr("timestamp_micros(cast(percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(arrived_at)) AS BIGINT))")).first()[0]
    table = os.path.join(scratch, "upsert")
    jobs.merge_serving(rows.where(F.col("arrived_at") <= F.lit(middle)), table)
    jobs.merge_serving(rows.where(F.col("arrived_at") > F.lit(middle)), table)
    once = serving.latest_per_key(rows)
    twice = hourly.read(spark, table, hourly.with_partition(once).schema).drop(serving.PARTITION)
    assert twice.count() == once.count()
    assert twice.select(*once.columns).exceptAll(once).count() == 0


def test_backfill_rerun_leaves_table_unchanged(spark, scratch):
    root = data_dir("sf0.01")
    enriched = enrichment.enriched_from_logs(spark, root)
    lo, hi = 1772449200000, 1772456400000  # an 11:00-13:00 range on the first day
    table = os.path.join(scratch, "serving")
    hourly.append(enriched, table)
    before = sorted(hourly.read(spark, table, serving.TABLE_SCHEMA).drop(serving.PARTITION).collect())
    enrichment.backfill(enriched, table, lo + 60_000 * 7, hi)
    enrichment.backfill(enriched, table, lo + 60_000 * 7, hi)
    after = sorted(hourly.read(spark, table, serving.TABLE_SCHEMA).drop(serving.PARTITION).collect())
    assert after == before


def test_approx_active_users_error_bound(spark):
    root = data_dir("sf0.1")
    rows = jobs.rows_from_topic(spark, root)
    for from_ms in (None, 0):
        exact = panels.active_users(rows, from_ms).first()[0]
        approx = panels.approx_active_users(rows, from_ms).first()[0]
        assert abs(approx - exact) <= 0.05 * exact
    few = jobs.rows_from_topic(spark, data_dir("sf0.001"))
    for from_ms in (None, 0, 1772496000000):
        small = panels.active_users(few, from_ms).first()[0]
        assert small < 100
        assert panels.approx_active_users(few, from_ms).first()[0] == small


def test_panels_on_empty_range(spark):
    rows = jobs.rows_from_topic(spark, data_dir("sf0.001"))
    far = 10**15
    assert panels.active_users(rows, far).first()[0] == 0
    assert panels.average_metric(rows, far).first()[0] is None
    assert panels.revenue_by_device(rows, far).count() == 0


def test_backfill_replaces_only_the_range(spark, scratch):
    root = data_dir("sf0.01")
    enriched = enrichment.enriched_from_logs(spark, root)
    table = os.path.join(scratch, "serving")
    hourly.append(enriched, table)
    lo, hi = 1772449200000 + 420_000, 1772456400000 + 600_000  # neither end on an hour boundary
    changed = enriched.withColumn("click_count", F.col("click_count") + 1)
    enrichment.backfill(changed, table, lo, hi)
    after = hourly.read(spark, table, serving.TABLE_SCHEMA).drop(serving.PARTITION)
    in_range = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    expected = changed.where(in_range).unionByName(enriched.where(~in_range))
    assert after.count() == expected.count()
    assert after.exceptAll(expected).count() == 0


def test_range_filter_prunes_hour_partitions(spark, scratch):
    root = data_dir("sf0.01")
    table = os.path.join(scratch, "serving")
    hourly.append(jobs.rows_from_topic(spark, root), table)
    stored = hourly.read(spark, table, serving.TABLE_SCHEMA)
    plan = serving.since(stored, 1772496000123)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_hour" in plan and "(window_hour#" in plan
    assert ">= 1772496000000)" in plan  # the hour holding from_ms
    hours_total = stored.select(serving.PARTITION).distinct().count()
    hours_read = serving.since(stored, 1772496000123).select(serving.PARTITION).distinct().count()
    assert 0 < hours_read < hours_total


def test_newest_window_end_reads_one_hour(spark, scratch):
    root = data_dir("odd")
    table = os.path.join(scratch, "serving")
    rows = jobs.rows_from_topic(spark, root)
    hourly.append(rows, table)
    assert jobs.newest_window_end(spark, table) == rows.agg(F.max("window_end")).first()[0]


def test_newest_of_a_missing_table_is_none(spark, scratch):
    assert jobs.newest_in_table(spark, os.path.join(scratch, "nothing-here")) is None
