"""The enrichment on a hand-checked case and on properties of the real tables."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS
from clickpulse.operators.enrich import enrich
from clickpulse.plans import enrichment, end_to_end, wire
from clickpulse.plans.common import job_dir
from tests.conftest import data_dir

BASE = 1704067200000  # 2024-01-01 00:00 UTC


def golden(spark):
    """A small case worked out by hand (times are offsets from BASE)."""
    clicks = [
        ("c1", "u1", "mobile", 0),
        ("c2", "u1", "tablet", 1000),
        ("c3", "u1", "desktop", 299999),
        ("c4", "u1", "mobile", 300000),
        ("c5", "u2", "desktop", 10000),
        ("c6", "u3", "mobile", 20000),
        ("c6", "u3", "mobile", 20000),
    ]
    payments = [
        ("t1", "u1", 10.25, "s07", 2000),
        ("t2", "u1", 20.5, "s02", 3000),
        ("t3", "u3", 5.0, "s09", 21000),
        ("t4", "u4", 99.0, "s02", 30000),
    ]
    readings = [
        ("m1", "s07", 100.0, 1000),
        ("m2", "s07", 900.0, 200000),
        ("m3", "s02", 50.0, 3000),
        ("m4", "s09", 70.0, 300000),
    ]
    c = spark.createDataFrame(
        [(i, u, "s", "/p", BASE + t, d) for i, u, d, t in clicks], CLICKS.payload_schema
    )
    p = spark.createDataFrame([(i, u, a, s, BASE + t) for i, u, a, s, t in payments], PAYMENTS.payload_schema)
    r = spark.createDataFrame([(i, s, 50.0, lat, BASE + t) for i, s, lat, t in readings], READINGS.payload_schema)
    return c, p, r


def test_golden_case(spark):
    out = enrich(*golden(spark)).orderBy("window_start", "user_id").collect()
    got = [(r.window_start - BASE, r.user_id, r.device_type, r.click_count, r.total_spend, r.avg_latency_ms) for r in out]
    assert got == [
        (0, "u1", "tablet", 3, 30.75, 500.0),
        (0, "u2", "desktop", 1, 0.0, 0.0),
        (0, "u3", "mobile", 2, 5.0, 0.0),
        (300000, "u1", "mobile", 1, 0.0, 0.0),
    ]
    assert all(r.window_end == r.window_start + 300000 for r in out)


def test_properties_on_odd_rows(spark):
    root = data_dir("odd")
    out = enrichment.enriched_from_logs(spark, root)
    assert out.groupBy("window_start", "user_id").count().where("count > 1").count() == 0
    clicks = pd.read_parquet(os.path.join(root, "click_log.parquet")).dropna(subset=CLICKS.field_names)
    assert out.agg(F.sum("click_count")).first()[0] == len(clicks)
    # Input order does not matter.
    shuffled = enrich(
        *[
            df.orderBy(F.rand(7))
            for df in enrichment.valid_inputs(spark, root)
        ]
    )
    def stable(df):
        return df.select(
            "window_start", "user_id", "device_type", "click_count",
            F.round("total_spend", 6).alias("spend"), F.round("avg_latency_ms", 6).alias("latency"),
        )

    assert stable(shuffled).exceptAll(stable(out)).count() == 0
    assert stable(out).exceptAll(stable(shuffled)).count() == 0


def test_plan_has_no_python_and_few_exchanges(spark):
    root = data_dir("sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = enrichment.enriched_from_logs(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Python" not in plan and "ArrowEval" not in plan
    # Three aggregates, the buyer and latency sides of the salted server join,
    # and the buyers re-keyed by user for the final join.
    assert plan.count("Exchange hashpartitioning") <= 6
    assert "PushedFilters: [IsNotNull(event_id)" in plan


def test_end_to_end_equals_enrichment_of_decoded_topics(spark, scratch):
    root = data_dir("odd")
    e2e = end_to_end.end_to_end_dashboard(spark, root, out=scratch)
    typed = [wire.read_click_topic, wire.read_payment_topic, wire.read_server_metric_topic]
    inputs = [fn(spark, root, out=scratch) for fn in typed]
    direct = enrich(*inputs)
    assert e2e.count() == direct.count()
    assert e2e.exceptAll(direct).count() == 0
    folder = job_dir(spark, "end_to_end_dashboard", scratch, root)
    for panel in ("clicks_by_device", "revenue_by_device", "active_users", "average_latency", "total_processed_spend", "latest_latency"):
        assert os.path.isdir(os.path.join(folder, "panels", panel))
    from clickpulse.operators import panels

    written = spark.read.parquet(os.path.join(folder, "panels", "clicks_by_device"))
    expected = panels.clicks_by_device(e2e)  # default range: one day before the newest window
    assert written.count() == expected.count() and written.exceptAll(expected).count() == 0


def test_views_compose_in_sql(spark):
    from clickpulse.plans import enrichment, views

    root = data_dir("sf0.001")
    found = {r.window_start: (r.users, r.clicks, r.buyers) for r in views.window_traffic(spark, root).collect()}
    expected = {}
    for r in enrichment.windowed_clicks(spark, root).collect():
        users, clicks, buyers = expected.get(r.window_start, (0, 0, 0))
        expected[r.window_start] = (users + 1, clicks + r.click_count, buyers)
    for r in enrichment.windowed_payments(spark, root).collect():
        users, clicks, buyers = expected.get(r.window_start, (0, 0, 0))
        expected[r.window_start] = (users, clicks, buyers + 1)
    assert found == expected


def test_enrich_job_quarantines_every_invalid_row(spark, scratch):
    from clickpulse.plans import quality

    root = data_dir("odd")
    enrichment.enrich_events(spark, root, out=scratch)
    folder = os.path.join(job_dir(spark, "enrich_events", scratch, root), "quarantine")
    stored = spark.read.parquet(folder).groupBy("source", "reject_reason").count()
    expected = quality.quarantine_summary(spark, root).withColumnRenamed("reason", "reject_reason")
    got = {(r.source, r.reject_reason): r["count"] for r in stored.collect()}
    want = {(r.source, r.reject_reason): r.rejected for r in expected.collect()}
    assert got == want and got


def test_enriched_json_messages_parse_back_to_the_rows(spark, scratch):
    import json

    root = data_dir("odd")
    published = enrichment.write_enriched_json(spark, root, out=scratch).toPandas()
    rows = enrichment.enriched_from_logs(spark, root).toPandas()
    assert len(published) == len(rows)
    by_key = {(r.window_start, r.user_id): r for r in rows.itertuples()}
    for m in published.itertuples():
        doc = json.loads(m.msg_value)
        assert list(doc) == ["window_start", "window_end", "user_id", "device_type", "click_count", "total_spend", "avg_latency_ms"]
        r = by_key[(m.window_start, m.user_id)]
        assert (doc["window_start"], doc["window_end"], doc["user_id"], doc["device_type"], doc["click_count"]) == (
            r.window_start, r.window_end, r.user_id, r.device_type, r.click_count
        )
        assert doc["total_spend"] == r.total_spend and doc["avg_latency_ms"] == r.avg_latency_ms


def test_validation_job_stores_clean_rows_and_quarantine(spark, scratch):
    from clickpulse.plans import quality

    root = data_dir("odd")
    report = quality.validate_click_records(spark, root, out=scratch).toPandas()
    stored = spark.read.parquet(os.path.join(job_dir(spark, "validate_click_log", scratch, root), "checked"))
    clean = stored.where("outcome = 'valid'")
    assert clean.count() == report.reject_reason.isna().sum()
    assert clean.where(F.col("reject_reason").isNotNull()).count() == 0
    assert stored.where("outcome = 'rejected'").count() == report.reject_reason.notna().sum()


def test_fail_fast_validation(spark):
    import pytest

    from clickpulse.functions.validation import ContractViolation, require_valid
    from clickpulse.sources.landed import read_landed

    rows = read_landed(spark, data_dir("odd"), CLICKS)
    with pytest.raises(ContractViolation, match="missing:"):
        require_valid(rows, CLICKS)
    clean = enrichment.valid_inputs(spark, data_dir("odd"))[0]
    assert require_valid(clean, CLICKS) is clean


def test_latency_percentiles_are_within_rank_error(spark):
    import numpy as np
    import pandas as pd

    from clickpulse.plans import quality

    root = data_dir("sf0.01")
    got = quality.latency_percentiles(spark, root).toPandas()
    readings = pd.read_parquet(os.path.join(root, "server_readings.parquet")).dropna(subset=READINGS.field_names)
    readings["window_start"] = readings.reading_ts - readings.reading_ts % 300000
    groups = readings.groupby(["window_start", "server_id"]).latency_ms
    assert len(got) == groups.ngroups
    for r in got.itertuples():
        values = np.sort(groups.get_group((r.window_start, r.server_id)).to_numpy())
        assert r.readings == len(values)
        for p, v in ((0.5, r.p50_latency), (0.95, r.p95_latency)):
            # The sketch returns an element whose rank is within 1/10,000 of p.
            assert v in values
            rank = np.searchsorted(values, v, side="right") / len(values)
            assert abs(rank - p) <= 1 / len(values) + 1e-4
