"""The hourly rollup: exact additive measures and mergeable user sketches."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickpulse.functions.time import hour_of
from clickpulse.operators import panels, rollup
from clickpulse.plans import serving as jobs
from tests.conftest import data_dir


def test_rollup_measures_add_up(spark, scratch):
    root = data_dir("odd")
    rows = jobs.rows_from_topic(spark, root)
    rolled = jobs.serving_hourly_rollup(spark, root, out=scratch)
    totals = rolled.agg(F.sum("serving_rows"), F.sum("clicks"), F.sum("spend")).first()
    exact = rows.where(F.col("window_start").isNotNull()).agg(F.count(F.lit(1)), F.sum("click_count"), F.sum("total_spend")).first()
    assert totals[0] == exact[0] and totals[1] == exact[1]
    assert math.isclose(totals[2], exact[2], rel_tol=1e-9)


def test_rollup_panels_match_row_panels_on_whole_hours(spark, scratch):
    root = data_dir("sf0.01")
    rows = jobs.rows_from_topic(spark, root)
    rolled = jobs.serving_hourly_rollup(spark, root, out=scratch)
    newest = rows.agg(F.max(hour_of("window_start"))).first()[0]
    start = newest - 12 * 3_600_000
    want = {r.device_type: r.revenue for r in panels.revenue_by_device(rows, start).collect()}
    got = {r.device_type: r.revenue for r in rollup.revenue_by_device(rolled, start).collect()}
    assert set(want) == set(got)
    assert all(math.isclose(want[k], got[k], rel_tol=1e-9) for k in want)
    exact_users = panels.active_users(rows, start).first()[0]
    approx_users = rollup.active_users(rolled, start).first()[0]
    assert abs(approx_users - exact_users) <= max(0.05 * exact_users, 0 if exact_users < 100 else 1)
    a = panels.average_metric(rows, start).first()[0]
    b = rollup.average_latency(rolled, start).first()[0]
    assert math.isclose(a, b, rel_tol=1e-9)
