"""Each job equals its reference SQL, at two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from clickpulse.plans import enrichment, quality, reference_sql, sales, serving, sessions, stored, wire
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {
    "enrich_events": enrichment.enrich_events,
    "backfill_serving_table": enrichment.backfill_serving_table,
    "windowed_clicks": enrichment.windowed_clicks,
    "windowed_payments": enrichment.windowed_payments,
    "windowed_server_latency": enrichment.windowed_server_latency,
    "clicks_by_device_from_logs": enrichment.clicks_by_device_from_logs,
    "revenue_by_device_from_logs": enrichment.revenue_by_device_from_logs,
    "active_users_from_logs": enrichment.active_users_from_logs,
    "total_processed_spend_from_logs": enrichment.total_processed_spend_from_logs,
    "average_latency_from_logs": enrichment.average_latency_from_logs,
    "latest_latency_from_logs": enrichment.latest_latency_from_logs,
    "read_enriched_json": serving.read_enriched_json,
    "append_serving_table": serving.append_serving_table,
    "apply_serving_retention": serving.apply_serving_retention,
    "serving_rows_since": serving.serving_rows_since,
    "upsert_serving_rows": serving.upsert_serving_rows,
    "clicks_by_device": serving.clicks_by_device,
    "revenue_by_device": serving.revenue_by_device,
    "active_users": serving.active_users,
    "average_latency": serving.average_latency,
    "total_processed_spend": serving.total_processed_spend,
    "latest_latency": serving.latest_latency,
    "validate_click_records": quality.validate_click_records,
    "validate_payment_records": quality.validate_payment_records,
    "validate_server_metric_records": quality.validate_server_metric_records,
    "quarantine_summary": quality.quarantine_summary,
    "duplicate_event_report": quality.duplicate_event_report,
    "late_arrival_report": quality.late_arrival_report,
    "spend_reconciliation": quality.spend_reconciliation,
    "lost_buyer_windows": quality.lost_buyer_windows,
    "latency_coverage_gaps": quality.latency_coverage_gaps,
    "failed_probe_report": quality.failed_probe_report,
    "device_variant_report": quality.device_variant_report,
    "key_topic_messages": wire.key_topic_messages,
    "session_funnel": sessions.session_funnel,
    "session_journeys": sessions.session_journeys,
    "purchase_context": sessions.purchase_context,
    "customer_value_scores": sales.customer_value_scores,
    "campaign_revenue": sales.campaign_revenue,
    "spend_by_latency": sales.spend_by_latency,
    "latency_incidents": sales.latency_incidents,
    "serve_stored_dashboard": stored.serve_stored_dashboard,
    "correct_late_windows": stored.correct_late_windows,
}

SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, scratch, name, scale):
    root = data_dir(scale)
    fn = JOBS[name]
    kwargs = {"out": scratch} if "out" in fn.__code__.co_varnames else {}
    actual = fn(spark, root, **kwargs).toPandas()
    expected = duck(root, SQL[name])
    assert_same(actual, expected)
