"""From encoded topic messages to dashboard numbers, in one batch job."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS
from clickpulse.functions.validation import only_valid
from clickpulse.operators import panels, serving
from clickpulse.operators.enrich import enrich
from clickpulse.plans.common import job_dir, side_by_side, write_parquet
from clickpulse.plans.enrichment import ROW_KEY, publish_enriched
from clickpulse.plans.wire import stage_decoded, typed_rows
from clickpulse.sources import hourly


def dashboard(rows: DataFrame, from_ms: int | None = None) -> dict[str, DataFrame]:
    """The six dashboard panels over serving rows."""
    return {
        "clicks_by_device": panels.clicks_by_device(rows, from_ms),
        "revenue_by_device": panels.revenue_by_device(rows, from_ms),
        "active_users": panels.active_users(rows, from_ms),
        "average_latency": panels.average_metric(rows, from_ms),
        "total_processed_spend": panels.total_processed_spend(rows),
        "latest_latency": panels.latest_latency(rows),
    }


def end_to_end_dashboard(
    spark: SparkSession, root: str, from_ms: int | None = None, out: str | None = None
) -> DataFrame:
    """Decode, validate, enrich, publish JSON, load the serving table, run the panels.

    Every stage writes its output below the job folder and the next stage
    reads that copy: decoded topics and their quarantine (one table by topic
    and outcome), the enriched rows, and one small table per panel. New rows
    are appended to the enriched JSON topic and to the hour-partitioned
    serving table. Returns the enriched rows.
    """
    folder = job_dir(spark, "end_to_end_dashboard", out, root)
    decoded = stage_decoded(spark, root, folder)
    inputs = [only_valid(typed_rows(decoded, c), c) for c in (CLICKS, PAYMENTS, READINGS)]
    enriched = write_parquet(enrich(*inputs), os.path.join(folder, "enriched"))
    table = os.path.join(folder, "serving")
    side_by_side(
        lambda: hourly.append_missing(enriched, table, ROW_KEY),
        lambda: publish_enriched(enriched, os.path.join(folder, "enriched_topic")),
    )
    found = dashboard(hourly.read(spark, table, serving.TABLE_SCHEMA), from_ms)
    side_by_side(*(partial(write_parquet, panel, os.path.join(folder, "panels", name)) for name, panel in found.items()))
    return enriched
