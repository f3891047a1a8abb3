"""Data-quality jobs over the landed topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS, TOPICS, TopicContract
from clickpulse.functions.validation import only_valid
from clickpulse.operators import quality
from clickpulse.plans.common import checked_table, job_dir, valid_inputs
from clickpulse.sources.landed import read_landed


def _validate(spark: SparkSession, root: str, contract: TopicContract, out: str | None) -> DataFrame:
    folder = job_dir(spark, f"validate_{contract.name}", out, root)
    stored = checked_table(read_landed(spark, root, contract), contract, os.path.join(folder, "checked"))
    return stored.select("topic_partition", "topic_offset", "reject_reason")


def validate_click_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every click row with its rejection reason; clean rows and quarantine stored by outcome."""
    return _validate(spark, root, CLICKS, out)


def validate_payment_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every payment row with its rejection reason; clean rows and quarantine stored by outcome."""
    return _validate(spark, root, PAYMENTS, out)


def validate_server_metric_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reading row with its rejection reason; clean rows and quarantine stored by outcome."""
    return _validate(spark, root, READINGS, out)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per source table and reason."""
    return quality.union_all([quality.quarantine_counts(read_landed(spark, root, c), c) for c in TOPICS])


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once, per source table."""
    return quality.union_all([quality.duplicate_ids(read_landed(spark, root, c), c) for c in TOPICS])


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and window: rows and rows that arrived after the window closed."""
    return quality.union_all(
        [quality.late_arrivals(only_valid(read_landed(spark, root, c), c), c) for c in TOPICS]
    )


def spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per window: paid, processed by enrichment, lost, and lost buyers."""
    clicks, payments, _ = valid_inputs(spark, root)
    return quality.spend_reconciliation(clicks, payments)


def lost_buyer_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window and user whose payments have no click in that window."""
    clicks, payments, _ = valid_inputs(spark, root)
    return quality.lost_buyer_windows(clicks, payments)


def latency_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clicking buyers whose checkout server sent no reading in the window."""
    return quality.latency_coverage_gaps(*valid_inputs(spark, root))


def failed_probe_report(spark: SparkSession, root: str) -> DataFrame:
    """Per window and server: failed probes and the mean latency with and without them."""
    return quality.failed_probe_report(only_valid(read_landed(spark, root, READINGS), READINGS))


def device_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw device string: clicks, users and whether it is a variant of a known device."""
    return quality.device_variant_report(only_valid(read_landed(spark, root, CLICKS), CLICKS))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per window and server: readings, mean, median and 95th-percentile latency."""
    return quality.latency_percentiles(only_valid(read_landed(spark, root, READINGS), READINGS))
