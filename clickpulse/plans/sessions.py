"""Browsing sessions and the purchases they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, PAYMENTS
from clickpulse.functions.time import window_start
from clickpulse.operators.asof import POSITION, with_latest
from clickpulse.plans.common import valid_inputs, valid_rows


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per window and device: sessions that clicked, and those of them with a user who paid in the window.

    A session's device is its greatest one in the window, as for users in
    the enrichment.
    """
    clicks, payments = valid_rows(spark, root, CLICKS), valid_rows(spark, root, PAYMENTS)
    visits = (
        clicks.groupBy(window_start("event_ts").alias("window_start"), "user_id", "session_id")
        .agg(F.max("device_type").alias("device_type"))
    )
    buyers = payments.select(window_start("txn_ts").alias("window_start"), "user_id", F.lit(1).alias("paid")).distinct()
    sessions = (
        visits.join(buyers, ["window_start", "user_id"], "left")
        .groupBy("window_start", "session_id")
        .agg(F.max("device_type").alias("device_type"), F.max("paid").alias("paid"))
    )
    return sessions.groupBy("window_start", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("paid").alias("paying_sessions")
    )


def session_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Per session: start, end, clicks, pages, entry and exit page, and the payments it led to.

    A payment belongs to the session in which its user clicked last.
    """
    clicks, payments = valid_rows(spark, root, CLICKS), valid_rows(spark, root, PAYMENTS)
    place = F.struct("event_ts", *POSITION, "page_url")
    pages = clicks.groupBy("session_id", "page_url").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("clicks")
    )
    journeys = pages.groupBy("session_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("pages")
    )
    paid = with_latest(payments.select("user_id", "txn_ts", "amount"), "txn_ts", clicks, "event_ts", "user_id", ["session_id"], "click")
    spend = (
        paid.where("click is not null")
        .groupBy(F.col("click.session_id").alias("session_id"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("spend"))
    )
    return journeys.join(spend, "session_id", "left").select(
        "session_id",
        F.col("first.event_ts").alias("started_ms"),
        F.col("last.event_ts").alias("ended_ms"),
        "clicks",
        "pages",
        F.col("first.page_url").alias("entry_page"),
        F.col("last.page_url").alias("exit_page"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def purchase_context(spark: SparkSession, root: str) -> DataFrame:
    """Per payment: the click before it, and the last latency its checkout server had reported."""
    clicks, payments, readings = valid_inputs(spark, root)
    bought = payments.select(*POSITION, "user_id", "server_id", "amount", "txn_ts")
    clicked = with_latest(bought, "txn_ts", clicks, "event_ts", "user_id", ["session_id", "page_url"], "click")
    probed = with_latest(clicked, "txn_ts", readings, "reading_ts", "server_id", ["latency_ms"], "reading")
    return probed.select(
        *bought.columns,
        "click.session_id",
        "click.page_url",
        (F.col("txn_ts") - F.col("click.event_ts")).alias("click_age_ms"),
        "reading.latency_ms",
        (F.col("txn_ts") - F.col("reading.reading_ts")).alias("reading_age_ms"),
    )
