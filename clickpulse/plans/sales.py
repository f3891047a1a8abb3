"""What brings sales and what costs them: campaigns, buyers, slow checkouts and incidents."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS
from clickpulse.functions.time import window_start
from clickpulse.operators.asof import POSITION, with_last_before, with_latest
from clickpulse.operators.windowed import server_latency
from clickpulse.plans.common import job_dir, valid_rows, write_parquet

# The value of the first query parameter of that name: the query starts at the first "?" and ends at "#".
CAMPAIGN = r"^[^#?]*\?(?:[^#&]*&)*?utm_campaign=([^#&]*)"

SLOW_MS = 800.0
LATENCY_STEP_MS = 100

# Cells of about equal numbers of buyers in which their values are ranked.
CELLS = 200


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per marketing campaign: its clicks and users, and the payments and revenue that followed.

    A payment belongs to the campaign that its user clicked last before it.
    """
    campaign = F.regexp_extract("page_url", CAMPAIGN, 1)
    clicks = valid_rows(spark, root, CLICKS).withColumn("campaign", campaign).where(F.col("campaign") != "")
    # Counted per user first, so that no task holds all users of a campaign.
    brought = (
        clicks.groupBy("campaign", "user_id")
        .agg(F.count("*").alias("clicks"))
        .groupBy("campaign")
        .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("users"))
    )
    payments = valid_rows(spark, root, PAYMENTS).select("user_id", "txn_ts", "amount")
    paid = with_latest(payments, "txn_ts", clicks, "event_ts", "user_id", ["campaign"], "click").where("click is not null")
    earned = paid.groupBy(F.col("click.campaign").alias("campaign")).agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    return brought.join(earned, "campaign", "left").fillna({"payments": 0, "revenue": 0.0})


def spend_by_latency(spark: SparkSession, root: str) -> DataFrame:
    """What is paid on a checkout server in five minutes, by its mean latency then, in steps of 100 ms."""
    payments = valid_rows(spark, root, PAYMENTS)
    spend = payments.groupBy(window_start("txn_ts").alias("window_start"), "server_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("spend")
    )
    latency = server_latency(valid_rows(spark, root, READINGS)).join(spend.select("server_id").distinct(), "server_id", "left_semi")
    step = (F.floor(F.col("avg_latency") / LATENCY_STEP_MS) * LATENCY_STEP_MS).cast("long")
    return (
        latency.join(spend, ["window_start", "server_id"], "left")
        .groupBy(step.alias("latency_from"))
        .agg(
            F.count("*").alias("server_windows"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
            F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        )
        .withColumn("spend_per_window", F.col("spend") / F.col("server_windows"))
    )


def latency_incidents(spark: SparkSession, root: str, threshold_ms: float = SLOW_MS) -> DataFrame:
    """Each unbroken run of slow readings of a server, with the payments, buyers and spend that it hit."""
    slow = F.col("latency_ms") >= threshold_ms
    readings = with_last_before(valid_rows(spark, root, READINGS), "server_id", "reading_ts", ~slow, "calm")
    place = F.struct("reading_ts", *POSITION)
    # All readings after the same calm one: the run, and the calm reading that ends it.
    runs = (
        readings.groupBy("server_id", "calm")
        .agg(
            F.min(F.when(slow, place)).alias("first"),
            F.min(F.when(~slow, F.col("reading_ts"))).alias("ended_ms"),
            F.count(F.when(slow, 1)).alias("readings"),
            F.max(F.when(slow, F.col("latency_ms"))).alias("peak_ms"),
        )
        .where("readings > 0")
        .select(*[F.col(f"first.{c}").alias(c) for c in POSITION], "server_id", F.col("first.reading_ts").alias("started_ms"), "ended_ms", "readings", "peak_ms")
    )
    payments = valid_rows(spark, root, PAYMENTS).select("server_id", "user_id", "txn_ts", "amount")
    # Runs of a server don't overlap, so a payment can only lie in the one that started last.
    hit = with_latest(payments, "txn_ts", runs, "started_ms", "server_id", ["ended_ms"], "run")
    hit = hit.where("run is not null and (run.ended_ms is null or txn_ts < run.ended_ms)")
    per_user = hit.groupBy(*[F.col(f"run.{c}").alias(c) for c in POSITION], "user_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("spend"))
    losses = per_user.groupBy(*POSITION).agg(F.sum("payments").alias("payments"), F.count("*").alias("buyers"), F.sum("spend").alias("spend"))
    return runs.join(losses, list(POSITION), "left").fillna({"payments": 0, "buyers": 0, "spend": 0.0})


def _score(users: DataFrame, value: str, count: int) -> Column:
    """1 to 5: how many fifths of all users have a lower ``value``.

    Users are counted per value, in cells between approximate quantiles that
    many tasks share. Exact counts then give the least value of each score,
    four numbers in all.
    """
    if not count:
        return F.lit(1)
    cuts = sorted(set(users.agg(F.percentile_approx(value, [i / CELLS for i in range(1, CELLS)])).first()[0]))
    cell = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(value)))
    counts = users.groupBy(value).agg(F.count("*").alias("n")).withColumn("cell", cell)
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n")).select("cell", earlier(Window.orderBy("cell")).alias("below"))
    inside = counts.withColumn("inside", earlier(Window.partitionBy("cell").orderBy(value)))
    lower = F.col("below") + F.col("inside")
    least = [F.min(F.when(5 * lower >= k * count, F.col(value))) for k in range(1, 5)]
    limits = inside.join(F.broadcast(cells), "cell").agg(*least).first()
    return reduce(lambda score, limit: score + (F.col(value) >= limit).cast("int"), [x for x in limits if x is not None], F.lit(1))


def customer_value_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every buyer's scores from 1 to 5 for how recently, how often and how much they paid."""
    users = valid_rows(spark, root, PAYMENTS).groupBy("user_id").agg(
        F.max("txn_ts").alias("last_txn_ts"), F.count("*").alias("payments"), F.round(F.sum("amount"), 2).alias("spend")
    )
    users = write_parquet(users, os.path.join(job_dir(spark, "customer_value_scores", out, root), "buyers"))
    count = users.count()
    scores = {"recency_score": "last_txn_ts", "frequency_score": "payments", "monetary_score": "spend"}
    return users.withColumns({name: _score(users, value, count) for name, value in scores.items()})
