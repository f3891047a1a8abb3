"""Hourly rollup of the serving table for dashboards over long ranges.

Panels over a day or more would otherwise read every serving row. The
rollup keeps one row per hour and device with additive measures (rows,
clicks, spend, latency sum and count) and a mergeable HLL sketch of the
users, so a range panel over whole hours reads one row per hour and device
and merges sketches instead of counting distinct users again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import hour_of
from clickpulse.operators.panels import HLL_LG_K

ROLLUP_COLUMNS = (
    "window_hour",
    "device_type",
    "serving_rows",
    "clicks",
    "spend",
    "latency_sum",
    "latency_count",
    "users_sketch",
)


def hourly_rollup(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row per hour of window_start and device (null device is one group)."""
    keyed = rows.where(F.col("window_start").isNotNull()).withColumn("window_hour", hour_of("window_start"))
    return keyed.groupBy("window_hour", "device_type").agg(
        F.count(F.lit(1)).alias("serving_rows"),
        F.sum("click_count").cast("bigint").alias("clicks"),
        F.sum("total_spend").alias("spend"),
        F.sum("avg_latency_ms").alias("latency_sum"),
        F.count("avg_latency_ms").alias("latency_count"),
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"),
    )


def revenue_by_device(rollup: DataFrame, from_hour: int) -> DataFrame:
    """Spend per device over whole hours from ``from_hour`` on."""
    return (
        rollup.where(F.col("window_hour") >= F.lit(int(from_hour)))
        .groupBy("device_type")
        .agg(F.sum("spend").alias("revenue"))
    )


def active_users(rollup: DataFrame, from_hour: int) -> DataFrame:
    """Estimated distinct users over whole hours from ``from_hour`` on."""
    return rollup.where(F.col("window_hour") >= F.lit(int(from_hour))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")), F.lit(0)).cast("bigint").alias("active_users")
    )


def average_latency(rollup: DataFrame, from_hour: int) -> DataFrame:
    """Mean checkout latency over whole hours from ``from_hour`` on."""
    return rollup.where(F.col("window_hour") >= F.lit(int(from_hour))).agg(
        (F.sum("latency_sum") / F.sum("latency_count")).alias("average")
    )
