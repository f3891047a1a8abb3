"""Named views of the inputs and the windowed streams, for SQL users.

``register_views`` names the valid rows of the three topics and their three
windowed views, so analysts can compose them with ``spark.sql``. Views are
inlined by the analyzer, so pruning, pushdown and partial aggregation apply
as in the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import windowed
from clickpulse.plans.common import valid_inputs

WINDOW_TRAFFIC = """
WITH visits AS (
  SELECT window_start, count(*) AS users, sum(click_count) AS clicks FROM click_windows GROUP BY window_start
), sales AS (
  SELECT window_start, count(*) AS buyers FROM payment_windows GROUP BY window_start
)
SELECT window_start, coalesce(users, 0) AS users, coalesce(clicks, 0) AS clicks, coalesce(buyers, 0) AS buyers
FROM visits FULL JOIN sales USING (window_start)
"""


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create the six temporary views over the tables below ``root``."""
    clicks, payments, readings = valid_inputs(spark, root)
    frames = {
        "valid_clicks": clicks,
        "valid_payments": payments,
        "valid_readings": readings,
        "click_windows": windowed.windowed_clicks(clicks),
        "payment_windows": windowed.windowed_payments(payments),
        "latency_windows": windowed.windowed_server_latency(readings),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def window_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per window, how many users clicked, how often, and how many users paid."""
    register_views(spark, root)
    return spark.sql(WINDOW_TRAFFIC)
