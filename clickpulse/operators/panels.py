"""Dashboard panels over serving rows.

Each range panel keeps rows with ``window_start >= from_ms`` (see
``serving.since``) and aggregates with a map-side partial step, so the
result is a handful of rows however large the table grows. Empty input
follows standard SQL: sums and means are null, counts are 0.

``from_ms=None`` sets no lower bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.serving import PARTITION, since

# Metrics a gauge may average.
METRICS = ("click_count", "total_spend", "avg_latency_ms")

# log2 of the HLL sketch size used for approximate distinct users: a
# relative standard error of about 0.8%, so 5% is six standard errors.
HLL_LG_K = 14


def clicks_by_device(rows: DataFrame, from_ms: int | None = None) -> DataFrame:
    """Click totals per window and device (5-minute totals; nothing divided)."""
    return (
        since(rows, from_ms)
        .groupBy("window_start", "device_type")
        .agg(F.sum("click_count").cast("bigint").alias("clicks"))
    )


def revenue_by_device(rows: DataFrame, from_ms: int | None = None) -> DataFrame:
    """Summed spend per device; duplicated rows count twice."""
    return since(rows, from_ms).groupBy("device_type").agg(F.sum("total_spend").alias("revenue"))


def active_users(rows: DataFrame, from_ms: int | None = None) -> DataFrame:
    """Number of distinct non-null users, exact and case-sensitive.

    Distinct users are found by a grouped aggregate (partial per task, then
    one shuffle on user_id), never gathered into one task.
    """
    users = since(rows, from_ms).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))


def approx_active_users(rows: DataFrame, from_ms: int | None = None, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct users estimated with an HLL sketch.

    Each task builds a fixed-size sketch and the sketches are merged, so
    cost stays flat however many users there are. Below a few hundred users
    the sketch keeps individual hash coupons, which makes small counts exact.
    """
    return since(rows, from_ms).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("active_users")
    )


def average_metric(rows: DataFrame, from_ms: int | None = None, column: str = "avg_latency_ms") -> DataFrame:
    """Unweighted mean of one metric; zeros count, nulls are skipped."""
    if column not in METRICS:
        raise ValueError(f"column must be one of {METRICS}, got {column!r}")
    return since(rows, from_ms).agg(F.avg(F.col(column).cast("double")).alias("average"))


def total_processed_spend(rows: DataFrame) -> DataFrame:
    """Spend over the whole table, no time filter (what retention has left)."""
    return rows.agg(F.sum("total_spend").alias("total_spend"))


def latest_latency(rows: DataFrame, n: int = 10, with_user: bool = False) -> DataFrame:
    """The newest ``n`` rows' latency: newest window first, then user, then value.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge
    of n rows per task, so the table is never sorted as a whole.
    """
    keep = rows.where(F.col("window_start").isNotNull())
    if PARTITION in keep.columns:
        keep = keep.drop(PARTITION)
    ordered = keep.orderBy(
        F.col("window_start").desc(),
        F.col("user_id").asc_nulls_last(),
        F.col("avg_latency_ms").asc_nulls_last(),
    ).limit(n)
    cols = ["window_start", "user_id", "avg_latency_ms"] if with_user else ["window_start", "avg_latency_ms"]
    return ordered.select(*cols)
