"""As-of join: to every event, the latest earlier row of another stream with the same key.

Spark joins on ranges by comparing all rows of a key. Here both streams are
put in one order instead and the latest row is carried forward. This happens
per key and hour; only the latest row of each hour is carried into the next
ones. A key that holds a large part of all rows is so shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import hour_of

POSITION = ("topic_partition", "topic_offset")


def with_latest(
    events: DataFrame, event_time: str, rows: DataFrame, row_time: str, key: str, fields: list[str], into: str
) -> DataFrame:
    """Add ``into`` to ``events``: the latest of ``rows`` at or before the event, null without any.

    ``into`` is a struct of ``row_time``, the topic position and ``fields``.
    Of rows with equal times, the one with the greatest position counts.
    Keys and times must not be null.
    """
    latest = F.struct(row_time, *POSITION, *fields)
    # At equal times rows (0) come before events (1), which therefore find them.
    both = (
        rows.select(F.col(key).alias("_key"), F.col(row_time).alias("_time"), F.lit(0).alias("_kind"), latest.alias("_row"))
        .unionByName(
            events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_event")),
            allowMissingColumns=True,
        )
        .withColumn("_hour", hour_of("_time"))
    )
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        both.groupBy("_key", "_hour")
        .agg(F.max("_row").alias("_row"))
        .select("_key", "_hour", F.last("_row", ignorenulls=True).over(before).alias("_carried"))
    )
    so_far = (
        Window.partitionBy("_key", "_hour")
        .orderBy("_time", "_kind", *[F.col(f"_row.{c}") for c in POSITION])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn("_found", F.last("_row", ignorenulls=True).over(so_far))
        .where(F.col("_kind") == 1)
        .join(hours, ["_key", "_hour"])
        .select("_event.*", F.coalesce("_found", "_carried").alias(into))
    )


def with_last_before(rows: DataFrame, key: str, time: str, wanted: Column, into: str) -> DataFrame:
    """Add ``into`` to ``rows``: time and position of the last ``wanted`` row of the same key strictly before.

    Rows are ordered by time, then topic position. As in ``with_latest``, a
    key's hours are shared by many tasks.
    """
    hour = hour_of(time).alias("_hour")
    marked = rows.select("*", hour, F.when(wanted, F.struct(time, *POSITION)).alias("_mark"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marked.groupBy(key, "_hour").agg(F.max("_mark").alias("_mark"))
    hours = hours.select(key, "_hour", F.last("_mark", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(key, "_hour").orderBy(time, *POSITION).rowsBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("_found", F.last("_mark", ignorenulls=True).over(inside)).join(hours, [key, "_hour"])
    return found.select(*rows.columns, F.coalesce("_found", "_carried").alias(into))
