"""The serving table: enriched rows kept by hour of ``window_start``.

Rows come from the enriched JSON topic. The table has no key: every message
adds its row, so a resubmitted upstream job shows up twice (``upsert``
collapses that on request). It is stored by ``window_hour`` (epoch ms of the
hour holding ``window_start``; see ``sources.hourly``), which lets range
panels and retention touch whole hours only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.contracts import ENRICHED_COLUMNS, ENRICHED_SCHEMA, HOUR_MS, RETENTION_MS
from clickpulse.functions import json as J
from clickpulse.sources.hourly import PARTITION

ARRIVAL = ("arrived_at", "topic_partition", "topic_offset")

_HOUR = T.StructField(PARTITION, T.LongType(), True)

# The stored table: the serving columns and the hour partition.
TABLE_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [_HOUR])

# A serving table that remembers which message each row came from.
POSITION = ["topic_partition", "topic_offset"]
LOADED_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields + [T.StructField(POSITION[0], T.IntegerType()), T.StructField(POSITION[1], T.LongType()), _HOUR]
)


def read_enriched_json(messages: DataFrame) -> DataFrame:
    """Every non-null message typed by the serving schema.

    ``corrupt_record`` keeps the text of messages that are not JSON objects
    (malformed, truncated, empty); their seven fields are null.
    """
    present = messages.where(F.col("msg_value").isNotNull())
    typed = J.typed_messages(present, ["topic_partition", "topic_offset", "msg_value"])
    return typed.select(
        "topic_partition",
        "topic_offset",
        *ENRICHED_COLUMNS,
        F.when(~F.col(J.OBJECT_FLAG), F.col("msg_value")).alias("corrupt_record"),
    )


def serving_rows(messages: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One serving row per message that is a JSON object; others give none."""
    extra = list(ARRIVAL) if keep_arrival else []
    typed = J.typed_messages(messages, extra)
    return typed.where(F.col(J.OBJECT_FLAG)).select(*ENRICHED_COLUMNS, *extra)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no serving row, with the reason."""
    cols = messages.columns
    flagged = J.object_flag(messages, cols)
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(~F.col("is_json"), F.lit("not_json"))
        .when(~F.col(J.OBJECT_FLAG), F.lit("not_object"))
    )
    return flagged.select(*cols, reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def since(rows: DataFrame, from_ms: int | None) -> DataFrame:
    """Rows with ``window_start >= from_ms``; null starts never qualify.

    On the stored table the same bound is repeated on ``window_hour``, which
    is what lets the scan skip whole partitions.
    """
    if from_ms is None:
        return rows.where(F.col("window_start").isNotNull())
    cond = F.col("window_start") >= F.lit(int(from_ms))
    if PARTITION in rows.columns:
        cond = (F.col(PARTITION) >= F.lit(int(from_ms) - int(from_ms) % HOUR_MS)) & cond
    return rows.where(cond)


def retained(rows: DataFrame, as_of_ms: int, keep_ms: int = RETENTION_MS) -> DataFrame:
    """Rows whose window started no more than ``keep_ms`` before ``as_of_ms``."""
    return since(rows, int(as_of_ms) - int(keep_ms))


def expired(cutoff_ms: int) -> Callable[[int | None], bool]:
    """Whether an hour lies wholly before the cutoff; rows without a window have always expired."""
    return lambda hour: hour is None or hour + HOUR_MS <= cutoff_ms


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per window_start and user_id: the most recently arrived.

    Ties on arrival time fall to the higher partition, then offset. A max
    over a struct led by the arrival position combines per map task before
    the shuffle, so repeated windows shrink early.
    """
    keyed = rows.where(F.col("window_start").isNotNull() & F.col("user_id").isNotNull())
    order = F.struct(
        *[F.col(c) for c in ARRIVAL],
        *[F.col(c) for c in ENRICHED_COLUMNS if c not in ("window_start", "user_id")],
    )
    best = keyed.groupBy("window_start", "user_id").agg(F.max(order).alias("best"))
    return best.select(
        *[
            F.col(c) if c in ("window_start", "user_id") else F.col(f"best.{c}").alias(c)
            for c in ENRICHED_COLUMNS
        ],
        *[F.col(f"best.{c}").alias(c) for c in ARRIVAL],
    )
