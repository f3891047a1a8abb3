"""Record contracts of the shop analytics topics.

Each landed topic table carries the payload fields of one Avro record, in the
record's field order, plus the broker position of the message
(``topic_partition``, ``topic_offset``) and its append time (``arrived_at``).
Field order matters: Avro binary is positional, and validation reports the
first missing field in this order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Tumbling window size of the enrichment, in epoch milliseconds.
WINDOW_MS = 5 * 60 * 1000

# Event-time disorder each stream tolerates before its windows close.
CLICK_DELAY_MS = 5_000
PAYMENT_DELAY_MS = 5_000
READING_DELAY_MS = 10_000

# Serving-table retention.
RETENTION_MS = 24 * 60 * 60 * 1000

# Serving-table partition granularity (hour of window_start).
HOUR_MS = 60 * 60 * 1000

# Broker position columns present on every landed topic table.
POSITION_COLUMNS = ("topic_partition", "topic_offset", "arrived_at")


@dataclass(frozen=True)
class TopicContract:
    """A topic, its table name, its payload fields and its event-time field."""

    name: str  # landed table name
    topic: str  # broker topic
    fields: tuple[tuple[str, T.DataType], ...]
    key: str  # field the message is keyed by
    id_field: str  # producer-assigned id of a payload
    time_field: str  # event time, epoch ms
    delay_ms: int  # watermark delay

    @property
    def subject(self) -> str:
        return f"{self.topic}-value"

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def payload_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])

    @property
    def landed_schema(self) -> T.StructType:
        return T.StructType(
            list(self.payload_schema.fields)
            + [
                T.StructField("topic_partition", T.IntegerType(), True),
                T.StructField("topic_offset", T.LongType(), True),
                T.StructField("arrived_at", T.TimestampType(), True),
            ]
        )


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

CLICKS = TopicContract(
    name="click_log",
    topic="web.clicks",
    fields=(
        ("event_id", S),
        ("user_id", S),
        ("session_id", S),
        ("page_url", S),
        ("event_ts", L),
        ("device_type", S),
    ),
    key="user_id",
    id_field="event_id",
    time_field="event_ts",
    delay_ms=CLICK_DELAY_MS,
)

PAYMENTS = TopicContract(
    name="payment_log",
    topic="shop.payments",
    fields=(
        ("txn_id", S),
        ("user_id", S),
        ("amount", D),
        ("server_id", S),
        ("txn_ts", L),
    ),
    key="user_id",
    id_field="txn_id",
    time_field="txn_ts",
    delay_ms=PAYMENT_DELAY_MS,
)

READINGS = TopicContract(
    name="server_readings",
    topic="ops.server-metrics",
    fields=(
        ("metric_id", S),
        ("server_id", S),
        ("cpu_utilization", D),
        ("latency_ms", D),
        ("reading_ts", L),
    ),
    key="server_id",
    id_field="metric_id",
    time_field="reading_ts",
    delay_ms=READING_DELAY_MS,
)

TOPICS = (CLICKS, PAYMENTS, READINGS)
BY_TOPIC = {c.topic: c for c in TOPICS}
BY_TABLE = {c.name: c for c in TOPICS}

# One row per window and clicking user: the enrichment's output and the
# serving table's schema, in published field order.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", L, True),
        T.StructField("window_end", L, True),
        T.StructField("user_id", S, True),
        T.StructField("device_type", S, True),
        T.StructField("click_count", L, True),
        T.StructField("total_spend", D, True),
        T.StructField("avg_latency_ms", D, True),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Encoded topic messages as they sit on the broker.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", S, True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", L, True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# The enriched topic: one JSON text per message.
ENRICHED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", L, True),
        T.StructField("msg_value", S, True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

SCHEMA_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", L, True),
        T.StructField("subject", S, True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema_type", S, True),
        T.StructField("schema_text", S, True),
    ]
)

# Device names the click producers emit; other strings are kept as sent.
KNOWN_DEVICES = ("mobile", "desktop", "tablet")

# latency_ms value that marks a failed health probe.
FAILED_PROBE_LATENCY = -1.0
