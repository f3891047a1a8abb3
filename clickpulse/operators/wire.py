"""Decoding registry-framed Avro messages.

The frame header is checked with built-in expressions: the reasons
``null_value``, ``short_header``, ``bad_magic``, ``unknown_schema`` and
``subject_mismatch`` are decided in the JVM. Only messages that pass reach
the body decoder, which reads whole Arrow batches in a Python task (see
``functions.avro``); every other step stays in DataFrame expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.contracts import TopicContract
from clickpulse.functions.avro import decode_bodies
from clickpulse.sources.registry import Registry

# Ship the decoder to Python workers by value, so tasks do not need this
# package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reasons a message is rejected, in the order they are tested.
REASONS = ("null_value", "short_header", "bad_magic", "unknown_schema", "subject_mismatch", "truncated_body")


def header_schema_id() -> Column:
    """Big-endian id in bytes 1-4, when the value has at least 5 bytes."""
    v = F.col("msg_value")
    return F.when(F.octet_length(v) >= 5, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))


def header_reason(registry: Registry) -> Column:
    """The first header-level rejection reason, or null when the header is sound."""
    v = F.col("msg_value")
    subject = registry.subject_of(F.col("schema_id"))
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) < 5, F.lit("short_header"))
        .when(F.substring(v, 1, 1) != F.unhex(F.lit("00")), F.lit("bad_magic"))
        .when(subject.isNull(), F.lit("unknown_schema"))
        .when(subject != F.concat(F.col("topic"), F.lit("-value")), F.lit("subject_mismatch"))
    )


def classify_headers(envelopes: DataFrame, registry: Registry) -> DataFrame:
    """Add ``schema_id`` and the header-level ``reject_reason``."""
    return envelopes.withColumn("schema_id", header_schema_id()).withColumn("reject_reason", header_reason(registry))


def _decoder(schemas: dict, columns: dict[str, pa.DataType]):
    """mapInArrow function: decode bodies and tag the truncated ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reason = batch.column("reject_reason")
            sound = reason.is_null().to_numpy(zero_copy_only=False)
            ids = np.where(sound, batch.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False), -1)
            whole, found = decode_bodies(batch.column("msg_value"), ids, schemas, columns)
            reason = pa.compute.if_else(pa.array(sound & ~whole), "truncated_body", reason)
            keep = [c for c in batch.schema.names if c != "reject_reason"]
            names = [*keep, "reject_reason", *columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), reason, *found], names=names)

    return run


_ARROW = {T.StringType: pa.string(), T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.IntegerType: pa.int32()}


def decode_messages(classified: DataFrame, registry: Registry, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Decode the bodies of header-checked messages.

    ``classified`` comes from ``classify_headers``. Adds the requested
    ``fields`` (null unless decoded) and sets ``reject_reason`` to
    ``truncated_body`` for bodies that do not hold a complete record.
    Rows keep all their other columns.
    """
    base = [f for f in classified.schema.fields if f.name != "reject_reason"]
    out_schema = T.StructType(
        base
        + [T.StructField("reject_reason", T.StringType(), True)]
        + [T.StructField(n, t, True) for n, t in fields]
    )
    columns = {name: _ARROW[type(kind)] for name, kind in fields}
    return classified.mapInArrow(_decoder(registry.field_plan(), columns), out_schema)


def decode_topic(envelopes: DataFrame, registry: Registry, contract: TopicContract) -> DataFrame:
    """All messages of one topic, decoded or tagged with their rejection reason.

    Columns: the contract's fields, topic_partition, topic_offset, schema_id,
    reject_reason (null for decoded rows), arrived_at.
    """
    mine = envelopes.where(F.col("topic") == F.lit(contract.topic)).select(
        "topic", "topic_partition", "topic_offset", "msg_value", "arrived_at"
    )
    decoded = decode_messages(classify_headers(mine, registry), registry, list(contract.fields))
    return decoded.select(
        *contract.field_names, "topic_partition", "topic_offset", "schema_id", "reject_reason", "arrived_at"
    )
