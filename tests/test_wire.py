"""Avro framing: known bytes, rejection reasons and encode/decode round trips."""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, PAYMENTS, READINGS
from clickpulse.functions.avro import Cursor, decode_bodies, framed_record, varints
from clickpulse.operators import wire as wire_ops
from clickpulse.plans import wire
from clickpulse.sources.registry import Registry
from clickpulse.sources.landed import read_landed
from tests.conftest import data_dir

# Payment t1 framed with schema id 1, written out by hand from the Avro
# binary rules: header, "t1", "u1", 10.25, "s07", 1704067202000.
T1_HEX = "0000000001" "047431" "047531" "0000000000802440" "06733037" "a0ef8fa59863"


def test_known_bytes_of_one_payment(spark):
    row = spark.createDataFrame(
        [("t1", "u1", 10.25, "s07", 1704067202000)], "txn_id string, user_id string, amount double, server_id string, txn_ts long"
    )
    out = row.select(F.hex(framed_record(1, list(PAYMENTS.fields))).alias("h")).first().h
    assert out.lower() == T1_HEX


def _zigzag_varint(buf: bytes, pos: int):
    shift = value = 0
    while True:
        if pos >= len(buf):
            return None, pos
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (value >> 1) ^ -(value & 1), pos


def brute_force_classify(topic: str, value: bytes | None, registry: dict) -> tuple[int | None, str | None, dict | None]:
    """An independent, plain reading of the framing rules, message by message."""
    if value is None:
        return None, "null_value", None
    if len(value) < 5:
        return None, "short_header", None
    sid = int.from_bytes(value[1:5], "big")
    if value[0] != 0:
        return sid, "bad_magic", None
    if sid not in registry:
        return sid, "unknown_schema", None
    subject, fields = registry[sid]
    if subject != topic + "-value":
        return sid, "subject_mismatch", None
    pos, row = 5, {}
    for name, kind in fields:
        if kind == "double":
            if pos + 8 > len(value):
                return sid, "truncated_body", None
            row[name] = struct.unpack("<d", value[pos : pos + 8])[0]
            pos += 8
            continue
        n, pos = _zigzag_varint(value, pos)
        if n is None:
            return sid, "truncated_body", None
        if kind == "long":
            row[name] = n
            continue
        if n < 0 or pos + n > len(value):
            return sid, "truncated_body", None
        try:
            row[name] = value[pos : pos + n].decode("utf-8")
        except UnicodeDecodeError:
            return sid, "truncated_body", None
        pos += n
    return sid, None, row


def _registry(root: str) -> dict:
    reg = pd.read_parquet(f"{root}/schema_registry.parquet")
    out = {}
    for r in reg.itertuples():
        fields = []
        for f in json.loads(r.schema_text)["fields"]:
            t = f["type"]
            fields.append((f["name"], t["type"] if isinstance(t, dict) else t))
        out[int(r.schema_id)] = (r.subject, fields)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, scratch, scale):
    root = data_dir(scale)
    registry = _registry(root)
    records = pd.read_parquet(f"{root}/topic_records.parquet")
    expected = {}
    for r in records.itertuples():
        value = None if r.msg_value is None else bytes(r.msg_value)
        sid, reason, _ = brute_force_classify(r.topic, value, registry)
        expected[(r.topic, r.topic_partition, r.topic_offset)] = (sid, reason)
    got = wire.decode_topic_messages(spark, root, out=scratch).toPandas()
    actual = {
        (r.topic, r.topic_partition, r.topic_offset): (None if pd.isna(r.schema_id) else int(r.schema_id), r.reject_reason)
        for r in got.itertuples()
    }
    assert actual == expected
    reasons = {v[1] for v in expected.values()}
    assert {None, "truncated_body", "bad_magic"} <= reasons


@pytest.mark.parametrize("contract,job", [(CLICKS, wire.read_click_topic), (PAYMENTS, wire.read_payment_topic), (READINGS, wire.read_server_metric_topic)])
def test_typed_rows_match_brute_force(spark, scratch, contract, job):
    root = data_dir("odd")
    registry = _registry(root)
    records = pd.read_parquet(f"{root}/topic_records.parquet")
    expected = set()
    for r in records[records.topic == contract.topic].itertuples():
        value = None if r.msg_value is None else bytes(r.msg_value)
        sid, reason, row = brute_force_classify(r.topic, value, registry)
        if reason is None:
            expected.add(tuple(row[n] for n in contract.field_names) + (r.topic_partition, r.topic_offset, sid))
    got = job(spark, root, out=scratch).toPandas()
    actual = {tuple(x.item() if hasattr(x, "item") else x for x in t) for t in got.itertuples(index=False, name=None)}
    assert actual == expected


def test_rejected_summary_adds_up(spark):
    root = data_dir("odd")
    summary = wire.rejected_message_summary(spark, root).toPandas()
    records = pd.read_parquet(f"{root}/topic_records.parquet")
    per_topic = summary.groupby("topic").messages.sum().to_dict()
    assert per_topic == records.topic.value_counts().to_dict()


@pytest.mark.parametrize("contract,job", [(CLICKS, wire.encode_click_messages), (PAYMENTS, wire.encode_payment_messages), (READINGS, wire.encode_server_metric_messages)])
def test_encode_then_decode_round_trips(spark, scratch, contract, job):
    root = data_dir("odd")
    registry = _registry(root)
    encoded = job(spark, root, out=scratch).toPandas()
    landed = read_landed(spark, root, contract).toPandas()
    complete = landed.dropna(subset=contract.field_names)
    assert len(encoded) == len(complete)
    by_pos = {(r.topic_partition, r.topic_offset): bytes(r.msg_value) for r in encoded.itertuples()}
    sid = max((s for s, (subj, _) in registry.items() if subj == contract.subject), key=lambda s: s)
    for r in complete.itertuples():
        value = by_pos[(r.topic_partition, r.topic_offset)]
        got_sid, reason, row = brute_force_classify(contract.topic, value, registry)
        assert reason is None and got_sid == sid
        for n in contract.field_names:
            want = getattr(r, n)
            assert row[n] == (want.item() if hasattr(want, "item") else want), n


def test_message_keys(spark, scratch):
    root = data_dir("odd")
    keys = wire.key_topic_messages(spark, root, out=scratch).toPandas()
    clicks = pd.read_parquet(f"{root}/click_log.parquet")
    mine = keys[keys.topic == "web.clicks"]
    assert len(mine) == clicks.user_id.notna().sum()
    empty = clicks[clicks.user_id == ""]
    for r in empty.itertuples():
        row = mine[(mine.topic_partition == r.topic_partition) & (mine.topic_offset == r.topic_offset)]
        assert row.msg_key.isna().all()


def test_long_edges_round_trip():
    values = np.array([0, 1, -1, 63, 64, -65, 2**31, 2**62, -(2**62), 2**63 - 1, -(2**63)], np.int64)
    sizes, raw = varints(values)
    ends = np.cumsum(sizes)
    assert sizes.max() == 10 and len(raw) == ends[-1]
    cursor = Cursor(raw, ends - sizes, ends, np.ones(len(values), bool))
    assert (cursor.longs(np.arange(len(values))) == values).all() and cursor.whole.all() and (cursor.at == ends).all()
    cut = Cursor(raw, ends - sizes, ends - 1, np.ones(len(values), bool))
    cut.longs(np.arange(len(values)))
    assert not cut.whole.any()


def test_unions_other_types_and_broken_texts():
    """Bodies made up for the test, written by hand from the Avro rules."""
    schema = (("a", ("union", ["null", "string"])), ("b", "boolean"), ("c", "float"), ("d", "bytes"), ("e", ("union", ["long", "double"])))
    rest = b"\1" + struct.pack("<f", 1.5) + b"\4xy"
    bodies = {
        b"\0" + rest + b"\0\x0d": (None, 1.5, -7.0),
        b"\2\4ok" + rest + b"\2" + struct.pack("<d", 0.25): ("ok", 1.5, 0.25),
        b"\2\4\xff\xff" + rest + b"\0\0": None,  # not UTF-8
        b"\4" + rest + b"\0\0": None,  # no such branch
        b"\2\3ok" + rest + b"\0\0": None,  # a negative length
        b"\0" + rest + b"\0" + b"\xff" * 9 + b"\2": None,  # over 64 bits
        b"\0" + rest: None,
    }
    values = pa.array([None, *(bytes(5) + body for body in bodies)], pa.binary())
    ids = np.array([-1] + [4] * len(bodies))
    columns = {"a": pa.string(), "c": pa.float64(), "e": pa.float64(), "d": pa.string(), "x": pa.int64()}
    whole, found = decode_bodies(values, ids, {4: schema}, columns)
    assert whole.tolist() == [False, *(row is not None for row in bodies.values())]
    rows = list(zip(*(column.to_pylist() for column in found)))
    assert rows == [(*(row or (None,) * 3), None, None) for row in [None, *bodies.values()]]


def test_kafka_reader_reports_a_missing_connector(spark):
    from clickpulse.sources.kafka import ConnectorMissing, kafka_envelopes

    try:
        frame = kafka_envelopes(spark, "localhost:1", ["web.clicks"], streaming=False)
    except ConnectorMissing:
        return
    assert frame.columns == ["topic", "topic_partition", "topic_offset", "msg_key", "msg_value", "arrived_at"]


def test_decode_job_stores_typed_rows_and_quarantine(spark, scratch):
    from clickpulse.plans.common import job_dir

    root = data_dir("odd")
    result = wire.decode_topic_messages(spark, root, out=scratch).toPandas()
    folder = os.path.join(job_dir(spark, "decode_topic_messages", scratch, root), "decoded")
    stored = spark.read.parquet(folder)
    clicks = wire.typed_rows(stored, CLICKS).count()
    assert clicks == ((result.topic == "web.clicks") & result.reject_reason.isna()).sum()
    assert wire.quarantine(stored).count() == result.reject_reason.notna().sum()


def _mutations():
    """Made-up wire messages: valid payment bodies, cut, corrupted or re-framed."""
    from hypothesis import strategies as st

    body = bytes.fromhex(T1_HEX)[5:]
    return st.tuples(
        st.sampled_from(["shop.payments", "web.clicks", "ops.server-metrics"]),
        st.sampled_from([0, 1]),  # magic byte
        st.sampled_from([3, 5, 7, 8, 99, 2**32 - 1]),  # schema id
        st.integers(min_value=0, max_value=len(body) + 2),  # cut point
        st.binary(max_size=4),  # junk appended or inserted
        st.booleans(),
    ).map(
        lambda t: (
            t[0],
            (bytes([t[1]]) + t[2].to_bytes(4, "big") + (body[: t[3]] + t[4] if t[5] else body[: t[3]]))
            if t[3] or t[5]
            else t[4],
        )
    )


def test_random_frames_classify_like_brute_force(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    registry = _registry(data_dir("odd"))

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(_mutations(), min_size=1, max_size=60))
    def check(messages):
        frame = spark.createDataFrame(
            [(t, 0, i, v, None) for i, (t, v) in enumerate(messages)],
            "topic string, topic_partition int, topic_offset long, msg_value binary, arrived_at timestamp",
        )
        reg = Registry.load(spark, data_dir("odd"))
        out = wire_ops.decode_messages(wire_ops.classify_headers(frame, reg), reg, []).orderBy("topic_offset").collect()
        for (topic, value), row in zip(messages, out):
            sid, reason, _ = brute_force_classify(topic, value, registry)
            assert (row.schema_id, row.reject_reason) == (sid, reason), (topic, value.hex())

    check()
