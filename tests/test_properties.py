"""Property tests on generated rows: codec round trips and enrichment invariants."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, PAYMENTS
from clickpulse.functions.validation import only_valid
from clickpulse.operators import wire
from clickpulse.operators.enrich import enrich
from clickpulse.plans.wire import encode_messages
from clickpulse.sources.registry import Registry, WriterSchema

# Strings with any Unicode text (no surrogates), long ints and any doubles.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
doubles = st.floats(allow_nan=False)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _registry(contract, sid: int) -> Registry:
    fields = tuple((n, "string" if t.simpleString() == "string" else t.simpleString().replace("bigint", "long"))
                   for n, t in contract.fields)
    return Registry([WriterSchema(sid, contract.subject, 1, fields)])


@SETTINGS
@given(st.lists(st.tuples(texts, texts, doubles, texts, longs), min_size=1, max_size=30))
def test_payment_round_trip(spark, rows):
    sid = 17
    frame = spark.createDataFrame(
        [(*r, 0, i) for i, r in enumerate(rows)],
        "txn_id string, user_id string, amount double, server_id string, txn_ts long, topic_partition int, topic_offset long",
    )
    encoded, rejected = encode_messages(frame, PAYMENTS, sid)
    assert rejected.count() == 0
    envelopes = encoded.select(F.lit(PAYMENTS.topic).alias("topic"), "topic_partition", "topic_offset", "msg_value",
                               F.current_timestamp().alias("arrived_at"))
    decoded = wire.decode_topic(envelopes, _registry(PAYMENTS, sid), PAYMENTS).orderBy("topic_offset").collect()
    assert [d.reject_reason for d in decoded] == [None] * len(rows)
    for d, r in zip(decoded, rows):
        assert (d.txn_id, d.user_id, d.server_id, d.txn_ts) == (r[0], r[1], r[3], r[4])
        assert d.amount == r[2] or (math.isnan(d.amount) and math.isnan(r[2]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1", "", " u1"]),
                          st.sampled_from(["mobile", "tablet", "desktop", "Mobile", None]),
                          st.integers(min_value=0, max_value=3_000_000)), min_size=1, max_size=40))
def test_enrichment_counts_every_valid_click_once(spark, rows):
    clicks = spark.createDataFrame(
        [(f"e{i}", u, "s", "/p", t, d) for i, (u, d, t) in enumerate(rows)], CLICKS.payload_schema
    )
    empty_p = spark.createDataFrame([], PAYMENTS.payload_schema)
    from clickpulse.contracts import READINGS

    empty_r = spark.createDataFrame([], READINGS.payload_schema)
    out = enrich(only_valid(clicks, CLICKS), empty_p, empty_r).collect()
    valid = [r for r in rows if r[1] is not None]
    assert sum(r.click_count for r in out) == len(valid)
    keys = {(t - t % 300000, u) for u, d, t in valid}
    assert {(r.window_start, r.user_id) for r in out} == keys
    for r in out:
        devices = [d for u, d, t in valid if u == r.user_id and t - t % 300000 == r.window_start]
        assert r.device_type == max(devices)
        assert r.total_spend == 0.0 and r.avg_latency_ms == 0.0


# JSON values of every kind a producer might send for a serving field.
json_values = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.integers(min_value=2**63, max_value=2**70).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.sampled_from(["1.0", "1e3", "-0", "0", "true", "null", "[1]", '{"x": 1}', '"12"', '"abc"', '"t\\u00e9"']),
    texts.map(lambda t: json.dumps(t)),
)
FIELDS = ["window_start", "window_end", "user_id", "device_type", "click_count", "total_spend", "avg_latency_ms"]


@st.composite
def messages(draw):
    if draw(st.integers(0, 9)) == 0:  # made-up broken texts
        return draw(st.sampled_from(["", "{", '{"window_start": 1', "[1, 2]", "5", '"s"', "null", "  {}  "]))
    keys = draw(st.lists(st.sampled_from(FIELDS + ["extra"]), unique=True))
    return "{" + ", ".join(f'"{k}": {draw(json_values)}' for k in keys) + "}"


@SETTINGS
@given(st.lists(messages(), min_size=1, max_size=40))
def test_json_typing_matches_reference_sql(spark, tmp_path_factory, texts_):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from clickpulse.plans import reference_sql
    from clickpulse.plans import serving as serving_jobs
    from tests.compare import assert_same, duck

    root = tmp_path_factory.mktemp("json")
    table = pa.table(
        {
            "topic_partition": pa.array([0] * len(texts_), pa.int32()),
            "topic_offset": pa.array(range(len(texts_)), pa.int64()),
            "msg_value": pa.array(texts_, pa.string()),
            "arrived_at": pa.array([0] * len(texts_), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, root / "enriched_messages.parquet")
    actual = serving_jobs.read_enriched_json(spark, str(root)).toPandas()
    assert_same(actual, duck(str(root), reference_sql()["read_enriched_json"]))
