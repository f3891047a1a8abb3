"""Jobs on a stored table: repeated loads, expiry, repairs; and complete topic messages."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.contracts import CLICKS, ENRICHED_COLUMNS, TOPICS
from clickpulse.functions.validation import only_valid
from clickpulse.operators import serving, wire as codec
from clickpulse.plans import enrichment, stored, wire
from clickpulse.plans.serving import messages
from clickpulse.sources import hourly
from clickpulse.sources.landed import read_landed
from clickpulse.sources.registry import Registry
from tests.compare import assert_same
from tests.conftest import data_dir


def test_loads_in_parts_and_again_give_the_same_table(spark, scratch):
    root = data_dir("sf0.001")
    msgs = messages(spark, root)
    table = os.path.join(scratch, "serving")
    for part in (msgs.where("topic_offset % 3 = 0"), msgs, msgs):
        stored.load_new_messages(part, table, 0)
    held = hourly.read(spark, table, serving.TABLE_SCHEMA).select(*ENRICHED_COLUMNS)
    assert_same(held.toPandas(), serving.since(serving.serving_rows(msgs), 0).toPandas())
    middle = held.agg(F.expr("percentile_disc(0.5) within group (order by window_start)")).first()[0]
    cutoff = middle - middle % 3_600_000
    left = held.where(F.col("window_start") >= cutoff).count()
    hourly.expire(spark, table, serving.expired(cutoff))
    assert hourly.read(spark, table, serving.TABLE_SCHEMA).count() == left > 0


def test_repaired_table_equals_a_full_computation(spark, scratch):
    root = data_dir("sf0.001")
    table = os.path.join(scratch, "serving")
    expected = enrichment.enriched_from_logs(spark, root).toPandas()
    for _ in range(2):
        assert stored.correct_late_windows(spark, root, table=table, out=scratch).count() > 0
        assert_same(hourly.read(spark, table, serving.TABLE_SCHEMA).select(*ENRICHED_COLUMNS).toPandas(), expected)


def test_published_messages_decode_to_the_landed_rows(spark, scratch):
    root = data_dir("odd")
    sent = []
    published = wire.publish_event_topics(spark, root, out=scratch, send=lambda m, topic: sent.append((topic, m.count())))
    assert dict(sent) == {c.topic: only_valid(read_landed(spark, root, c), c).count() for c in TOPICS}
    envelopes = published.withColumn("arrived_at", F.current_timestamp())
    columns = [*CLICKS.field_names, "topic_partition", "topic_offset"]
    decoded = codec.decode_topic(envelopes, Registry.load(spark, root), CLICKS).select(*columns)
    assert_same(decoded.toPandas(), only_valid(read_landed(spark, root, CLICKS), CLICKS).select(*columns).toPandas())


def test_schemas_of_other_subjects_dont_stop_decoding(spark):
    # Made-up registry rows: one with a type the decoder can't read, one that isn't Avro.
    rows = [
        (1, "other-value", 1, "AVRO", '{"type": "record", "fields": [{"name": "a", "type": {"type": "array", "items": "long"}}]}'),
        (2, "more-value", 1, "JSON", "{}"),
    ]
    frame = spark.createDataFrame(rows, "schema_id long, subject string, version int, schema_type string, schema_text string")
    assert set(Registry.from_frame(frame).by_id) == {1, 2}
