"""Strict JSON objects, time ranges that reach the scans, and backfills that empty an hour."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.contracts import HOUR_MS
from clickpulse.operators import serving
from clickpulse.plans import enrichment
from clickpulse.sources import hourly
from tests.conftest import data_dir


def test_a_message_is_one_whole_object(spark):
    # Made up for the test: text after an object, two objects, and a repeated key.
    texts = [
        ('{"click_count":1}', 1, False),
        (' {"click_count":1} \n', 1, False),
        ('{"click_count":1,"click_count":2}', 2, False),
        ("{}", None, False),
        ('{"click_count":1} xyz', None, True),
        ('{"click_count":1}{"click_count":2}', None, True),
        ('{"click_count":1},{"click_count":2}', None, True),
        ('{"click_count":1}]', None, True),
        ('{"click_count":1},"end"] xyz', None, True),
        ("[1]", None, True),
        ("", None, True),
    ]
    rows = [(0, i, text) for i, (text, _, _) in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic_partition int, topic_offset long, msg_value string")
    read = {r.topic_offset: r for r in serving.read_enriched_json(messages).collect()}
    assert [(read[i].click_count, read[i].corrupt_record is not None) for i in range(len(texts))] == [t[1:] for t in texts]
    bad = {r.topic_offset for r in serving.quarantined_messages(messages).collect()}
    assert bad == {i for i, t in enumerate(texts) if t[2]}


def test_a_range_reaches_all_three_scans(spark, capsys):
    rows = enrichment.enriched_from_logs(spark, data_dir("odd"), 1772496000000, 1772499600000)
    rows.explain("formatted")
    plan = capsys.readouterr().out
    for field in ("event_ts", "txn_ts", "reading_ts"):
        assert f"GreaterThanOrEqual({field},1772496000000)" in plan
        assert f"LessThan({field},1772499600000)" in plan


def test_a_backfill_without_rows_empties_its_hours(spark, scratch):
    rows = enrichment.enriched_from_logs(spark, data_dir("odd"))
    table = os.path.join(scratch, "serving")
    hourly.append(rows, table)
    before = hourly.read(spark, table, serving.TABLE_SCHEMA).count()
    hour = hourly.read(spark, table, serving.TABLE_SCHEMA).agg(F.max(serving.PARTITION)).first()[0]
    held = hourly.read(spark, table, serving.TABLE_SCHEMA).where(F.col(serving.PARTITION) == hour).count()
    left = enrichment.backfill(rows.limit(0), table, hour, hour + HOUR_MS)
    assert held > 0 and left.count() == 0
    assert hourly.read(spark, table, serving.TABLE_SCHEMA).count() == before - held
