"""The command line runs a job by name."""

from __future__ import annotations

from clickpulse import cli
from tests.conftest import data_dir


def test_catalog_lists_the_jobs():
    jobs = cli.catalog()
    for name in ("enrich_events", "revenue_by_device", "decode_topic_messages", "serving_ingest_stream"):
        assert name in jobs
    assert "register_views" not in jobs and "stage_decoded" not in jobs


def test_runs_a_panel_and_saves_it(spark, scratch):
    target = f"{scratch}/revenue"
    assert cli.main(["revenue_by_device", data_dir("sf0.001"), "--from-ms", "0", "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0
