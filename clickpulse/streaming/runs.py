"""Running a stream: sources, sinks that hold every row once, and a log of all micro-batches."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from clickpulse.session import path_exists, write_text

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PROGRESS_SCHEMA = "batch_id long, input_rows long, dropped_groups long, state_rows long, watermark string"


def stateful_settings(spark: SparkSession) -> None:
    """RocksDB state for new checkpoints: state larger than memory spills to
    local disk, and each batch checkpoints only its changes."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a job has committed to ``path`` so far; empty before its first commit."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _entry(progress: dict) -> dict:
    states = progress.get("stateOperators") or []
    return {
        "batch_id": progress["batchId"],
        "input_rows": progress.get("numInputRows") or 0,
        "dropped_groups": sum(s.get("numRowsDroppedByWatermark") or 0 for s in states),
        "state_rows": sum(s.get("numRowsTotal") or 0 for s in states),
        "watermark": (progress.get("eventTime") or {}).get("watermark"),
    }


class ProgressLog(StreamingQueryListener):
    """Writes a line per micro-batch of one query, as each ends.

    Spark itself remembers only a query's last batches. A batch that is run
    again replaces its own line. ``dropped_groups`` counts what the watermark
    dropped after rows of the same window and key were joined within a task;
    ``late_event_drops`` counts the rows.
    """

    def __init__(self, spark: SparkSession, query: str, path: str) -> None:
        self.spark, self.query, self.path = spark, query, path

    def add(self, progress: str) -> None:
        entry = _entry(json.loads(progress))
        write_text(self.spark, os.path.join(self.path, f"batch-{entry['batch_id']}.json"), json.dumps(entry) + "\n")

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.query:
            self.add(event.progress.json)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The log of a query's micro-batches; empty before its first one."""
    return spark.read.schema(PROGRESS_SCHEMA).json(path) if path_exists(spark, path) else spark.createDataFrame([], PROGRESS_SCHEMA)


def run(writer, trigger: dict | None = None, log: str | None = None) -> StreamingQuery:
    """Start a stream writer and, for one-shot triggers, wait until it is done.

    With ``log``, every micro-batch's progress is kept there.
    """
    spark = SparkSession.active()
    listener = ProgressLog(spark, f"clickpulse-{uuid.uuid4().hex}", log) if log else None
    if listener:
        spark.streams.addListener(listener)
        writer = writer.queryName(listener.query)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        try:
            query.awaitTermination()
        finally:
            if listener:
                spark.streams.removeListener(listener)
        # Events arrive with a delay: the last ones may have been missed.
        for progress in query.recentProgress if listener else ():
            listener.add(progress.json)
        if query.exception() is not None:
            raise query.exception()
    return query


def append_parquet(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, log: str | None = None):
    """Append-mode Parquet sink; its commit log makes each batch land once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return run(writer.option("path", path), trigger, log)


def each_batch(stream: DataFrame, change: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None):
    """Call ``change(rows, batch id)`` per micro-batch; it must give the same result if a batch is run again."""
    return run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(change), trigger)


def write_batch(rows: DataFrame, path: str, batch_id: int, *partition: str) -> DataFrame:
    """Write a micro-batch into its own folder, which a rerun replaces, and return the stored rows."""
    folder = os.path.join(path, f"batch_id={batch_id}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
