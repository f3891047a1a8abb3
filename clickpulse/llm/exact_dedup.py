"""Exact deduplication as a stateful stream.

A stream of documents keeps one state entry per distinct text, on disk
(RocksDB) and without expiry: the SHA-256 digest, the largest document id
seen with it, where that row is stored (file and row) and how many rows
had it. New files only touch their own digests, so a growing corpus is
deduplicated without rereading it. On a hit the full texts are compared
byte by byte; the digest alone never decides.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise
from clickpulse.session import filesystem, table_path, workspace

# A run ends with its input, so no task keeps its part of the state open.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Lets a join drop rows without a match before their shuffle, by a Bloom filter of bounded size, for tables of any size.
_EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


@contextmanager
def _filtered_early(spark: SparkSession) -> Iterator[None]:
    before = {k: spark.conf.get(k) for k in _EARLY_FILTER}
    for key, value in _EARLY_FILTER.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _digested(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.struct("doc_id", "_metadata.file_name", "_metadata.row_index").alias("row"),
        text.alias("text"),
        F.sha2(text, 256).alias("digest"),
    )


def _document_stream(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    fs, at = filesystem(spark, path)
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", at.getName()).parquet(at.getParent().toString())


def update_text_groups(spark: SparkSession, path: str, state: str) -> DataFrame:
    """Feed the files at ``path`` that ``state`` has not seen into the stream; return all groups.

    ``state`` is a folder on shared storage that holds the stream's
    checkpoint and its output. Returns a row per distinct text: ``digest``,
    ``kept`` (id, file and row of the document that stays) and ``copies``.
    """
    groups = (
        _digested(_document_stream(spark, path))
        .groupBy("digest")
        .agg(F.max("row").alias("kept"), F.count("*").alias("copies"))
    )
    updates = os.path.join(state, "updates")

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch={number}"))

    before = {k: spark.conf.get(k, None) for k in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    fs, at = filesystem(spark, updates)
    if not fs.exists(at):
        return spark.createDataFrame([], groups.schema)
    # Ids and counts of a text only grow, so its greatest update is its newest.
    seen = spark.read.schema(groups.schema).parquet(os.path.join(updates, "batch=*"))
    return seen.groupBy("digest").agg(F.max("kept").alias("kept"), F.max("copies").alias("copies"))


def exact_duplicates(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Group the documents at ``path`` (``doc_id``, ``text``) by identical text.

    Returns a row per document: ``doc_id``, ``keep_id`` (the largest id with
    its text), ``group_size``, ``kept`` and ``text_sha256``. A null text
    counts as empty. Of rows that share text and id, the last stored one
    stays. Texts of equal digest but different bytes would all stay.
    """
    state = state or workspace(spark, "llm", f"text-groups-{uuid.uuid4().hex}")
    groups = materialise(update_text_groups(spark, path, state), "text-groups")
    documents = _digested(spark.read.parquet(path))
    result = ["doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    # Only texts that have copies are shuffled.
    unique = documents.join(groups.filter("copies = 1"), "digest").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    with _filtered_early(spark):
        found = materialise(
            documents.join(groups.filter("copies > 1"), "digest").select("doc_id", "digest", "copies", "kept", (F.col("row") == F.col("kept")).alias("stays"), "text"),
            "text-hits",
        )
    stays = found.filter("stays").select("digest", F.col("text").alias("kept_text"))
    same = F.col("text") == F.col("kept_text")
    copies = (
        found.join(stays, "digest")
        .select(
            "doc_id",
            F.when(same, F.col("kept.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.when(same, F.col("copies")).otherwise(1).alias("group_size"),
            (F.col("stays") | ~same).alias("kept"),
            "digest",
        )
    )
    return unique.unionByName(copies).select(*result)


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table; see ``exact_duplicates``."""
    return exact_duplicates(spark, table_path(root, "documents"))
