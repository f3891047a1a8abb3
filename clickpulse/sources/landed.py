"""Landed topic tables: typed rows of the three event topics.

Schemas are declared, never inferred, so a batch scan and a streaming scan
of the same folder agree, and Catalyst can prune columns and push filters
into the Parquet reader. Reading a table also applies the session settings
that the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.contracts import (
    CLICKS,
    ENRICHED_MESSAGE_SCHEMA,
    PAYMENTS,
    READINGS,
    SCHEMA_REGISTRY_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TopicContract,
)
from clickpulse.session import configure, table_path

ENRICHED_MESSAGES = "enriched_messages"
TOPIC_RECORDS = "topic_records"
SCHEMA_REGISTRY = "schema_registry"

_SCHEMAS = {
    ENRICHED_MESSAGES: ENRICHED_MESSAGE_SCHEMA,
    TOPIC_RECORDS: TOPIC_RECORD_SCHEMA,
    SCHEMA_REGISTRY: SCHEMA_REGISTRY_SCHEMA,
}


def read_landed(spark: SparkSession, root: str, contract: TopicContract) -> DataFrame:
    """Batch scan of one landed topic table below ``root``."""
    return configure(spark).read.schema(contract.landed_schema).parquet(table_path(root, contract.name))


def _stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    """File stream over a table folder, or over one table file in its folder.

    A table stored as a folder of files is streamed as it is: files added
    later become later micro-batches. A table stored as a single file is
    streamed by watching its parent folder for that file name only.
    """
    reader = configure(spark).readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def stream_landed(
    spark: SparkSession, root: str, contract: TopicContract, max_files: int | None = None
) -> DataFrame:
    """Streaming scan of the same table: new files become new micro-batches."""
    return _stream(spark, contract.landed_schema, table_path(root, contract.name), max_files)


def read_clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, CLICKS)


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, PAYMENTS)


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, READINGS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of the encoded topics, the enriched topic or the registry."""
    return configure(spark).read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming scan of the encoded topics or the enriched topic."""
    return _stream(spark, _SCHEMAS[name], table_path(root, name), max_files)
