"""Shared steps of the jobs: valid inputs, quarantine and publishing."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import __version__
from clickpulse.contracts import CLICKS, PAYMENTS, READINGS, TopicContract
from clickpulse.functions.time import in_windows
from clickpulse.functions.validation import is_valid, only_valid, reject_reason
from clickpulse.session import workspace
from clickpulse.sources.landed import read_landed


def valid_rows(
    spark: SparkSession, root: str, contract: TopicContract, from_ms: int | None = None, to_ms: int | None = None
) -> DataFrame:
    """Valid rows of one topic (null-free payloads) whose window starts in ``[from_ms, to_ms)``."""
    rows = only_valid(read_landed(spark, root, contract), contract)
    return rows.where(in_windows(contract.time_field, from_ms, to_ms))


def valid_inputs(
    spark: SparkSession, root: str, from_ms: int | None = None, to_ms: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid clicks, payments and readings of a range of windows; see ``valid_rows``."""
    return tuple(valid_rows(spark, root, c, from_ms, to_ms) for c in (CLICKS, PAYMENTS, READINGS))


def job_dir(spark: SparkSession, job: str, out: str | None, source: str) -> str:
    """Output folder of one job over one input, below ``out`` or the checkpoint folder.

    The folder is keyed by the input's location and the library version, so
    a job's tables and stream checkpoints are never shared between
    different inputs or incompatible releases, while rerunning the job over
    the same input finds (and replaces or resumes) its own earlier output.
    """
    ident = f"{source.rstrip('/')}|{__version__}"
    key = hashlib.sha1(ident.encode("utf-8")).hexdigest()[:12]
    return workspace(spark, job, key, root=out)


def rejected_rows(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """Rows failing the contract in the shared quarantine layout.

    ``source``, position, ``arrived_at``, ``reject_reason`` and the payload
    as JSON text, so rows of every topic fit one table.
    """
    # "Some payload field is null" as a plain OR of IsNull: pushed into the
    # Parquet reader, whose null counts let it skip row groups without rejects.
    bad = rows.where(~is_valid(contract))
    return bad.select(
        F.lit(contract.name).alias("source"),
        "topic_partition",
        "topic_offset",
        "arrived_at",
        reject_reason(contract).alias("reject_reason"),
        F.to_json(F.struct(*contract.field_names)).alias("payload"),
    )


def write_quarantine(spark: SparkSession, root: str, folder: str, contracts=(CLICKS, PAYMENTS, READINGS)) -> None:
    """Write the rejected rows of all topics, with their reason, as one table by source."""
    frames = [rejected_rows(read_landed(spark, root, c), c) for c in contracts]
    write_parquet(reduce(DataFrame.unionByName, frames), folder, ("source",))


def checked_table(rows: DataFrame, contract: TopicContract, path: str) -> DataFrame:
    """Write every row with its ``reject_reason``, partitioned by ``outcome``.

    ``outcome=valid`` is the clean table enrichment may read and
    ``outcome=rejected`` the quarantine; one scan and one write produce
    both. Returns the stored rows.
    """
    reason = reject_reason(contract)
    tagged = rows.select(
        "*",
        reason.alias("reject_reason"),
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    return write_parquet(tagged, path, ("outcome",))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace all of ``path`` by ``df`` and return the stored copy.

    Partitions that ``df`` has no rows for go too. Reading the copy cuts the lineage, so later steps do not recompute
    ``df``; the schema is declared, so an empty result reads back empty.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run writes that don't need each other at the same time; returns their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return list(pool.map(lambda step: step(), steps))
