"""Helpers shared by the corpus operators: inputs, intermediate tables, distributed ranks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.session import filesystem, table_path, workspace

# ASCII white space, as the inside of a character class; words are the runs between it.
SPACE = r"\x20\x09-\x0D"

# A table is broadcast only when it was counted and has at most this many rows.
BROADCAST_ROWS = 20_000

# Rows that one window partition of a distributed running total should hold.
ROWS_PER_CELL = 20_000

# Bits per id in the map that ``mostly_in`` sends to every task, and the most bits it may have (16 MB).
_BITS_PER_ID = 16
_MOST_BITS = 1 << 27

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that ``materialise`` made, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs only its own tasks and nothing is computed twice.
    The shuffle files behind the table are of no more use and go at once.
    """
    spark = df.sparkSession
    path = workspace(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` returned, once no later step reads them."""
    for table in tables:
        fs, path = filesystem(table.sparkSession, _folders.pop(table))
        fs.delete(path, True)


def small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it is counted to be small; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def id_map(ids: DataFrame) -> tuple[Callable[[str], Column], Callable[[pd.Series], np.ndarray]]:
    """A map of bits, one set for the hash of each of ``ids`` (one column), that every task gets.

    Returns the place of a column of ids in the map, and a test of such
    places for use inside tasks. It is true for all ``ids`` and for few
    others; with more ids than the map has room for, only more others pass.
    """
    ids = ids.toDF("id")
    bits = min(_MOST_BITS, max(64, ids.count() * _BITS_PER_ID // 64 * 64))
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    table = ids.sparkSession.sparkContext.broadcast(table)

    def known(places: pd.Series) -> np.ndarray:
        p = places.to_numpy()
        return (table.value[p >> 6] >> (p & 63) & 1).astype(bool)

    return lambda column: F.pmod(F.xxhash64(column), F.lit(bits)), known


def mostly_in(ids: DataFrame) -> Callable[[str], Column]:
    """A filter on a column of ids, true for all in ``ids`` (one column) and for few others.

    It keeps rows that no join can use out of the shuffle before it; see ``id_map``.
    """
    place, known = id_map(ids)

    def passes(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for p in places:
            yield pd.Series(known(p))

    passes = F.pandas_udf(passes, "boolean")
    return lambda column: passes(place(column))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only, so that the result doesn't depend on a Unicode version."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_runs(text: Column, gap: str) -> Column:
    """Words of a text: runs of characters outside the class ``gap``; 0 for null."""
    pieces = F.size(F.split(text, f"[{gap}]+"))
    edges = text.rlike(f"^[{gap}]").cast("int") + text.rlike(f"[{gap}]\\z").cast("int")
    return F.when(text.rlike(f"[^{gap}]"), pieces - edges).otherwise(0).cast("long")


def spread(*columns: str) -> Column:
    """A hash of ``columns`` between 0 and 2**62, for shuffling rows the same way each time."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def running_total(df: DataFrame, group: str, order: list[str], value: str, into: str, rows: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one in its ``group``.

    ``order[0]`` must be a long from 0, spread over its range (``spread`` or a position);
    the other columns break ties. Rows are cut into cells by ``order[0]``,
    about ROWS_PER_CELL rows each, and summed per cell; only the cell totals
    are then summed over the group. A group that holds most of the rows is
    thus shared by many tasks. ``rows`` is the number of rows of ``df``.
    """
    cells = max(1, -(-rows // ROWS_PER_CELL))
    high = df.agg(F.max(order[0])).first()[0] or 0
    df = df.withColumn("_cell", F.expr(f"{order[0]} div {high // cells + 1}"))
    before = W.partitionBy(group).orderBy("_cell").rowsBetween(W.unboundedPreceding, -1)
    totals = (
        df.groupBy(group, "_cell")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_cell", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    )
    inside = W.partitionBy(group, "_cell").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    within = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        within.join(totals, [group, "_cell"])
        .withColumn(into, F.col("_base") + F.col("_inside"))
        .drop("_cell", "_base", "_inside")
    )


def numbered(df: DataFrame, order: list[str], into: str) -> DataFrame:
    """Add every row's position in ``order`` over the whole table, from 0.

    Rows are dealt by range and sorted inside their task; only the number of
    rows per task is summed over all tasks.
    """
    at, part = F.monotonically_increasing_id(), F.shiftright("_at", 33)
    rows = materialise(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "sorted")
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    starts = starts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*df.columns, position.alias(into))
