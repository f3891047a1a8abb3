"""Tables kept by hour that change in one step.

Rows lie in ``rows/write=<id>/window_hour=<hour>``: every write has a folder
of its own and never touches another one. A small file per version names the
folders that belong to the table. A change first writes its rows, then the
next version, so a run that stops halfway leaves the table as it was, and
readers see the table before or after a change, never between. There may be
one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpulse.functions.time import hour_of
from clickpulse.session import file_names, read_text, write_text

PARTITION = "window_hour"

# An hour that small appends spread over this many folders is written anew with the next one.
MOST_WRITES = 32

Hour = int | None


@dataclass(frozen=True)
class Version:
    """``parts``: the writes that hold each hour's rows; ``next``: the number that a change of it takes."""

    number: int = 0
    next: int = 1
    parts: dict[Hour, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Write:
    """Rows that were written but belong to no version yet."""

    name: str
    hours: frozenset[Hour]


def with_partition(rows: DataFrame) -> DataFrame:
    """Add the ``window_hour`` partition column."""
    return rows.withColumn(PARTITION, hour_of("window_start"))


def _folder(hour: Hour) -> str:
    return f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if hour is None else hour}"


def current(spark: SparkSession, table: str) -> Version:
    """The newest whole version; an empty one if there is none."""
    versions = os.path.join(table, "versions")
    numbers = sorted(map(int, filter(str.isdigit, file_names(spark, versions))), reverse=True)
    for number in numbers:
        text = read_text(spark, os.path.join(versions, f"{number:020d}"))
        # A version that was cut off while it was written lacks its last line.
        if text.endswith("\n"):
            return Version(number, numbers[0] + 1, {hour: writes for hour, writes in json.loads(text)})
    return Version(0, numbers[0] + 1 if numbers else 1)


def read(
    spark: SparkSession, table: str, schema: T.StructType, hours: Iterable[Hour] | None = None, version: Version | None = None
) -> DataFrame:
    """The table's rows, or those of some ``hours``; ``schema`` includes ``window_hour``."""
    parts = (version or current(spark, table)).parts
    wanted = parts.keys() if hours is None else parts.keys() & set(hours)
    paths = [os.path.join(table, "rows", write, _folder(hour)) for hour in wanted for write in parts[hour]]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", os.path.join(table, "rows")).parquet(*paths)
    return rows.select(*schema.names)


def stage(table: str, rows: DataFrame) -> Write:
    """Write ``rows`` beside the table's own.

    Adaptive execution deals them by hour: a large hour to several tasks,
    small ones together, so that every task writes into one folder.
    """
    parted = rows if PARTITION in rows.columns else with_partition(rows)
    name = f"write={uuid.uuid4().hex}"
    path = os.path.join(table, "rows", name)
    parted.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(path)
    hours = [n.split("=")[1] for n in file_names(rows.sparkSession, path) if n.startswith(f"{PARTITION}=")]
    return Write(name, frozenset(int(h) if h.lstrip("-").isdigit() else None for h in hours))


def staged_rows(spark: SparkSession, table: str, write: Write, schema: T.StructType) -> DataFrame:
    """The rows of a write that no version names yet."""
    return read(spark, table, schema, version=Version(parts={h: [write.name] for h in write.hours}))


def commit(
    spark: SparkSession, table: str, old: Version, write: Write | None = None, drops: Callable[[Hour], bool] = lambda hour: False
) -> None:
    """Follow the version ``old`` by one without the hours that ``drops`` names, then with the rows of ``write``.

    Fails if another writer has changed the table since ``old`` was read.
    """
    parts = {h: list(writes) for h, writes in old.parts.items() if not drops(h)}
    for hour in write.hours if write else ():
        parts.setdefault(hour, []).append(write.name)
    if parts != old.parts or not old.number:
        path = os.path.join(table, "versions", f"{old.next:020d}")
        write_text(spark, path, json.dumps(list(parts.items())) + "\n", replace=False)


def append(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to the table."""
    spark = rows.sparkSession
    rows = rows if PARTITION in rows.columns else with_partition(rows)
    now, write = current(spark, table), stage(table, rows)
    spread = {h for h in write.hours if len(now.parts.get(h, ())) >= MOST_WRITES}
    if spread:
        held = read(spark, table, rows.schema, spread, now)
        write = stage(table, staged_rows(spark, table, write, rows.schema).unionByName(held))
    commit(spark, table, now, write, lambda hour: hour in spread)


def append_missing(rows: DataFrame, table: str, keys: list[str]) -> None:
    """Add those ``rows`` whose ``keys`` the table doesn't hold yet in their hour."""
    spark = rows.sparkSession
    rows = rows if PARTITION in rows.columns else with_partition(rows)
    now, write = current(spark, table), stage(table, rows)
    known = write.hours & now.parts.keys()
    if known:
        held = read(spark, table, rows.schema, known, now).select(*keys)
        append(staged_rows(spark, table, write, rows.schema).join(held, keys, "left_anti"), table)
    else:
        commit(spark, table, now, write)


def replace(rows: DataFrame, table: str, drops: Callable[[Hour], bool] | None = None) -> None:
    """Put ``rows`` in the place of all hours that they cover, and of those that ``drops`` names."""
    old = current(rows.sparkSession, table)
    write = stage(table, rows)
    commit(rows.sparkSession, table, old, write, lambda hour: hour in write.hours or bool(drops and drops(hour)))


def merge(rows: DataFrame, table: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the hours that ``rows`` cover by ``combine(rows, what the table holds of them)``.

    Only these hours are read. ``rows`` are written first, so they are computed once.
    """
    spark = rows.sparkSession
    rows = rows if PARTITION in rows.columns else with_partition(rows)
    now, write = current(spark, table), stage(table, rows)
    held = read(spark, table, rows.schema, write.hours, now)
    fresh = staged_rows(spark, table, write, rows.schema)
    merged = stage(table, combine(fresh, held).select(*rows.columns))
    commit(spark, table, now, merged, lambda hour: hour in write.hours)


def expire(spark: SparkSession, table: str, expired: Callable[[Hour], bool]) -> None:
    """Take hours out of the table and empty their folders, so that expired rows are gone."""
    old = current(spark, table)
    commit(spark, table, old, drops=expired)
    empty = spark.createDataFrame([], "window_start long")
    for hour in filter(expired, old.parts):
        for write in old.parts[hour]:
            empty.write.mode("overwrite").parquet(os.path.join(table, "rows", write, _folder(hour)))


def unused(spark: SparkSession, table: str) -> list[str]:
    """Folders that the newest version doesn't name, left by replaced rows and stopped runs.

    Nothing here deletes them: readers may still use an older version. Remove
    them once no reader or writer is at work.
    """
    named = {(write, _folder(hour)) for hour, writes in current(spark, table).parts.items() for write in writes}
    rows = os.path.join(table, "rows")
    found = [(write, hour) for write in file_names(spark, rows) for hour in file_names(spark, os.path.join(rows, write))]
    return [os.path.join(rows, *x) for x in found if x[1].startswith(PARTITION) and x not in named]
