"""Avro binary records, read and written a whole Arrow batch at a time.

A registry-framed message is byte 0x00, the writer schema id as 4 big-endian
bytes, then the record's fields in schema order: strings as a zigzag varint
byte length followed by UTF-8 bytes, longs as zigzag varints, doubles as 8
little-endian IEEE-754 bytes, unions as the branch number and its value.
Spark has no Avro reader without its external module.

Fields follow each other without marks, so each starts where the one before
it ended. All messages of a batch take that step together: one field is read
from every message by array operations on the batch's byte buffer, then the
next. No step loops over messages.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the codec to Python workers by value, so tasks do not need this
# package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
# A 64-bit value needs at most ten 7-bit groups.
_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)
_FLOATS = {"double": "<f8", "float": "<f4"}


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a binary or string array, and where each value starts and ends."""
    large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(values.type)
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at[:-1], at[1:]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


@dataclass
class Cursor:
    """Where reading stands in each message; ``whole`` turns false where a body ends too early."""

    data: np.ndarray
    at: np.ndarray
    end: np.ndarray
    whole: np.ndarray

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Zigzag varints of ``rows``."""
        found, going = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in _SHIFTS:
            inside = self.at[rows[going]] < self.end[rows[going]]
            self.whole[rows[going[~inside]]] = False
            going = going[inside]
            if not len(going):
                break
            group = self.data[self.at[rows[going]]].astype(np.uint64)
            self.at[rows[going]] += 1
            found[going] |= (group & np.uint64(0x7F)) << shift
            # Of the last group, 64 bits have room for one bit.
            going = going[group > 1] if shift == _SHIFTS[-1] else going[group >= 0x80]
        self.whole[rows[going]] = False
        return (found >> np.uint64(1)).astype(np.int64) ^ -(found & np.uint64(1)).astype(np.int64)

    def skip(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pass over ``sizes`` bytes; returns where they start, or the message's start if they aren't all there."""
        starts = self.at[rows]
        fits = (sizes >= 0) & (sizes <= self.end[rows] - starts)
        self.whole[rows[~fits]] = False
        self.at[rows[fits]] += sizes[fits]
        return starts

    def values(self, kind, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One field of ``rows``: numbers, or the starts of texts; sizes of texts; whether there is a value."""
        none, there = np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
        if isinstance(kind, tuple):
            return self._union(kind[1], rows)
        if kind == "null":
            return none, none, ~there
        if kind in ("long", "int"):
            return self.longs(rows), none, there
        if kind in ("string", "bytes"):
            sizes = self.longs(rows)
            return self.skip(rows, sizes), sizes, there
        width = np.dtype(_FLOATS.get(kind, np.bool_)).itemsize
        starts = self.skip(rows, np.full(len(rows), width))
        whole = self.whole[rows]
        found = np.zeros(len(rows), np.float64)
        found[whole] = self.data[starts[whole, None] + np.arange(width)].view(_FLOATS.get(kind, np.bool_)).ravel()
        return found, none, there

    def _union(self, kinds: list, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        branch = self.longs(rows)
        self.whole[rows[(branch < 0) | (branch >= len(kinds))]] = False
        floating = any(k in _FLOATS for k in kinds)
        found, sizes = np.zeros(len(rows), np.float64 if floating else np.int64), np.zeros(len(rows), np.int64)
        there = np.zeros(len(rows), bool)
        for number, kind in enumerate(kinds):
            some = np.flatnonzero((branch == number) & self.whole[rows])
            if len(some):
                found[some], sizes[some], there[some] = self.values(kind, rows[some])
        return found, sizes, there


def _invalid(texts: pa.Array, first: int = 0) -> list[int]:
    """Places of texts that aren't UTF-8, found by halving the array where it holds one."""
    try:
        texts.validate(full=True)
        return []
    except pa.ArrowInvalid:
        half = len(texts) // 2
        return _invalid(texts[:half], first) + _invalid(texts[half:], first + half) if half else [first]


def _texts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, there: np.ndarray) -> pa.Array:
    sizes = np.where(there, sizes, 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    valid = pa.py_buffer(np.packbits(there, bitorder="little"))
    offsets, found = pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[_spans(starts, sizes)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [valid, offsets, found])


def _holds(kind, target: pa.DataType) -> bool:
    """Whether values of an Avro type fit a reader column of type ``target``."""
    if isinstance(kind, tuple):
        return all(_holds(k, target) for k in kind[1] if k != "null")
    if pa.types.is_string(target):
        return kind == "string"
    if pa.types.is_integer(target):
        return kind in ("int", "long")
    return pa.types.is_floating(target) and kind in ("int", "long", "float", "double")


def decode_bodies(
    values: pa.Array, schema_ids: np.ndarray, schemas: dict[int, tuple], columns: dict[str, pa.DataType]
) -> tuple[np.ndarray, list[pa.Array]]:
    """Read framed messages by their writers' schemas.

    ``schema_ids`` names each message's schema, -1 for one not to be read.
    Returns which messages hold a whole record, and the ``columns``. A column
    that the schema lacks, or has with another type, is null.
    """
    data, start, end = buffers(values)
    cursor = Cursor(data, start + HEADER_BYTES, end, schema_ids >= 0)
    empty = lambda kind: np.zeros(len(values), np.float64 if pa.types.is_floating(kind) else np.int64)
    found = {name: (empty(kind), np.zeros(len(values), np.int64), np.zeros(len(values), bool)) for name, kind in columns.items()}
    for schema_id in np.unique(schema_ids[schema_ids >= 0]):
        rows = np.flatnonzero(schema_ids == schema_id)
        for name, kind in schemas[int(schema_id)]:
            rows = rows[cursor.whole[rows]]
            read = cursor.values(kind, rows)
            if name in columns and _holds(kind, columns[name]):
                for held, new in zip(found[name], read):
                    held[rows] = new
    texts = {}
    for name, kind in columns.items():
        if pa.types.is_string(kind):
            starts, sizes, there = found[name]
            texts[name] = _texts(data, starts, sizes, there & cursor.whole)
            cursor.whole[_invalid(texts[name])] = False
    arrays = []
    for name, kind in columns.items():
        there = found[name][2] & cursor.whole
        if name in texts:
            arrays.append(pa.compute.if_else(pa.array(cursor.whole), texts[name], None).cast(kind))
        else:
            arrays.append(pa.array(found[name][0], mask=~there).cast(kind))
    return cursor.whole, arrays


def varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zigzag varints of signed longs: their sizes, and their bytes one after the other."""
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    groups = zigzag[:, None] >> _SHIFTS[None, :]
    more = np.concatenate([groups[:, 1:] != 0, np.zeros((len(values), 1), bool)], axis=1)
    written = np.concatenate([np.ones((len(values), 1), bool), more[:, :-1]], axis=1)
    found = (groups & np.uint64(0x7F)).astype(np.uint8) | np.where(more, 0x80, 0).astype(np.uint8)
    return written.sum(axis=1), found[written]


def _parts(values: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The encoded values of one column: sizes and bytes of what makes up each."""
    if pa.types.is_floating(values.type):
        raw = np.ascontiguousarray(values.fill_null(0).to_numpy(zero_copy_only=False), "<f8")
        return [(np.full(len(values), 8), raw.view(np.uint8))]
    if pa.types.is_integer(values.type):
        return [varints(values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))]
    data, starts, ends = buffers(values.fill_null(""))
    return [varints(ends - starts), (ends - starts, data[_spans(starts, ends - starts)])]


def encode_records(header: bytes, columns: list[pa.Array]) -> pa.Array:
    """Framed messages of the rows; null where a column is."""
    count = len(columns[0])
    parts = [(np.full(count, len(header)), np.tile(np.frombuffer(header, np.uint8), count))]
    parts += [part for column in columns for part in _parts(column)]
    ends = np.cumsum(sum(sizes for sizes, _ in parts))
    at = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    found = np.empty(ends[-1] if count else 0, np.uint8)
    for sizes, raw in parts:
        found[_spans(at, sizes)] = raw
        at = at + sizes
    whole = np.logical_and.reduce([column.is_valid().to_numpy(zero_copy_only=False) for column in columns])
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    made = [pa.py_buffer(np.packbits(whole, bitorder="little")), pa.py_buffer(offsets), pa.py_buffer(found)]
    return pa.Array.from_buffers(pa.binary(), count, made)


def framed_record(schema_id: int, fields: list[tuple[str, T.DataType]]) -> Column:
    """The whole framed message for a row whose columns are ``fields``; null if one of them is."""
    if not 0 <= schema_id < 2**32:
        raise ValueError("schema id must fit in 4 unsigned bytes")
    header = b"\0" + schema_id.to_bytes(4, "big")

    def encode(*columns: pa.Array) -> pa.Array:
        return encode_records(header, list(columns))

    return F.arrow_udf(encode, T.BinaryType())(*[F.col(name) for name, _ in fields])
