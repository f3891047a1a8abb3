"""Event-time and window expressions.

Windows are epoch-aligned tumbling windows over epoch milliseconds:
``start = floor(t / size) * size`` and ``end = start + size``, end exclusive.
``pmod`` keeps the floor correct for instants before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.contracts import HOUR_MS, WINDOW_MS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ms: str | Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window that holds the epoch-ms instant ``ms``."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(size_ms))


def in_windows(ms: str | Column, from_ms: int | None, to_ms: int | None, size_ms: int = WINDOW_MS) -> Column:
    """Whether the window of ``ms`` starts in ``[from_ms, to_ms)``; ``None`` leaves a side open.

    The bounds are moved to window starts and compared with the raw time, so
    that they reach the Parquet reader.
    """
    c = _col(ms)
    within = c.isNotNull()
    if from_ms is not None:
        within = within & (c >= F.lit(-(-int(from_ms) // size_ms) * size_ms))
    if to_ms is not None:
        within = within & (c < F.lit(-(-int(to_ms) // size_ms) * size_ms))
    return within


def hour_of(ms: str | Column) -> Column:
    """Start of the hour holding ``ms``: the serving table's partition value."""
    return window_start(ms, HOUR_MS)


def event_time(ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC instant, for watermarks and time windows."""
    return F.timestamp_millis(_col(ms))


def to_epoch_ms(ts: str | Column) -> Column:
    """A UTC instant back to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def duration(ms: int) -> str:
    """A millisecond count as an interval string for ``window``/``withWatermark``."""
    if ms % 1000:
        return f"{ms} milliseconds"
    return f"{ms // 1000} seconds"
