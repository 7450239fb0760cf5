"""Event-time windows, watermarks and windowed counts.

Shared by batch and streaming: on a stream, :func:`count_by_window` keeps one
count per open window as state, and the watermark set by
:func:`event_watermark` bounds that state and decides when a window is final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_watermark(df: DataFrame, time: str = "ts_s", delay: str = "10 seconds") -> DataFrame:
    """Track the greatest event time seen minus ``delay``; later rows older than it are late."""
    return df.withWatermark(time, delay)


def tumbling_window(df: DataFrame, time: str = "ts_s", size: str = "10 seconds", name: str = "window") -> DataFrame:
    """Add the epoch-aligned ``[start, end)`` window holding each row's time."""
    return df.withColumn(name, F.window(F.col(time), size))


def count_by_window(
    df: DataFrame,
    time: str = "ts_s",
    size: str = "10 seconds",
    slide: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows per event-time window (and per ``by`` columns): ``(*by, window, count)``.

    Rows with a null time belong to no window. The aggregation is split into a
    partial count before the shuffle and a final merge, so one busy window
    costs one row per input partition on the wire.
    """
    win = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return df.where(F.col(time).isNotNull()).groupBy(*by, win.alias("window")).count()


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != name]
    return df.select(
        *[c for c in rest if c != "count"],
        F.col(f"{name}.start").alias("window_start"),
        F.col(f"{name}.end").alias("window_end"),
        *(["count"] if "count" in rest else []),
    )
