"""Epoch-aligned time windows as plain arithmetic on microseconds.

Tumbling windows are computed with integer arithmetic instead of the
``window`` generator, so they stay a cheap projection that keeps the
whole stage in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` containing ``ts``."""
    step = int(seconds) * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def window_end(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(int(seconds) * MICROS))


def with_window(df, ts_col: str, seconds: int):
    """Add ``window_start`` and ``window_end`` for tumbling windows."""
    start = window_start(F.col(ts_col), seconds)
    return df.withColumn("window_start", start).withColumn(
        "window_end", window_end(F.col("window_start"), seconds))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def utc_timestamp(value) -> Column:
    """A Python datetime read as UTC, as a timestamp literal independent of the session zone."""
    import calendar
    micros = calendar.timegm(value.timetuple()) * MICROS + value.microsecond
    return F.timestamp_micros(F.lit(int(micros)))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
