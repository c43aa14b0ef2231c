"""Epoch-aligned time buckets, computed on microseconds so that they do
not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the half-open, epoch-aligned bucket of ``seconds`` holding ts."""
    us = F.unix_micros(ts)
    step = F.lit(int(seconds * MICROS))
    return F.timestamp_micros(us - F.pmod(us, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds as a DOUBLE, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def window_starts(ts: Column, length_s: Column | int, slide_s: Column | int) -> Column:
    """Starts (in microseconds) of every window holding ts.

    Windows are ``length_s`` long and start at every epoch multiple of
    ``slide_s``; both may be columns, so one plan can serve many rules.
    """
    us = F.unix_micros(ts)
    length = F.lit(length_s) if isinstance(length_s, int) else length_s
    slide = F.lit(slide_s) if isinstance(slide_s, int) else slide_s
    length_us = length.cast("long") * F.lit(MICROS)
    slide_us = slide.cast("long") * F.lit(MICROS)
    last = F.floor(us / slide_us).cast("long")
    first = F.floor((us - length_us) / slide_us).cast("long") + F.lit(1)
    return F.transform(F.sequence(first, last), lambda m: m * slide_us)


UPDATED_DATE_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def updated_date(ts: Column) -> Column:
    """Text date of a stored document, such as 'Mon May 06 00:01:00 UTC 2024'.

    Relies on the session time zone being UTC (see tagwave.session.prepare).
    """
    return F.date_format(ts, UPDATED_DATE_FORMAT)
