"""Windowed counts: sliding and tumbling, batch or stream.

Counts are a two-phase hash aggregate (partial counts per task, then a
shuffle of distinct (window, tag) pairs), so a hot tag costs one row per
task and window rather than one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.functions import timebins


def window_counts(tags: DataFrame, length_s: int, slide_s: int | None = None,
                  time_col: str = "ts", keys: Sequence[str] = ("hashtag",)) -> DataFrame:
    """Occurrences per window and key.

    Windows are half-open and start at every epoch multiple of the slide
    (the length for tumbling windows), so each row falls into
    length/slide windows. Works on streams as well as tables.
    """
    slide_s = slide_s or length_s
    if slide_s == length_s:
        w = F.window(time_col, f"{length_s} seconds")
    else:
        w = F.window(time_col, f"{length_s} seconds", f"{slide_s} seconds")
    return (tags.groupBy(w.alias("window"), *keys)
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), *keys, "cnt"))


def pane_counts(tags: DataFrame, pane_s: int, keys: Sequence[str] = ("hashtag",), time_col: str = "ts") -> DataFrame:
    """Occurrences per key and pane, a stretch of ``pane_s`` seconds: (ts, the
    pane's start, keys, cnt). Windows whose length and slide are multiples of
    a pane add panes up instead of looking at every row again."""
    return tags.groupBy(timebins.floor_time(F.col(time_col), pane_s).alias("ts"), *keys).agg(
        F.count(F.lit(1)).alias("cnt"))


def rule_window_counts(tags: DataFrame, length_col: str, slide_col: str, keys: Sequence[str],
                       time_col: str = "ts", cnt: Column | None = None) -> DataFrame:
    """Window counts where each row carries its own window length and slide,
    and stands for ``cnt`` occurrences (one by default)."""
    starts = timebins.window_starts(F.col(time_col), F.col(length_col), F.col(slide_col))
    weight = F.lit(1).cast("long") if cnt is None else cnt
    exploded = tags.select(*keys, length_col, weight.alias("cnt"), F.explode(starts).alias("start_us"))
    counted = exploded.groupBy(*keys, length_col, "start_us").agg(F.sum("cnt").alias("cnt"))
    return counted.select(
        *keys, length_col,
        F.timestamp_micros(F.col("start_us")).alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.col(length_col).cast("long") * F.lit(timebins.MICROS))
         .alias("window_end"),
        "cnt")


def window_span(ends: DataFrame, slide_s: int, col: str = "window_end") -> DataFrame:
    """Every window end from the first to the last present, one row each.

    Only the two bounds reach the driver; the ends between them are a range
    that Spark generates in parallel.
    """
    low, high = ends.agg(F.unix_micros(F.min(col)), F.unix_micros(F.max(col))).first()
    span = ends.sparkSession.range(low or 0, 0 if low is None else high + 1, int(slide_s) * timebins.MICROS)
    return span.select(F.timestamp_micros("id").alias(col))
