"""Short-term volume forecast of popular hashtags in the trend topic.

Per tag, minute counts of the recent history (absent minutes as zero) get
a least-squares line (Spark's ``regr_slope`` and ``regr_intercept``
aggregates), blended with the recent mean; the forecast for each of the
next minutes is the blend, never below zero. ``backtest`` hides the last
minutes of the data, forecasts them, and reports the error beside that of
a flat recent-mean forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import timebins
from tagwave.session import prepare
from tagwave.sources import topic as tp
from tagwave.sources.tables import read_table


def minute_counts(spark: SparkSession, base: str) -> DataFrame:
    tags = tp.topic_tags(read_table(spark, base, "topic_records"))
    minutes = tags.groupBy((F.unix_seconds(timebins.floor_time(F.col("ts"), 60)) / 60).cast("long").alias("m"),
                           "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    return minutes


def forecast_from(minutes: DataFrame, as_of: int, history: int = 30, horizon: int = 10,
                  least: int = 20) -> DataFrame:
    """Forecast minutes as_of+1 .. as_of+horizon from minutes up to as_of."""
    past = minutes.where((F.col("m") > as_of - history) & (F.col("m") <= as_of))
    top = (past.groupBy("hashtag").agg(F.sum("cnt").alias("total"))
               .where(F.col("total") >= least))
    grid = top.select("hashtag", F.explode(F.sequence(F.lit(as_of - history + 1), F.lit(as_of))).alias("m"))
    filled = grid.join(past, ["hashtag", "m"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    fit = filled.groupBy("hashtag").agg(
        F.regr_slope("cnt", "m").alias("slope"), F.regr_intercept("cnt", "m").alias("icpt"),
        F.avg("cnt").alias("mean"))
    ahead = fit.select("hashtag", "slope", "icpt", "mean",
                       F.explode(F.sequence(F.lit(as_of + 1), F.lit(as_of + horizon))).alias("m"))
    line = F.coalesce(F.col("icpt") + F.col("slope") * F.col("m"), F.col("mean"))
    value = F.greatest(F.lit(0.0), (line + F.col("mean")) / 2)
    return ahead.select("hashtag", F.timestamp_seconds(F.col("m") * 60).alias("minute"),
                        value.alias("forecast"), F.col("mean").alias("recent_mean"))


def tag_volume_forecast(spark: SparkSession, base: str, history: int = 30, horizon: int = 10,
                        least: int = 20) -> DataFrame:
    """Per tag used at least ``least`` times in the history, forecast counts of each of the next ten minutes."""
    prepare(spark)
    minutes = minute_counts(spark, base)
    last = minutes.agg(F.max("m")).first()[0]
    return forecast_from(minutes, int(last), history, horizon, least)


def backtest(spark: SparkSession, base: str, history: int = 30, horizon: int = 10, least: int = 20) -> dict:
    """Mean absolute error of the forecast and of a flat recent-mean
    forecast over the last ``horizon`` minutes, held out."""
    minutes = minute_counts(spark, base)
    last = int(minutes.agg(F.max("m")).first()[0])
    as_of = last - horizon
    fc = forecast_from(minutes, as_of, history, horizon, least).withColumn(
        "m", (F.unix_seconds("minute") / 60).cast("long"))
    actual = fc.join(minutes, ["hashtag", "m"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    row = actual.agg(F.avg(F.abs(F.col("forecast") - F.col("cnt"))).alias("mae"),
                     F.avg(F.abs(F.col("recent_mean") - F.col("cnt"))).alias("flat_mae")).first()
    return {"mae": row["mae"], "flat_mae": row["flat_mae"]}
