"""Daily encounter volume of each site, forecast four weeks ahead.

A weekday's forecast is the mean of the site's earlier counts on that weekday,
in which a count weighs half as much for every half-life it lies back. Sites
differ in how fast their volume changes, so each gets the half-life that would
have forecast an earlier four weeks best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 28
#: Days of history that a site needs.
LEAST_HISTORY = 56
HALF_LIVES = (14, 28, 56, 112, 365)
USUAL_HALF_LIFE = 56


def daily_counts(silver: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Encounters of every site on every date from its first to its last,
    with 0 where there are none."""
    rows = silver.where("event_date is not null").join(
        F.broadcast(intake_files.select("source_file", "site_code")), "source_file")
    counts = rows.groupBy("site_code", "event_date").agg(F.count("*").alias("actual"))
    span = counts.groupBy("site_code").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    days = span.select("site_code", "last", F.explode(F.sequence("first", "last")).alias("event_date"))
    return days.join(counts, ["site_code", "event_date"], "left").fillna(0, ["actual"]).where(F.col("event_date").isNotNull())


def _forecasts(days: DataFrame) -> DataFrame:
    """Forecasts by every half-life of the four weeks after three dates: 56 and
    28 days before the history's end (to choose and to check) and its end."""
    origins = F.explode(F.array(*[F.struct(F.lit(name).alias("segment"), F.date_sub("last", back).alias("origin"))
                                  for name, back in (("choice", 2 * HORIZON), ("holdout", HORIZON), ("future", 0))])).alias("o")
    past = days.select("*", origins).select("site_code", "event_date", "actual", "o.*").where("event_date <= origin")
    past = past.withColumn("half_life", F.explode(F.array(*map(F.lit, HALF_LIVES))))
    weight = F.pow(F.lit(0.5), F.datediff("origin", "event_date") / F.col("half_life"))
    means = past.groupBy("site_code", "segment", "origin", "half_life", F.weekday("event_date").alias("weekday")).agg(
        F.round(F.sum(weight * F.col("actual")) / F.sum(weight), 6).alias("forecast"))
    date = F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON))).alias("event_date")
    return means.select("*", date).where(F.weekday("event_date") == F.col("weekday")).drop("weekday", "origin")


def volume_forecast(silver: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Per site and date: the last 28 days of its history (``holdout``), forecast
    from the days before, and the 28 days after it (``future``)."""
    days = daily_counts(silver, intake_files)
    days = days.withColumn("days", F.count("*").over(Window.partitionBy("site_code"))).where(F.col("days") >= LEAST_HISTORY).drop("days")
    found = _forecasts(days).join(days.select("site_code", "event_date", "actual"), ["site_code", "event_date"], "left")
    missed = found.where("segment = 'choice'").groupBy("site_code", "half_life").agg(
        F.round(F.avg(F.abs(F.col("forecast") - F.col("actual"))), 6).alias("error"), F.count("*").alias("tried"))
    # Half-lives that forecast all four weeks; a short history has none before them.
    chosen = missed.where(F.col("tried") == HORIZON).groupBy("site_code").agg(F.min(F.struct("error", "half_life"))["half_life"].alias("chosen"))
    best = F.col("half_life") == F.coalesce("chosen", F.lit(USUAL_HALF_LIFE))
    return found.where("segment != 'choice'").join(chosen, "site_code", "left").where(best).select(
        "site_code", "event_date", "segment", "actual", "forecast")
