"""Pollution over the next 24 hours, and how well the same method did on the last known day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.measures import pollutant_long

# Earlier days whose values at the same time of day are averaged, and the weight
# of each against the day after it.
DAYS = 7
FADING = 0.85
SERIES = ["city", "pollutant"]


def forecast_pollution(clean: DataFrame, days: int = DAYS, fading: float = FADING) -> DataFrame:
    """Forecast each pollutant for each place: its last 24 hours once more, then the next 24.

    A forecast is the weighted mean of the values at the same time of day on the
    ``days`` before, or of all earlier values where these are missing.  Those for
    the last known day use only what was known before it.  Rows: city, pollutant,
    target_time, actual (null for hours to come) and forecast.

    Every reading counts for exactly one hour of either day, so the work grows
    with the readings.
    """
    values = pollutant_long(clean)
    last = clean.groupBy("city").agg(F.max("timestamp").alias("last"))
    origins = F.explode(F.expr("array(last - INTERVAL 24 HOURS, last)")).alias("origin")
    known = values.join(last, "city").select(*SERIES, "timestamp", "value", "last", origins).where("timestamp <= origin AND value IS NOT NULL")
    ahead = F.floor(F.timestamp_diff("SECOND", F.col("timestamp"), F.col("origin")) / 86400) + 1
    target = F.timestamp_add("DAY", F.col("ahead").cast("int"), F.col("timestamp")).alias("target_time")
    weight = F.pow(F.lit(fading), F.col("ahead"))
    daily = (
        known.withColumn("ahead", ahead)
        .where(F.col("ahead") <= days)
        .groupBy(*SERIES, "origin", target)
        .agg((F.sum(F.col("value") * weight) / F.sum(weight)).alias("usual"))
    )
    overall = known.groupBy(*SERIES, "origin").agg(F.avg("value").alias("overall"))

    tested = values.join(last, "city").where("timestamp > last - INTERVAL 24 HOURS").select(
        *SERIES, F.expr("last - INTERVAL 24 HOURS").alias("origin"), F.col("timestamp").alias("target_time"), F.col("value").alias("actual")
    )
    hours = F.explode(F.expr("transform(sequence(1, 24), h -> timestampadd(HOUR, h, last))")).alias("target_time")
    coming = values.select(*SERIES).distinct().join(last, "city").select(
        *SERIES, F.col("last").alias("origin"), hours, F.lit(None).cast("double").alias("actual")
    )
    return (
        tested.union(coming)
        .join(daily, [*SERIES, "origin", "target_time"], "left")
        .join(overall, [*SERIES, "origin"], "left")
        .select(*SERIES, "target_time", "actual", F.coalesce("usual", "overall").alias("forecast"))
        .withColumn("forecast", F.when(F.col("forecast") < 0, 0.0).otherwise(F.col("forecast")))
    )


def forecast_errors(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per pollutant: hours tested, mean absolute error, and that of repeating the value of 24 hours earlier.

    Only hours with a value on the day before count.
    """
    before = pollutant_long(clean).select(
        *SERIES, F.expr("timestampadd(HOUR, 24, timestamp)").alias("target_time"), F.col("value").alias("repeated")
    )
    both = forecasts.where("actual IS NOT NULL AND forecast IS NOT NULL").join(before.where("repeated IS NOT NULL"), [*SERIES, "target_time"])
    off = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")))
    return both.groupBy("pollutant").agg(F.count("*").alias("hours"), off("forecast").alias("error"), off("repeated").alias("repeat_error"))
