"""The public health bulletin: air quality and heat in each place now, and the air expected next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import heat_index_c, heat_stress
from airgrid.operators.air_index import OZONE_HOURS, period_index
from airgrid.sources.scratch import materialize

HOURS = 24


def health_bulletin(clean: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per place: its index and heat stress over its last 24 hours, and the index of the next 24.

    Each place's bulletin is issued at its latest reading.  The heat stress is that
    of the highest heat index.  ``forecasts`` are those of ``forecast_pollution`` from
    the same table.  An index is null where too few pollutants are known.
    """
    last = clean.groupBy("city").agg(F.max("timestamp").alias("issued_at"))
    since = lambda hours: F.col("timestamp") > F.timestamp_add("HOUR", F.lit(-hours), F.col("issued_at"))
    recent = materialize(clean.join(last, "city").where(since(HOURS + OZONE_HOURS)), "latest-hours")
    now = period_index(recent.withColumn("inside", since(HOURS)), "issued_at")

    hottest = F.max(heat_index_c(F.col("temperature_2m"), F.col("relative_humidity_2m")))
    heat = recent.where(since(HOURS)).groupBy("city").agg(hottest.alias("hottest"))

    coming = (
        forecasts.withColumnRenamed("target_time", "timestamp")
        .join(last, "city")
        .where("timestamp > issued_at")
        .groupBy("city", "issued_at", "timestamp")
        .agg(*[F.max(F.when(F.col("pollutant") == p, F.col("forecast"))).alias(p) for p in spec.POLLUTANTS])
    )
    both = recent.where(since(OZONE_HOURS)).select(*coming.columns).unionByName(coming)
    ahead = period_index(both.withColumn("inside", since(0)), "issued_at")
    ahead = ahead.select("city", F.col("aqi").alias("next_aqi"), F.col("aqi_category").alias("next_aqi_category"))
    return now.join(heat, "city").join(ahead, "city", "left").select(
        "city",
        "issued_at",
        "aqi",
        "aqi_category",
        "leading_pollutant",
        heat_stress(F.col("hottest"))[0].alias("heat_stress"),
        "next_aqi",
        "next_aqi_category",
    )
