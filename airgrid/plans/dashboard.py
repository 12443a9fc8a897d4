"""The table behind the dashboard: one row per place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import heat_index_c, heat_stress, reading_date
from airgrid.operators.measures import HEAT_INDEX_SQL, _TIER_SQL
from airgrid.plans.refresh import REFRESH_FROM_FEEDS_SQL


def daily_summary(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Pollution, weather and heat stress of each place and day, with the place's coordinates.

    The heat stress of a day is that of its highest heat index.  Places that
    ``locations`` lacks have no coordinates.
    """
    heat = heat_index_c(F.col("temperature_2m"), F.col("relative_humidity_2m"))
    levels = [f(p).alias(f"{name}_{p}") for p in spec.POLLUTANTS for name, f in (("avg", F.avg), ("max", F.max))]
    days = clean.groupBy("city", reading_date(F.col("timestamp")).alias("reading_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        *levels,
        F.avg("temperature_2m").alias("avg_temperature"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.max(heat).alias("max_heat_index_c"),
    )
    tier, order = heat_stress(F.col("max_heat_index_c"))
    measured = [c for c in days.columns if c not in ("city", "reading_date")]
    return days.join(locations.select("city", "lat", "lon"), "city", "left").select(
        "city", "reading_date", "lat", "lon", *measured, tier.alias("heat_stress"), order.alias("heat_stress_order")
    )


REFRESH_DASHBOARD_SQL = f"""
WITH clean AS ({REFRESH_FROM_FEEDS_SQL}),
heat AS ({HEAT_INDEX_SQL.replace("hourly_readings", "clean")}),
days AS (
  SELECT city, timestamp::DATE AS reading_date, count(*)::BIGINT AS hours,
         {", ".join(f"avg({p}) AS avg_{p}, max({p}) AS max_{p}" for p in spec.POLLUTANTS)},
         avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity, max(heat_index_c) AS hi
  FROM clean JOIN heat USING (city, timestamp) GROUP BY ALL)
SELECT city, reading_date, lat, lon, days.* EXCLUDE (city, reading_date, hi), hi AS max_heat_index_c,
       {_TIER_SQL.format(a="'Extreme Danger'", b="'Danger'", c="'Extreme Caution'", d="'Caution'", e="'Normal'")} AS heat_stress,
       CAST({_TIER_SQL.format(a=5, b=4, c=3, d=2, e=1)} AS INTEGER) AS heat_stress_order
FROM days LEFT JOIN locations USING (city)
"""
