"""Tables behind the dashboard: heat measures and pollutant selectors.

The dashboard switches one chart between four pollutants; here that is a
long table (city, timestamp, pollutant, value) and aggregates over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import heat_index_c, heat_stress as stress_tier, reading_date


def with_heat_index(hourly: DataFrame) -> DataFrame:
    """Heat index in degrees C for every reading."""
    return hourly.select(
        "city",
        "timestamp",
        heat_index_c(F.col("temperature_2m"), F.col("relative_humidity_2m")).alias("heat_index_c"),
    )


HEAT_INDEX_SQL = """
SELECT city, timestamp,
  CASE WHEN t IS NULL THEN NULL
       WHEN t < 80 THEN temperature_2m
       ELSE ((-42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r
              - 0.00683783 * t * t - 0.05481717 * r * r + 0.00122874 * t * t * r
              + 0.00085282 * t * r * r - 0.00000199 * t * t * r * r) - 32) * 5 / 9
  END AS heat_index_c
FROM (SELECT *, temperature_2m * 9 / 5 + 32 AS t, relative_humidity_2m AS r FROM hourly_readings)
"""


def with_heat_stress(hourly: DataFrame) -> DataFrame:
    """Five heat-stress tiers with a mild-to-severe sort order."""
    hi = heat_index_c(F.col("temperature_2m"), F.col("relative_humidity_2m"))
    label, order = stress_tier(hi)
    return hourly.select(
        "city", "timestamp", label.alias("heat_stress"), order.alias("heat_stress_order")
    )


_TIER_SQL = """
CASE WHEN hi IS NULL THEN NULL WHEN hi >= 54 THEN {a} WHEN hi >= 41 THEN {b}
     WHEN hi >= 32 THEN {c} WHEN hi >= 27 THEN {d} ELSE {e} END"""

HEAT_STRESS_SQL = f"""
SELECT city, timestamp,
  {_TIER_SQL.format(a="'Extreme Danger'", b="'Danger'", c="'Extreme Caution'",
                    d="'Caution'", e="'Normal'")} AS heat_stress,
  CAST({_TIER_SQL.format(a=5, b=4, c=3, d=2, e=1)} AS INTEGER) AS heat_stress_order
FROM (SELECT city, timestamp, heat_index_c AS hi FROM ({HEAT_INDEX_SQL}))
"""


def heat_stress_hours(hourly: DataFrame) -> DataFrame:
    """Hours per place spent in each heat-stress tier."""
    return (
        with_heat_stress(hourly)
        .where(F.col("heat_stress").isNotNull())
        .groupBy("city", "heat_stress", "heat_stress_order")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


HEAT_STRESS_HOURS_SQL = f"""
SELECT city, heat_stress, heat_stress_order, count(*)::BIGINT AS hours
FROM ({HEAT_STRESS_SQL}) WHERE heat_stress IS NOT NULL GROUP BY 1, 2, 3
"""


def pollutant_long(hourly: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """One row per reading and pollutant; nulls are kept."""
    pollutants = pollutants or spec.POLLUTANTS
    return hourly.unpivot(
        ["city", "timestamp"], pollutants, variableColumnName="pollutant", valueColumnName="value"
    )


POLLUTANT_LONG_SQL = """
SELECT city, timestamp, pollutant, value FROM hourly_readings
UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm2_5, pm10, nitrogen_dioxide, ozone))
"""


def pollutant_kpis(hourly: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """Mean and peak of each pollutant over all places and hours.

    Computed as one wide aggregation and then turned into four rows, so the
    table is scanned once and nothing is shuffled but partial aggregates.
    """
    pollutants = pollutants or spec.POLLUTANTS
    aggs = []
    for p in pollutants:
        aggs += [F.avg(p).alias(f"{p}__avg"), F.max(p).alias(f"{p}__max")]
    wide = hourly.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).alias("pollutant"),
            F.col(f"{p}__avg").alias("avg_value"),
            F.col(f"{p}__max").alias("max_value"),
        )
        for p in pollutants
    ]
    return wide.select(F.inline(F.array(*rows)))


POLLUTANT_KPIS_SQL = f"""
SELECT pollutant, avg(value) AS avg_value, max(value) AS max_value
FROM ({POLLUTANT_LONG_SQL}) GROUP BY pollutant
"""


def pollutant_trend(hourly: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """Mean of each pollutant per place by month and by day, for a drill-down chart.

    Readings are first summed per place and day.  Only those sums are turned
    into rows per pollutant and added up by month.
    """
    pollutants = pollutants or spec.POLLUTANTS
    sums = [
        F.struct(F.lit(p).alias("pollutant"), F.sum(p).alias("total"), F.count(p).alias("n")) for p in pollutants
    ]
    levels = F.array(
        F.struct(F.lit("month").alias("level"), F.trunc("day", "month").cast("date").alias("period_start")),
        F.struct(F.lit("day").alias("level"), F.col("day").alias("period_start")),
    )
    return (
        hourly.groupBy("city", reading_date(F.col("timestamp")).alias("day"))
        .agg(F.array(*sums).alias("sums"))
        .select("city", "day", F.inline("sums"))
        .select("city", "pollutant", "total", "n", F.inline(levels))
        .groupBy("city", "pollutant", "level", "period_start")
        .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_value"))
    )


POLLUTANT_TREND_SQL = f"""
SELECT city, pollutant, 'month' AS level,
       CAST(date_trunc('month', CAST(timestamp AS DATE)) AS DATE) AS period_start,
       avg(value) AS avg_value
FROM ({POLLUTANT_LONG_SQL}) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT city, pollutant, 'day', CAST(timestamp AS DATE), avg(value)
FROM ({POLLUTANT_LONG_SQL}) GROUP BY 1, 2, 3, 4
"""


def _by_city(hourly: DataFrame, measure: Callable[[str], Column], name: str, pollutants: list[str] | None) -> DataFrame:
    """(city, pollutant, ``name``): aggregated over the readings as they are, then one row per pollutant."""
    pollutants = pollutants or spec.POLLUTANTS
    wide = hourly.groupBy("city").agg(*[measure(p).alias(p) for p in pollutants])
    return wide.unpivot(["city"], pollutants, variableColumnName="pollutant", valueColumnName=name)


def peak_by_city(hourly: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """Peak of each pollutant per place, ranked within the pollutant.

    Places are counted by peak, and only those counts are ranked; the ranks
    are then joined back, so no task gets all places.
    """
    peaks = _by_city(hourly, F.max, "peak_value", pollutants).where(F.col("peak_value").isNotNull())
    higher = Window.partitionBy("pollutant").orderBy(F.col("peak_value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        peaks.groupBy("pollutant", "peak_value")
        .agg(F.count(F.lit(1)).alias("places"))
        .select("pollutant", "peak_value", (F.coalesce(F.sum("places").over(higher), F.lit(0)) + 1).cast("int").alias("peak_rank"))
    )
    return peaks.join(ranks, ["pollutant", "peak_value"]).select("pollutant", "city", "peak_value", "peak_rank")


PEAK_BY_CITY_SQL = f"""
SELECT pollutant, city, peak_value,
       CAST(rank() OVER (PARTITION BY pollutant ORDER BY peak_value DESC) AS INTEGER) AS peak_rank
FROM (SELECT pollutant, city, max(value) AS peak_value FROM ({POLLUTANT_LONG_SQL})
      WHERE value IS NOT NULL GROUP BY 1, 2)
"""


def factor_split(hourly: DataFrame) -> DataFrame:
    """Mean temperature and humidity of each place, unrounded."""
    return hourly.groupBy("city").agg(
        F.avg("temperature_2m").alias("avg_temperature"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
    )


FACTOR_SPLIT_SQL = """
SELECT city, avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity
FROM hourly_readings GROUP BY city
"""


def hotspots(
    hourly: DataFrame, locations: DataFrame, pollutants: list[str] | None = None
) -> DataFrame:
    """Map bubbles: mean pollutant level per place with coordinates and a size
    relative to the worst place for that pollutant.

    The worst mean per pollutant is a four-row aggregate, so it is broadcast;
    the join to the locations table is left to the planner, which broadcasts
    it only when its measured size allows.
    """
    means = _by_city(hourly, F.avg, "avg_value", pollutants)
    worst = means.groupBy("pollutant").agg(F.max("avg_value").alias("worst"))
    coords = locations.select("city", "lat", "lon")
    return (
        means.join(F.broadcast(worst), "pollutant")
        .join(coords, "city", "left")
        .select(
            "city",
            "pollutant",
            "lat",
            "lon",
            "avg_value",
            F.when(F.col("worst") != 0, F.col("avg_value") / F.col("worst")).alias("bubble_size"),
        )
    )


HOTSPOTS_SQL = f"""
WITH means AS (
  SELECT city, pollutant, avg(value) AS avg_value FROM ({POLLUTANT_LONG_SQL}) GROUP BY 1, 2
), worst AS (SELECT pollutant, max(avg_value) AS worst FROM means GROUP BY 1)
SELECT m.city, m.pollutant, l.lat, l.lon, m.avg_value,
       CASE WHEN w.worst <> 0 THEN m.avg_value / w.worst END AS bubble_size
FROM means m JOIN worst w USING (pollutant) LEFT JOIN locations l ON l.city = m.city
"""
