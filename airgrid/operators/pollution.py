"""Pollution in context: air-quality bands, spikes, and the weather that drives it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import round2
from airgrid.operators.analytics import _ROUND
from airgrid.operators.measures import POLLUTANT_LONG_SQL, pollutant_long

# India's national air-quality index: band, and its highest PM2.5 and PM10 in
# micrograms per cubic metre.  The last band has no upper limit.
AQI_BANDS = [
    ("Good", 30.0, 50.0),
    ("Satisfactory", 60.0, 100.0),
    ("Moderate", 90.0, 250.0),
    ("Poor", 120.0, 350.0),
    ("Very Poor", 250.0, 430.0),
    ("Severe", float("inf"), float("inf")),
]


def _band(value: Column, limits: list[float]) -> Column:
    """1 for values up to the first limit, 2 up to the second and so on; null stays null."""
    above = [F.when(value > limit, 1).otherwise(0) for limit in limits[:-1]]
    return F.when(value.isNotNull(), sum(above, F.lit(1)))


def aqi_category_hours(hourly: DataFrame, bands: list[tuple[str, float, float]] = AQI_BANDS) -> DataFrame:
    """Hours per place in each air-quality band, the worse of PM2.5 and PM10.

    A missing pollutant is ignored; hours without either are left out.
    """
    names, fine, coarse = zip(*bands)
    worse = F.greatest(_band(F.col("pm2_5"), fine), _band(F.col("pm10"), coarse))
    return (
        hourly.select("city", worse.cast("int").alias("aqi_order"))
        .where(F.col("aqi_order").isNotNull())
        .groupBy("city", "aqi_order")
        .agg(F.count(F.lit(1)).alias("hours"))
        .select("city", F.element_at(F.lit(list(names)), F.col("aqi_order")).alias("aqi_category"), "aqi_order", "hours")
    )


AQI_CATEGORY_HOURS_SQL = f"""
WITH bands(aqi_category, aqi_order, fine, coarse) AS (VALUES
  {", ".join(f"('{n}', {i}, '{a}'::DOUBLE, '{b}'::DOUBLE)" for i, (n, a, b) in enumerate(AQI_BANDS, 1))}),
orders AS (
  SELECT city, greatest((SELECT min(aqi_order) FROM bands WHERE pm2_5 <= fine),
                        (SELECT min(aqi_order) FROM bands WHERE pm10 <= coarse)) AS aqi_order
  FROM hourly_readings)
SELECT city, aqi_category, aqi_order, count(*)::BIGINT AS hours
FROM orders JOIN bands USING (aqi_order) GROUP BY ALL
"""


def pollution_spikes(hourly: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Unbroken stretches of hours with a pollutant far above the place's usual level.

    A value is high when it exceeds the mean of the place's values by more
    than ``deviations`` population standard deviations.  High values belong
    to one spike while each is at most an hour after the one before, with no
    other value between them.
    """
    values = pollutant_long(hourly).where(F.col("value").isNotNull())
    series = ["city", "pollutant"]
    limits = values.groupBy(*series).agg(
        (F.avg("value") + deviations * F.stddev_pop("value")).alias("limit")
    )
    # Rounding in the sums must not make a value at the limit a high one.
    high = F.col("value") - F.col("limit") > 1e-9 * F.abs("limit")
    # A series has one row an hour, so even a century of it fits one task.
    along = Window.partitionBy(*series).orderBy("timestamp")
    follows = F.lag("high").over(along) & (
        F.col("timestamp") <= F.lag("timestamp").over(along) + F.expr("INTERVAL '1' HOUR")
    )
    return (
        values.join(limits, series)
        .withColumn("high", high)
        .withColumn("starts", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
        .where("high")
        .withColumn("spike", F.sum("starts").over(along))
        .groupBy(*series, "spike")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
            F.max("value").alias("peak_value"),
            F.min(F.struct((-F.col("value")).alias("least"), F.col("timestamp"))).alias("peak"),
        )
        .select(*series, "start_time", "end_time", "readings", "peak_value", F.col("peak.timestamp").alias("peak_time"))
    )


POLLUTION_SPIKES_SQL = f"""
WITH v AS (
  SELECT *, avg(value) OVER g + 2 * stddev_pop(value) OVER g AS top
  FROM ({POLLUTANT_LONG_SQL}) WHERE value IS NOT NULL WINDOW g AS (PARTITION BY city, pollutant)),
ranked AS (SELECT *, value > top + 1e-9 * abs(top) AS high,
                  row_number() OVER (PARTITION BY city, pollutant ORDER BY timestamp) AS i FROM v),
heads AS (
  SELECT b.*, coalesce(a.high AND b.timestamp - a.timestamp <= INTERVAL 1 HOUR, false) AS goes_on
  FROM ranked b LEFT JOIN ranked a ON a.city = b.city AND a.pollutant = b.pollutant AND a.i = b.i - 1
  WHERE b.high),
named AS (SELECT *, max(CASE WHEN NOT goes_on THEN i END)
                      OVER (PARTITION BY city, pollutant ORDER BY i) AS head FROM heads)
SELECT city, pollutant, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*)::BIGINT AS readings, max(value) AS peak_value,
       min({{'least': -value, 'time': timestamp}}).time AS peak_time
FROM named GROUP BY city, pollutant, head
"""


def weather_drivers(hourly: DataFrame) -> DataFrame:
    """Correlation of each pollutant with each weather measure in each place.

    Only hours with both values count.  The correlation is null where one of
    the two never varies.  Each reading becomes one row per weather measure,
    and all pollutants are compared with it in the same aggregation.
    """
    weather = hourly.unpivot(
        ["city", *spec.POLLUTANTS], spec.WEATHER_MEASURES, variableColumnName="weather_measure", valueColumnName="w"
    )
    w, aggs, rows = F.col("w"), [], []
    for p in spec.POLLUTANTS:
        x, y = F.when(w.isNotNull(), F.col(p)), F.when(F.col(p).isNotNull(), w)
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        spread = F.when(varies, F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [F.count(x).alias(f"{p}_pairs"), (F.covar_pop(x, y) / spread).alias(f"{p}_r")]
        rows.append(
            F.struct(F.lit(p).alias("pollutant"), F.col(f"{p}_pairs").alias("pairs"), F.col(f"{p}_r").alias("r"))
        )
    return (
        weather.groupBy("city", "weather_measure")
        .agg(*aggs)
        .select("city", "weather_measure", F.inline(F.array(*rows)))
        .select("city", "pollutant", "weather_measure", "pairs", round2(F.col("r")).alias("correlation"))
    )


WEATHER_DRIVERS_SQL = " UNION ALL ".join(
    f"""
SELECT city, '{p}' AS pollutant, '{w}' AS weather_measure, count(x)::BIGINT AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN {_ROUND.format(x="regr_slope(y, x) * stddev_pop(x) / nullif(stddev_pop(y), 0)")} END AS correlation
FROM (SELECT city, CASE WHEN {w} IS NOT NULL THEN {p} END AS x, CASE WHEN {p} IS NOT NULL THEN {w} END AS y
      FROM hourly_readings) GROUP BY city"""
    for p in spec.POLLUTANTS
    for w in spec.WEATHER_MEASURES
)
