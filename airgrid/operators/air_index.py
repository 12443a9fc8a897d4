"""The daily air-quality index of each place, after India's national index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators.pollution import AQI_BANDS

# Pollutant levels, in micrograms per cubic metre, at which the index reaches each of these values.
INDEX_VALUES = [0, 50, 100, 200, 300, 400]
INDEX_LEVELS = {
    "pm2_5": [0, 30, 60, 90, 120, 250],
    "pm10": [0, 50, 100, 250, 350, 430],
    "nitrogen_dioxide": [0, 40, 80, 180, 280, 400],
    "ozone": [0, 50, 100, 168, 208, 748],
}
HIGHEST_INDEX = 500
LEAST_VALUES = 16  # of a pollutant in a day
OZONE_HOURS, LEAST_OZONE_VALUES = 8, 6
LEAST_POLLUTANTS = 3
NO_DIFFERENCE = 1e-9


def sub_index(level: Column, pollutant: str) -> Column:
    """The index of one pollutant: linear between the given levels and on beyond the last."""
    levels = INDEX_LEVELS[pollutant]
    out = None
    for low, high, a, b in zip(levels[-2::-1], levels[:0:-1], INDEX_VALUES[-2::-1], INDEX_VALUES[:0:-1]):
        value = F.lit(float(a)) + (level - low) * (b - a) / (high - low)
        out = F.when(level > low, value) if out is None else out.when(level > low, value)
    return F.when(level.isNotNull(), F.least(out.otherwise(0.0), F.lit(float(HIGHEST_INDEX))))


def air_index(levels: dict[str, Column]) -> list[Column]:
    """aqi, aqi_category and leading_pollutant from the level of each pollutant."""
    indexes = {p: sub_index(c, p) for p, c in levels.items()}
    known = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in levels.values()), F.lit(0))
    enough = (known >= LEAST_POLLUTANTS) & F.coalesce(levels["pm2_5"], levels["pm10"]).isNotNull()
    aqi = F.when(enough, F.greatest(*indexes.values()))
    leading = F.coalesce(*[F.when(c >= aqi - NO_DIFFERENCE, F.lit(p)) for p, c in indexes.items()])
    category = F.when(aqi.isNull(), F.lit(None).cast("string"))
    for (name, *_), limit in zip(AQI_BANDS, INDEX_VALUES[1:]):
        category = category.when(aqi <= limit + NO_DIFFERENCE, name)
    return [aqi.alias("aqi"), category.otherwise(AQI_BANDS[-1][0]).alias("aqi_category"), leading.alias("leading_pollutant")]


def period_index(rows: DataFrame, period: str) -> DataFrame:
    """The index of each place over each ``period``, its band and the pollutant behind it.

    A pollutant counts by its mean, ozone by its highest mean over eight hours.
    Rows: city, ``period``, timestamp, the pollutants and inside, which is false for
    the hours just before the period; only ozone's means reach back to these.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))
    recent = Window.partitionBy("city", period).orderBy("at").rangeBetween(1 - OZONE_HOURS * 3_600_000_000, 0)
    smooth = F.when(F.count("ozone").over(recent) >= LEAST_OZONE_VALUES, F.avg("ozone").over(recent))
    enough = lambda p: F.count(p) >= LEAST_VALUES
    levels = {p: F.when(enough(p), F.avg(p)) for p in spec.POLLUTANTS if p != "ozone"}
    levels["ozone"] = F.when(enough("ozone"), F.max("smooth"))
    found = (
        rows.select("city", period, *spec.POLLUTANTS, micros.alias("at"), "inside")
        .withColumn("smooth", smooth)
        .where("inside")
        .groupBy("city", period)
        .agg(*[levels[p].alias(p) for p in INDEX_LEVELS])
    )
    return found.select("city", period, *air_index({p: F.col(p) for p in INDEX_LEVELS}))


def daily_air_quality_index(hourly: DataFrame) -> DataFrame:
    """Each place's index for every day, its band and the pollutant behind it.

    The evening before is also sent to the next day, for the means of ozone.  So
    each day of a place is worked out on its own, and no task gets a place's whole
    series.
    """
    day = F.to_date("timestamp")
    days = F.when(F.hour("timestamp") >= 24 - OZONE_HOURS, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))
    rows = hourly.select("city", "timestamp", *spec.POLLUTANTS, F.explode(days).alias("reading_date"))
    return period_index(rows.withColumn("inside", F.col("reading_date") == day), "reading_date")


def _index_sql(pollutant: str) -> str:
    levels = INDEX_LEVELS[pollutant]
    steps = " ".join(
        f"WHEN {pollutant} > {levels[i]} THEN {INDEX_VALUES[i]} + ({pollutant} - {levels[i]}) * "
        f"{INDEX_VALUES[i + 1] - INDEX_VALUES[i]}.0 / {levels[i + 1] - levels[i]}"
        for i in reversed(range(len(levels) - 1))
    )
    return f"CASE WHEN {pollutant} IS NOT NULL THEN least(CASE {steps} ELSE 0 END, {HIGHEST_INDEX}) END AS i_{pollutant}"


DAILY_AIR_QUALITY_INDEX_SQL = f"""
WITH smooth AS (
  SELECT *, CASE WHEN count(ozone) OVER recent >= {LEAST_OZONE_VALUES} THEN avg(ozone) OVER recent END AS smooth
  FROM hourly_readings
  WINDOW recent AS (PARTITION BY city ORDER BY timestamp
                    RANGE BETWEEN INTERVAL '{OZONE_HOURS - 1}:59:59.999999' PRECEDING AND CURRENT ROW)),
levels AS (
  SELECT city, CAST(timestamp AS DATE) AS reading_date,
         {", ".join(f"CASE WHEN count({p}) >= {LEAST_VALUES} THEN {'max(smooth)' if p == 'ozone' else f'avg({p})'} END AS {p}" for p in INDEX_LEVELS)}
  FROM smooth GROUP BY ALL),
indexes AS (
  SELECT *, {", ".join(map(_index_sql, INDEX_LEVELS))},
         {" + ".join(f"({p} IS NOT NULL)::INT" for p in INDEX_LEVELS)} AS known FROM levels),
top AS (
  SELECT *, CASE WHEN known >= {LEAST_POLLUTANTS} AND (pm2_5 IS NOT NULL OR pm10 IS NOT NULL)
                 THEN greatest({", ".join(f"i_{p}" for p in INDEX_LEVELS)}) END AS aqi FROM indexes)
SELECT city, reading_date, aqi,
       CASE WHEN aqi IS NULL THEN NULL
            {" ".join(f"WHEN aqi <= {limit} + 1e-9 THEN '{band[0]}'" for band, limit in zip(AQI_BANDS, INDEX_VALUES[1:]))}
            ELSE '{AQI_BANDS[-1][0]}' END AS aqi_category,
       CASE {" ".join(f"WHEN i_{p} >= aqi - 1e-9 THEN '{p}'" for p in INDEX_LEVELS)} END AS leading_pollutant
FROM top
"""
