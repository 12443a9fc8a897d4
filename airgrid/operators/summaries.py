"""Stored daily summaries that answer questions about any range of days, and expected peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.measures import POLLUTANT_LONG_SQL, pollutant_long

# Size of a quantile sketch.  Ranges of up to this many readings are answered
# exactly, longer ones within about 0.1% of the readings.
SKETCH_SIZE = 4096


def daily_summaries(hourly: DataFrame) -> DataFrame:
    """One row per place, pollutant and day: its number of readings and a sketch of their values.

    Sketches merge, so the summaries of any days can be joined later without
    their readings.
    """
    return (
        pollutant_long(hourly)
        .where("value IS NOT NULL")
        .groupBy("city", "pollutant", F.to_date("timestamp").alias("reading_date"))
        .agg(F.count("*").alias("readings"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def weeks_and_months(days: DataFrame) -> DataFrame:
    """(from_date, to_date) of each calendar week, from Monday, and month that has a day in ``days``."""
    week, month = F.date_trunc("week", "reading_date").cast("date"), F.trunc("reading_date", "month")
    ranges = F.array(
        F.struct(week.alias("from_date"), F.date_add(week, 6).alias("to_date")),
        F.struct(month.alias("from_date"), F.last_day("reading_date").alias("to_date")),
    )
    return days.select("reading_date").distinct().select(F.inline(ranges)).distinct()


def period_percentiles(summaries: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Median and 98th percentile of each place and pollutant over ranges of days.

    ``summaries`` comes from ``daily_summaries``; ``ranges`` has from_date and
    to_date, both included, and is by default every calendar week and month with a
    reading.  Ranges are laid out by day, so each summary goes only to its own.
    """
    ranges = weeks_and_months(summaries) if ranges is None else ranges.select("from_date", "to_date").distinct()
    by_day = ranges.where("from_date <= to_date").withColumn("reading_date", F.explode(F.sequence("from_date", "to_date")))
    joined = summaries.join(by_day, "reading_date").groupBy("city", "pollutant", "from_date", "to_date")
    merged = joined.agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("all"))
    at = lambda rank: F.kll_sketch_get_quantile_double("all", F.lit(rank))
    return merged.select("city", "pollutant", "from_date", "to_date", "readings", at(0.5).alias("p50"), at(0.98).alias("p98"))


RETURN_YEARS = [1, 5, 10]
EULER = 0.5772156649


def peak_return_levels(hourly: DataFrame, years: list[int] = RETURN_YEARS) -> DataFrame:
    """The pollution peak each place should expect once in so many years.

    Daily peaks are taken to follow the Gumbel distribution with their own mean
    and standard deviation.  ``days`` shows how thin the basis is; a single day
    gives no expectation.
    """
    peaks = (
        pollutant_long(hourly)
        .where("value IS NOT NULL")
        .groupBy("city", "pollutant", F.to_date("timestamp").alias("reading_date"))
        .agg(F.max("value").alias("peak"))
    )
    stats = peaks.groupBy("city", "pollutant").agg(
        F.count("*").alias("days"),
        F.max("peak").alias("highest_peak"),
        F.avg("peak").alias("mean"),
        F.when(F.count("*") > 1, F.stddev_samp("peak")).alias("spread"),
    )
    reduced = F.expr(f"sqrt(6D) / pi() * ({EULER}D + ln(-ln(1 - 1 / (365.25D * years))))")
    return stats.withColumn("years", F.explode(F.array(*map(F.lit, years)))).select(
        "city", "pollutant", "years", "days", "highest_peak", (F.col("mean") - F.col("spread") * reduced).alias("expected_peak")
    )


PEAK_RETURN_LEVELS_SQL = f"""
WITH peaks AS (SELECT city, pollutant, CAST(timestamp AS DATE) AS day, max(value) AS peak
               FROM ({POLLUTANT_LONG_SQL}) WHERE value IS NOT NULL GROUP BY ALL)
SELECT city, pollutant, years::INTEGER AS years, count(*)::BIGINT AS days, max(peak) AS highest_peak,
       avg(peak) - stddev_samp(peak) * sqrt(6) / pi() * ({EULER} + ln(-ln(1 - 1 / (365.25 * years)))) AS expected_peak
FROM peaks, (VALUES ({"), (".join(map(str, RETURN_YEARS))})) y(years) GROUP BY city, pollutant, years
"""
