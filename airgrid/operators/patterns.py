"""Patterns within each place's series: daily routine, lasting shifts and the share of the weather.

Spark reduces the readings of a place to sums, one small table each.  Only the
last step, solving a few equations or cutting a series of days, runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import round2
from airgrid.operators.measures import pollutant_long, pollutant_trend

SERIES = ["city", "pollutant"]
CELL = ["hour", "weekday"]


def _fit_routine(cells: pa.Table) -> pa.Table:
    """Add ``usual_level`` to the cells of one series: an amount for the hour plus one for the weekday."""
    n, total = cells.column("n").to_numpy(), cells.column("total").to_numpy()
    hour, day = cells.column("hour").to_numpy(), cells.column("weekday").to_numpy()
    parts = np.column_stack([hour[:, None] == np.arange(24), day[:, None] == np.arange(1, 8)]).astype(float)
    weight, level = np.sqrt(n), total.sum() / n.sum()
    amounts = np.linalg.lstsq(parts * weight[:, None], (total / n - level) * weight, rcond=None)[0]
    return cells.select([*SERIES, *CELL]).append_column("usual_level", pa.array(level + parts @ amounts))


def usual_levels(hourly: DataFrame) -> DataFrame:
    """Each pollutant reading beside the level usual for its hour and weekday in that place.

    The usual level is an amount for the hour of day plus an amount for the day
    of the week, those with the least squared differences to all readings.  They
    follow from the means of the 168 hours of a week, so no task gets a place's
    readings.  ``left_over`` is the reading minus its usual level.
    """
    values = pollutant_long(hourly).where("value IS NOT NULL")
    values = values.withColumns({"hour": F.hour("timestamp"), "weekday": F.dayofweek("timestamp")})
    cells = values.groupBy(*SERIES, *CELL).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    schema = "city string, pollutant string, hour int, weekday int, usual_level double"
    usual = cells.groupBy(*SERIES).applyInArrow(_fit_routine, schema)
    # A null city is a place of its own.
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"u.{c}")) for c in [*SERIES, *CELL]]
    joined = values.alias("v").join(usual.alias("u"), same)
    left_over = round2(F.col("value") - F.col("usual_level")).alias("left_over")
    return joined.select("v.city", "timestamp", "v.pollutant", "value", "usual_level", left_over)


LEAST_DAYS = 7
CUT_PRICE = 2.0


def cut_series(values: np.ndarray, least: int, price: float) -> list[int]:
    """Where to cut a series so that steady stretches of at least ``least`` values remain.

    The cost of a stretch is its sum of squared differences from its mean, and a
    cut costs ``price`` times the noise variance times the logarithm of the
    length.  Of equally cheap results the one with the fewest, then the earliest
    cuts is taken.  Returns the first position of each stretch.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    centred = values - values.mean()
    sums, squares = np.cumsum(np.r_[0, centred]), np.cumsum(np.r_[0, centred**2])
    cut_cost = price * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    equal = 1e-9 * np.sum(values**2)
    cost, cuts, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n], cuts[n] = -cut_cost, -1
    for start in range(n - least, -1, -1):
        to = np.arange(start + least, n + 1)
        spread = squares[to] - squares[start] - (sums[to] - sums[start]) ** 2 / (to - start)
        total = spread + cut_cost + cost[to]
        good = to[total <= total.min() + equal]
        best = good[np.argmin(cuts[good])]
        cost[start], cuts[start], ends[start] = total[best - start - least], cuts[best] + 1, best
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def level_shifts(hourly: DataFrame, least_days: int = LEAST_DAYS, cut_price: float = CUT_PRICE) -> DataFrame:
    """Stretches of days over which a place's pollution kept one level, and the change between them.

    Works on the daily means of each pollutant; days without any are skipped.  A
    place has one value a day, so its series fits one task however many readings
    it has.
    """
    days = pollutant_trend(hourly).where("level = 'day' AND avg_value IS NOT NULL")

    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("period_start")
        values, dates = series.column("avg_value").to_numpy(), series.column("period_start")
        starts = cut_series(values, least_days, cut_price)
        ends = [*starts[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        return pa.table(
            {
                **{c: series.column(c).take(pa.array([0] * len(starts))) for c in SERIES},
                "start_date": dates.take(pa.array(starts)),
                "end_date": dates.take(pa.array([b - 1 for b in ends])),
                "days": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                "mean_level": pa.array(means, pa.float64()),
                "change": pa.array([None, *np.diff(means).tolist()], pa.float64()),
            }
        )

    schema = "city string, pollutant string, start_date date, end_date date, days long, mean_level double, change double"
    return days.select(*SERIES, "period_start", "avg_value").groupBy(*SERIES).applyInArrow(run, schema)


LEAST_READINGS = 30


def _slopes(moments: DataFrame) -> DataFrame:
    """Slopes of the pollutant on each weather measure, from their covariances."""
    weather = spec.WEATHER_MEASURES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slopes = []
            for row in batch.select(["together", "with_value"]).to_pylist():
                spread = np.array(row["together"]).reshape(len(weather), -1)
                unit = np.sqrt(np.diag(spread))
                unit[unit == 0] = np.inf  # a measure that never varies has no effect
                tied = spread / np.outer(unit, unit)
                slopes.append(np.linalg.lstsq(tied, np.array(row["with_value"]) / unit, rcond=1e-9)[0] / unit)
            found = pa.array([s.tolist() for s in slopes], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], found], names=[*batch.schema.names[:4], "slopes"])

    return moments.mapInArrow(run, "city string, pollutant string, n long, means array<double>, slopes array<double>")


def weather_adjusted_trend(hourly: DataFrame, least_readings: int = LEAST_READINGS) -> DataFrame:
    """Daily pollution of each place, as measured and as it would have been in average weather.

    The pollutant is fitted as a constant plus a slope times each weather
    measure, over all hours with all values.  What the day's weather adds to the
    fit is taken off its mean.  Places with fewer than ``least_readings`` such
    hours get no adjusted value.
    """
    weather = spec.WEATHER_MEASURES
    complete = " AND ".join(f"{m} IS NOT NULL" for m in [*weather, "value"])
    rows = hourly.unpivot(
        ["city", "timestamp", *weather], spec.POLLUTANTS, variableColumnName="pollutant", valueColumnName="value"
    ).where(complete)
    means = F.array(*[F.avg(m) for m in weather])
    moments = rows.groupBy(*SERIES).agg(
        F.count("*").alias("n"),
        means.alias("means"),
        F.array(*[F.covar_pop(a, b) for a in weather for b in weather]).alias("together"),
        F.array(*[F.covar_pop(m, "value") for m in weather]).alias("with_value"),
    )
    days = rows.groupBy(*SERIES, F.to_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("readings"), F.avg("value").alias("avg_value"), means.alias("day_means")
    )
    effect = F.expr("aggregate(zip_with(slopes, zip_with(day_means, means, (d, m) -> d - m), (s, x) -> s * x), 0D, (a, x) -> a + x)")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in SERIES]
    return days.alias("d").join(_slopes(moments).alias("s"), same).select(
        "d.city",
        "d.pollutant",
        "reading_date",
        "readings",
        "avg_value",
        F.when(F.col("n") >= least_readings, F.col("avg_value") - effect).alias("adjusted_value"),
    )
