"""Routine, shifts, weather share, percentiles and alerts against their plain definitions."""

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
from conftest import data_dir
from duck import rows_of
from pyspark.sql import functions as F

from airgrid import jobs, spec
from airgrid.operators import cleaning, patterns, summaries
from airgrid.operators.measures import pollutant_long
from airgrid.sources.tables import read_table
from airgrid.streaming.alerts import PollutionAlerts


def test_usual_levels_leave_nothing_to_hours_and_weekdays(spark):
    hourly = read_table(spark, data_dir("sf0.001"), "hourly_readings")
    found = patterns.usual_levels(hourly).withColumn("rest", F.col("value") - F.col("usual_level"))
    assert found.count() == pollutant_long(hourly).where("value IS NOT NULL").count()
    for part in (F.hour("timestamp"), F.dayofweek("timestamp")):
        sums = found.groupBy("city", "pollutant", part).agg(F.abs(F.sum("rest")).alias("s"))
        assert sums.agg(F.max("s")).first()[0] < 1e-6


def test_cuts_are_the_cheapest_of_all():
    """Random series with steps, against all ways to cut them."""
    rng = np.random.default_rng(5)
    for n, least in [(5, 3), (12, 3), (16, 4), (17, 3)] * 4:
        values = rng.normal(0, 1, n) + np.where(np.arange(n) < rng.integers(n), 0, rng.choice([0, 3, 20]))
        price = 2 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
        options = []
        for k in range(n // least):
            for cuts in combinations(range(1, n), k):
                edges = [0, *cuts, n]
                if k == 0 or min(np.diff(edges)) >= least:
                    spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                    options.append((spread + price * k, edges[:-1]))
        assert patterns.cut_series(values, least, 2.0) == min(options or [(0, [0])])[1]
    assert patterns.cut_series(np.full(30, 7.0), 7, 2.0) == [0]


def test_level_shifts_show_a_step(spark):
    rows = [("A", dt.datetime(2025, 6, 1) + dt.timedelta(days=d), 10.0 + (d % 2) + 40 * (d >= 12)) for d in range(24) if d != 3]
    hourly = spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, pm2_5 double")
    hourly = hourly.withColumns({m: F.lit(None).cast("double") for m in spec.MEASURES if m != "pm2_5"})
    first, second = patterns.level_shifts(hourly).orderBy("start_date").collect()
    assert (first["end_date"], first["days"], first["change"]) == (dt.date(2025, 6, 12), 11, None)
    assert second["start_date"] == dt.date(2025, 6, 13) and abs(second["change"] - 40.05) < 0.1


def test_weather_adjusted_trend_equals_a_plain_fit(spark):
    hourly = read_table(spark, data_dir("sf0.001"), "hourly_readings").withColumn("surface_pressure", F.lit(1000.0))
    hourly = hourly.withColumn("wind_speed_10m", F.col("temperature_2m") * 2)  # moves together with another measure
    city = hourly.groupBy("city").count().orderBy(F.desc("count"), "city").first()["city"]
    table = hourly.where(F.col("city") == city).toPandas()[["timestamp", *spec.WEATHER_MEASURES, "pm10"]].dropna()
    x = table[spec.WEATHER_MEASURES].to_numpy()
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / np.maximum(x.std(0), 1e-9)])
    fit = x @ np.linalg.lstsq(x, table["pm10"], rcond=1e-9)[0]
    plain = (table["pm10"] - fit + fit.mean()).groupby(table["timestamp"].dt.date).mean()
    found = patterns.weather_adjusted_trend(hourly).where((F.col("city") == city) & (F.col("pollutant") == "pm10")).collect()
    assert len(found) == len(plain) and all(abs(r["adjusted_value"] - plain[r["reading_date"]]) < 1e-6 for r in found)


def test_percentiles_of_stored_days(spark, monkeypatch):
    """Small sketches must stay within the bound too."""
    days = [(f"c{i % 2}", dt.datetime(2025, 1, 30) + dt.timedelta(hours=i // 2), float(i * 7919 % 3001)) for i in range(6000)]
    hourly = spark.createDataFrame(days, "city string, timestamp timestamp_ntz, pm2_5 double")
    hourly = hourly.withColumns({m: F.lit(None).cast("double") for m in spec.POLLUTANTS if m != "pm2_5"})
    ranges = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 12, 31)), (dt.date(2025, 2, 3), dt.date(2025, 2, 3))], "from_date date, to_date date")
    for size in (4096, 1000):
        monkeypatch.setattr(summaries, "SKETCH_SIZE", size)
        stored = summaries.daily_summaries(hourly)
        found = summaries.period_percentiles(stored, ranges).union(summaries.period_percentiles(stored)).collect()
        for r in found:
            values = sorted(v for c, t, v in days if c == r["city"] and r["from_date"] <= t.date() <= r["to_date"])
            assert r["readings"] == len(values)
            for q, v in ((0.5, r["p50"]), (0.98, r["p98"])):
                low, high = values.index(v), len(values) - values[::-1].index(v)
                assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1
    assert {(r["from_date"], r["to_date"]) for r in found} >= {
        (dt.date(2025, 1, 27), dt.date(2025, 2, 2)), (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    }


def plain_alerts(lines):
    """The rules, line by line: (landed, city, timestamp, pm2_5)."""
    clock, places, alerts = None, {}, []
    day = dt.timedelta(hours=24)
    for landed, city, at, value in lines:
        clock = max(clock or landed, landed)
        if None in (city, at, value) or value < 0 or at > landed:
            continue
        last, seen, alert = places.get(city, (None, clock, None))
        if last and at <= last:
            continue
        if alert and clock > seen + day:
            alert[3], alert = "silent", None
        if alert:
            alert[4] = max(alert[4], value)
            if value <= 90:
                alert[2:4], alert = [at, "cleared"], None
        elif value > 120:
            alert = [city, at, None, "open", value]
            alerts.append(alert)
        places[city] = (at, clock, alert)
    for _, seen, alert in places.values():
        if alert and clock > seen + day:
            alert[3] = "silent"
    return alerts


def test_alerts_follow_the_rules_in_any_batches(spark, scratch):
    """Made-up lines with late, early, odd and missing values; one batch is repeated."""
    rng = random.Random(2)
    start, lines = dt.datetime(2025, 6, 1), []
    for i in range(900):
        landed = start + dt.timedelta(hours=i / 4)
        at = landed - dt.timedelta(hours=rng.choice([0, 1, 1, 2, 30, -1]))
        value = rng.choice([None, -1.0, 50.0, 90.0, 100.0, 120.0, 121.0, 150.0, 300.0])
        lines.append((landed, rng.choice(["A", "B", "C" if i < 300 else "B", None]), at, value))
    cols = [f"CAST({'pm2_5' if m == 'pm2_5' else 'NULL'} AS STRING) AS {m}" for m in spec.MEASURES]
    raw = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], "_seq long, ingested_at timestamp_ntz, city string, t timestamp_ntz, pm2_5 double")
    raw = raw.selectExpr("_seq", "ingested_at", "city", "date_format(t, 'yyyy-MM-dd HH:mm:ss') AS timestamp", *cols)
    handler = PollutionAlerts(spark.createDataFrame([], "alias string, city string"), os.path.join(scratch, "alerts"))
    for i, (a, b) in enumerate([(0, 5), (5, 301), (301, 302), (302, 900)]):
        handler(raw.where(F.col("_seq").between(a, b - 1)), i)
        if i == 1:
            handler(raw.where(F.col("_seq").between(a, b - 1)), i)
        assert rows_of(tuple(r) for r in handler.result(spark).collect()) == rows_of(map(tuple, plain_alerts(lines[:b])))


def test_alerts_of_the_landing_table(spark):
    d = data_dir("sf0.001")
    parsed = cleaning.parse_readings(read_table(spark, d, "raw_readings"), read_table(spark, d, "place_aliases"), keep=["ingested_at"])
    lines = parsed.orderBy("_seq").select("ingested_at", "city", "timestamp", "pm2_5").collect()
    found = jobs.stream_pollution_alerts(spark, d).collect()
    assert rows_of(tuple(r) for r in found) == rows_of(map(tuple, plain_alerts([tuple(r) for r in lines])))
