"""Hand-worked cases for the row and series operators (invented small rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators import cleaning, quantiles, timeseries
from airgrid.plans.clean import run_cleaning
from airgrid.operators.quality import ValidationError
from airgrid.sources import tables

T0 = dt.datetime(2024, 1, 1, 0, 0)


def h(k, minutes=0):
    return T0 + dt.timedelta(hours=k, minutes=minutes)


def readings(spark, rows, cols=("pm2_5",)):
    """Hourly rows (city, timestamp, *cols); other measures are 1.0."""
    full = []
    for r in rows:
        vals = dict(zip(cols, r[2:]))
        full.append((r[0], r[1], *[vals.get(m, 1.0) for m in spec.MEASURES]))
    return spark.createDataFrame(full, spec.CLEAN_SCHEMA)


def typed(spark, rows):
    """Typed raw rows (_seq, city, timestamp, pm2_5); other measures 1.0."""
    schema = "_seq long, city string, timestamp timestamp_ntz, " + ", ".join(
        f"{m} double" for m in spec.MEASURES)
    data = [(s, c, t, *[p if m == "pm2_5" else 1.0 for m in spec.MEASURES]) for s, c, t, p in rows]
    return spark.createDataFrame(data, schema)


def values(df, col="pm2_5", key="timestamp"):
    return [r[col] for r in df.orderBy("city", key).collect()]


def test_dedupe_keeps_last_distinct_content(spark):
    rows = [(1, "A", h(0), 1.0), (2, "A", h(0), 2.0), (3, "A", h(0), 1.0),
            (4, "B", h(0), 5.0), (5, "B", h(0), None)]
    got = cleaning.dedupe_readings(typed(spark, rows)).orderBy("city").collect()
    assert [(r["city"], r["pm2_5"], r["_seq"]) for r in got] == [("A", 2.0, 2), ("B", None, 5)]


@pytest.mark.parametrize("chunk_days", [1, 7, 1000])
def test_interpolation_by_position(spark, chunk_days):
    rows = [("A", h(24 * i), v) for i, v in enumerate([None, 10.0, None, None, 40.0, None])]
    rows += [("B", h(0), None), ("B", h(1), None)]
    got = timeseries.interpolate_by_position(readings(spark, rows), chunk_days=chunk_days)
    assert values(got.where("city = 'A'")) == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]
    assert values(got.where("city = 'B'")) == [None, None]


def test_interpolation_ignores_time_gaps(spark):
    rows = [("A", h(0), 0.0), ("A", h(1), None), ("A", h(4), 40.0)]
    first = timeseries.interpolate_by_position(readings(spark, rows))
    got = timeseries.fill_missing_hours(first)
    assert [round(v, 2) for v in values(got)] == [0.0, 20.0, 26.67, 33.33, 40.0]
    # Filling the gaps first would interpolate by time instead.
    by_time = timeseries.fill_missing_hours(readings(spark, rows))
    assert values(by_time) == [0.0, 10.0, 20.0, 30.0, 40.0]


def test_gap_fill_keeps_off_grid_rows(spark):
    rows = [("A", h(0), 0.0), ("A", h(0, 30), 10.0), ("A", h(2), 30.0)]
    df = readings(spark, rows)
    assert [r["timestamp"] for r in timeseries.missing_hours(df).collect()] == [h(1)]
    got = timeseries.fill_missing_hours(df)
    assert [(r["timestamp"], r["pm2_5"]) for r in got.orderBy("timestamp").collect()] == [
        (h(0), 0.0), (h(0, 30), 10.0), (h(1), 20.0), (h(2), 30.0)]


def test_median_across_places_after_interpolation(spark):
    rows = [(1, "A", h(0), 1.0), (2, "A", h(1), None), (3, "A", h(2), 3.0),
            (4, "B", h(0), 10.0), (5, "C", h(0), None)]
    run = run_cleaning(typed(spark, rows))
    assert run.medians["pm2_5"] == 2.5
    got = {r["city"]: r["pm2_5"] for r in run.clean.where(F.col("timestamp") == h(0)).collect()}
    assert got["C"] == 2.5


def test_interpolation_runs_before_clamping(spark):
    schema_rows = [(1, "A", h(0), 1.0), (2, "A", h(1), 1.0), (3, "A", h(2), 1.0)]
    df = typed(spark, schema_rows)
    df = df.withColumn("relative_humidity_2m",
                       F.when(F.col("_seq") == 1, 80.0).when(F.col("_seq") == 3, 140.0))
    got = run_cleaning(df).clean.orderBy("timestamp").collect()
    assert [r["relative_humidity_2m"] for r in got] == [80.0, 100.0, 100.0]


def test_measure_null_everywhere_fails_validation(spark):
    df = typed(spark, [(1, "A", h(0), 1.0)]).withColumn("ozone", F.lit(None).cast("double"))
    with pytest.raises(ValidationError):
        run_cleaning(df).check()


def test_repair_ranges(spark):
    df = readings(spark, [("A", h(i), t, p25, p10) for i, (t, p25, p10) in enumerate(
        [(-11.0, 50.0, 30.0), (55.0, -3.0, 5.0), (56.0, None, 1.0), (None, 2.0, None)])],
        cols=("temperature_2m", "pm2_5", "pm10"))
    got = cleaning.repair_ranges(df).orderBy("timestamp").collect()
    assert [r["temperature_2m"] for r in got] == [-10.0, 55.0, 55.0, None]
    assert [r["pm2_5"] for r in got] == [50.0, 0.0, None, 2.0]
    assert [r["pm10"] for r in got] == [50.0, 5.0, 1.0, None]
    again = cleaning.repair_ranges(cleaning.repair_ranges(df)).orderBy("timestamp").collect()
    assert again == got


def test_exact_quantiles_match_sorting(spark):
    import random

    rng = random.Random(7)
    vals = [rng.choice([0.0, 0.0, 0.0, rng.random() * 100]) for _ in range(4000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    xs = sorted(v for v in vals if v is not None)
    ranks = [0, 1, 1999, 2000, 3998, 3999]
    # Few candidates force the sketch-and-count narrowing before the final read.
    got = quantiles.exact_order_stats(df, {"x": ranks}, accuracy=100, max_candidates=50)
    assert [got[("x", r)] for r in ranks] == [xs[r] for r in ranks]
    med = quantiles.exact_medians(df, ["x"], accuracy=100, max_candidates=50)["x"]
    assert med == (xs[1999] + xs[2000]) / 2
    q = quantiles.exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"),
                                  ["x"], [0.25, 0.5, 0.75])
    assert q["x"] == [1.75, 2.5, 3.25]
    empty = spark.createDataFrame([(None,)], "x double")
    assert quantiles.exact_medians(empty, ["x"]) == {"x": None}


def test_ranks_at_the_border_of_repeated_values(spark):
    df = spark.range(4000).selectExpr("cast(if(id < 2000, 0, 1) AS double) AS x", "cast(id % 4 AS double) AS y")
    few = {"accuracy": 100, "max_candidates": 10}
    assert quantiles.exact_medians(df, ["x", "y"], **few) == {"x": 0.5, "y": 1.5}
    got = quantiles.exact_order_stats(df, {"x": [0, 1999, 2000, 3999], "y": [999, 1000, 2999, 3000]}, **few)
    assert list(got.values()) == [0.0, 0.0, 1.0, 1.0, 0.0, 1.0, 2.0, 3.0]


def test_places_from_a_mapping(spark):
    from airgrid.sources.tables import locations_frame

    assert [tuple(r) for r in locations_frame(spark, {"New Tarn": (12, -3.5)}).collect()] == [("New Tarn", 12.0, -3.5)]


def test_aliases_replace_old_names(spark):
    from airgrid.sources.tables import alias_frame

    raw = spark.createDataFrame([(" oLD tarn ",), ("elder",), ("Delhi",), (None,)], "city string")
    got = {r["raw_city"]: r["city"] for r in
           cleaning.normalize_city_names(raw, alias_frame(spark, {"Old Tarn": "New Tarn", "Elder": "Younger"})).collect()}
    assert got == {" oLD tarn ": "New Tarn", "elder": "Younger", "Delhi": "Delhi"}


def test_feed_pair_rules(spark):
    """Made-up feed bodies for the test: one good pair, one failed air body,
    one ragged weather body and one cut-off body."""
    import json

    from airgrid.sources import feeds

    def body(feed, times, n=None):
        hourly = {"time": times}
        for m in spec.FEEDS[feed]:
            hourly[m] = [1.5] * (n if n is not None else len(times))
        return json.dumps({"hourly": hourly})

    rows = [
        (1, 1, "A", "weather", body("weather", ["t0", "t1"])),
        (2, 1, "A", "air_quality", body("air_quality", ["t1", "t2"])),
        (3, 1, "B", "weather", body("weather", ["t0"])),
        (4, 1, "B", "air_quality", json.dumps({"error": True, "reason": "busy"})),
        (5, 1, "C", "weather", body("weather", ["t0", "t1", "t2"], n=2)),
        (6, 1, "C", "air_quality", '{"hourly": {"time": ['),
    ]
    df = spark.createDataFrame(
        [(f, r, c, feed, dt.datetime(2025, 6, 1), b) for f, r, c, feed, b in rows],
        feeds.PAYLOAD_SCHEMA)
    parsed = feeds.parse_bodies(df)
    got = feeds.ingest_feeds(parsed).collect()
    assert [(r["city"], r["timestamp"]) for r in got] == [("A", "t1")]
    rej = {r["city"]: (r["weather_ok"], r["air_ok"], r["air_reason"])
           for r in feeds.ingest_rejections(parsed).collect()}
    assert rej == {"B": (True, False, "busy"), "C": (False, False, None)}


def test_spine_guard_stops_runaway_grids(spark):
    df = readings(spark, [("A", h(0), 1.0), ("A", h(24 * 400), 2.0)])
    assert timeseries.hourly_spine(df).count() == 24 * 400 + 1
    with pytest.raises(Exception, match="hourly grid too long"):
        timeseries.hourly_spine(df, max_hours=24 * 365).count()


def test_long_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    """The tasks follow the number of rows, not the session's shuffle partitions."""
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    assert tables.deal(spark.range(3000), 3000, "id").rdd.getNumPartitions() == 30
