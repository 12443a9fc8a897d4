"""Versions, changes, spikes and the report by file (invented small rows)."""

from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F
from test_operators import h, readings, typed

from airgrid import jobs, spec
from airgrid.operators import history, pollution
from airgrid.plans.deliveries import cleaning_report_by_file


def test_a_late_copy_does_not_bring_a_version_back(spark):
    rows = [(1, "A", h(0), 1.0), (2, "A", h(0), 2.0), (3, "A", h(0), 1.0), (4, None, h(0), 1.0)]
    lines = typed(spark, rows).withColumn("ingested_at", F.lit(h(9)).cast("timestamp_ntz"))
    got = history.reading_versions(lines).orderBy("version").collect()
    assert [(r["version"], r["pm2_5"], r["first_seq"], r["replaced_seq"]) for r in got] == [(1, 1.0, 1, 2), (2, 2.0, 2, None)]


def test_changes_between_tables(spark):
    old = readings(spark, [("A", h(0), 1.0), ("A", h(1), None), ("A", h(2), 3.0), ("B", h(0), 1.0)])
    new = readings(spark, [("A", h(0), 1.0 + 1e-9), ("A", h(1), 2.0), ("A", h(3), 3.0), ("B", h(0), 1.5)])

    def found(a, b):
        return {(r["city"], r["timestamp"], r["change"], r["changed_measures"]) for r in history.change_report(a, b).collect()}

    assert found(old, old) == set()
    changed = {("A", h(1), "changed", "pm2_5"), ("B", h(0), "changed", "pm2_5")}
    assert found(old, new) == changed | {("A", h(2), "removed", None), ("A", h(3), "added", None)}
    assert found(new, old) == changed | {("A", h(2), "added", None), ("A", h(3), "removed", None)}


def test_gaps_and_low_values_end_a_spike(spark):
    high = {10, 11, 13, 20, 21}
    hours = [k for k in range(60) if k != 12]
    rows = [("A", h(k), 50.0 + (k == 11) if k in high else 1.0) for k in hours]
    rows += [("A", h(20, 30), 1.0), ("B", h(0), 7.1), ("B", h(1), 7.1), ("B", h(2), 7.1)]
    got = pollution.pollution_spikes(readings(spark, rows)).where("pollutant = 'pm2_5'").orderBy("start_time").collect()
    assert [(r["start_time"], r["end_time"], r["readings"], r["peak_value"], r["peak_time"]) for r in got] == [
        (h(10), h(11), 2, 51.0, h(11)), (h(13), h(13), 1, 50.0, h(13)),
        (h(20), h(20), 1, 50.0, h(20)), (h(21), h(21), 1, 50.0, h(21))]


def test_drivers_need_two_values_that_vary(spark):
    rows = [("A", h(k), float(k), 3.0 - 2 * k, 5.0) for k in range(4)] + [("B", h(0), None, 1.0, 1.0)]
    got = pollution.weather_drivers(readings(spark, rows, ("pm2_5", "temperature_2m", "precipitation")))
    found = {(r["city"], r["weather_measure"]): (r["pairs"], r["correlation"])
             for r in got.where("pollutant = 'pm2_5'").collect()}
    assert found[("A", "temperature_2m")] == (4, -1.0)
    assert found[("A", "precipitation")] == (4, None)
    assert found[("B", "temperature_2m")] == (0, None)
    assert len(found) == 2 * len(spec.WEATHER_MEASURES)


def test_report_by_file_blames_the_removed_line(spark):
    rows = [(1, "A", h(0), 1.0), (2, "A", h(0), 1.0), (3, "A", h(0), -2.0), (4, "A", None, 1.0), (5, None, h(0), 1.0),
            (6, "A", h(1), None)]
    lines = typed(spark, rows).withColumn("source_file", F.concat(F.lit("f"), "_seq"))
    got = {(r["source_file"], r["step"], r["subject"], r["n"]) for r in cleaning_report_by_file(lines).collect()}
    assert got == {("f2", "exact_duplicate", "*", 1), ("f1", "key_duplicate", "*", 1), ("f4", "bad_timestamp", "*", 1),
                   ("f5", "missing_city", "*", 1), ("f3", "clipped", "pm2_5", 1), ("f6", "missing_value", "pm2_5", 1),
                   ("f6", "clipped", "pm2_5", 1),
                   # The rows' air pressure of 1.0 is out of range as well.
                   ("f3", "clipped", "surface_pressure", 1), ("f6", "clipped", "surface_pressure", 1)}


def test_report_by_file_adds_up_to_the_whole_report(spark):
    folder = data_dir("sf0.001")
    whole = {(r["step"], r["subject"]): r["n"] for r in jobs.cleaning_report(spark, folder).where("step <> 'gap_hours'").collect()}
    total = Counter()
    for r in jobs.cleaning_report_by_file(spark, folder).collect():
        total[r["step"], r["subject"]] += r["n"]
    assert total == whole
