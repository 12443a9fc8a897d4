"""Approximate jobs stay within their stated error bounds, checked by brute force."""

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from airgrid import jobs, spec
from airgrid.operators import cleaning
from airgrid.sources.tables import read_table


def rank_ok(sorted_vals, value, target, slack):
    """``value`` sits at some position within ``slack`` of ``target``."""
    positions = [i for i, v in enumerate(sorted_vals) if v == value]
    return bool(positions) and min(abs(i - target) for i in positions) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_global_median_rank_error(spark, folder):
    d = data_dir(folder)
    hourly = read_table(spark, d, "hourly_readings").toPandas()
    got = {r["measure"]: r["approx_median"] for r in jobs.approx_global_median(spark, d).collect()}
    assert set(got) == set(spec.MEASURES)
    for m in spec.MEASURES:
        vals = sorted(v for v in hourly[m] if v == v and v is not None)
        if not vals:
            assert got[m] is None
            continue
        assert rank_ok(vals, got[m], len(vals) / 2, 0.01 * len(vals)), m


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_by_city(spark, folder):
    d = data_dir(folder)
    hourly = read_table(spark, d, "hourly_readings").toPandas()
    got = {r["city"]: r for r in jobs.approx_quartiles_by_city(spark, d).collect()}
    assert set(got) == set(hourly["city"])
    for city, g in hourly.groupby("city"):
        vals = sorted(v for v in g["pm2_5"] if v == v)
        row = got[city]
        if not vals:
            assert row["q25"] is None and row["q75"] is None
            continue
        n = len(vals)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert rank_ok(vals, row[q], p * n, 0.01 * n + 1), (city, q)
        assert row["q25"] <= row["q50"] <= row["q75"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_cities_per_day(spark, folder):
    d = data_dir(folder)
    parsed = cleaning.usable(cleaning.parse_readings(
        read_table(spark, d, "raw_readings"), read_table(spark, d, "place_aliases")))
    exact = {r[0]: r[1] for r in parsed.groupBy(F.to_date("timestamp")).agg(
        F.count_distinct("city")).collect()}
    got = {r["reading_date"]: r["approx_cities"]
           for r in jobs.approx_active_cities_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= math.ceil(0.05 * n)


def test_approx_median_cleaning_agrees_where_no_fill_is_used(spark):
    d = data_dir("sf0.01")
    exact = jobs.clean_readings(spark, d)
    approx = jobs.clean_readings_approx_median(spark, d)
    assert exact.count() == approx.count()
    report = {(r["step"], r["subject"]) for r in jobs.cleaning_report(spark, d).collect()}
    unfilled = [m for m in spec.MEASURES if ("median_filled", m) not in report]
    assert unfilled
    e = exact.select("city", "timestamp", *unfilled).exceptAll(
        approx.select("city", "timestamp", *unfilled))
    assert e.count() == 0
