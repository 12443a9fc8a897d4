import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import (
    day_type,
    heat_index_c,
    heat_stress,
    normalize_header,
    normalize_text,
    parse_number,
    parse_timestamp,
    round2,
    time_of_day,
    time_period,
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_text_trims_collapses_and_title_cases(spark):
    got = one_col(
        spark,
        [" bOMBAY ", "new   delhi", "navi-MUMBAI", "\tkoránpur ", "  ", "", None, "3rd  ward", "o'neil"],
        normalize_text,
    )
    assert got == ["Bombay", "New Delhi", "Navi-Mumbai", "Koránpur", None, None, None, "3Rd Ward", "O'Neil"]


def test_normalize_header():
    assert normalize_header(" City ") == "city"
    assert normalize_header("Wind  Speed") == "wind__speed"
    assert normalize_header(normalize_header("Wind  Speed")) == "wind__speed"


def test_parse_timestamp_accepts_iso_shapes_only(spark):
    got = one_col(
        spark,
        ["2025-06-01T13:00", " 2025-06-01 13:00:15 ", "2025-06-01T13:00:00", "2025-13-01T00:00",
         "2025-06-31T10:00", "03/06/2025 14:00", "not-a-time", "2024", "", None],
        parse_timestamp,
    )
    assert got == [
        dt.datetime(2025, 6, 1, 13, 0), dt.datetime(2025, 6, 1, 13, 0, 15),
        dt.datetime(2025, 6, 1, 13, 0), None, None, None, None, None, None, None,
    ]


def test_parse_number_rejects_words_and_specials(spark):
    got = one_col(
        spark,
        ["1.5", " -3.1 ", ".5", "1e3", "12.", "bad", "NaN", "", " ", "12,5", "-", "--", "n/a",
         "null", "Infinity", "1e999", "1d", None],
        parse_number,
    )
    assert got == [1.5, -3.1, 0.5, 1000.0, 12.0] + [None] * 13


def test_round2_ties_to_even(spark):
    got = one_col(spark, [0.125, 0.375, 2.675, -0.125, None], round2, "double")
    assert got == [0.12, 0.38, 2.68, -0.12, None]


def test_calendar_buckets(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in (5, 6, 7, 8)]
    assert one_col(spark, days, day_type, "timestamp_ntz") == ["Weekday", "Weekend", "Weekend", "Weekday"]
    hours = [dt.datetime(2024, 1, 5, h, 30) for h in (5, 6, 18, 19)]
    assert one_col(spark, hours, time_of_day, "timestamp_ntz") == [
        spec.NIGHTTIME, spec.DAYTIME, spec.DAYTIME, spec.NIGHTTIME]
    hours = [dt.datetime(2024, 1, 5, h) for h in (4, 5, 6, 7, 10, 11, 16, 17, 21, 22)]
    labels = one_col(spark, hours, time_period, "timestamp_ntz")
    assert [int(x[0]) for x in labels] == [3, 4, 4, 1, 1, 4, 4, 2, 2, 3]


def test_heat_index_and_tiers(spark):
    rows = [(20.0, 50.0), (30.0, 40.0), (32.0, 70.0), (35.0, 60.0), (40.0, 55.0), (None, 50.0),
            (35.0, None), (20.0, None)]
    df = spark.createDataFrame(rows, "t double, r double")
    hi = heat_index_c(F.col("t"), F.col("r"))
    label, order = heat_stress(hi)
    got = df.select(hi.alias("hi"), label.alias("l"), order.alias("o")).collect()
    his = [None if r["hi"] is None else round(r["hi"], 2) for r in got]
    assert his == [20.0, 29.69, 40.41, 45.05, 58.53, None, None, 20.0]
    assert [r["o"] for r in got] == [1, 2, 3, 4, 5, None, None, 1]
    assert [r["l"] for r in got][:5] == ["Normal", "Caution", "Extreme Caution", "Danger", "Extreme Danger"]


@pytest.mark.parametrize("value", [26.999, 27.0, 31.99, 32.0, 41.0, 54.0])
def test_tier_bounds_are_inclusive(spark, value):
    df = spark.createDataFrame([(value,)], "h double")
    label, order = heat_stress(F.col("h"))
    got = df.select(order).first()[0]
    expected = 1 + sum(value >= b for b, _, _ in spec.HEAT_STRESS_TIERS)
    assert got == expected
    assert not math.isnan(value)
