import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from airgrid import jobs, spec
from airgrid.operators import forecast


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.clean_readings(spark, data_dir("sf0.01"))


def test_forecasts_beat_repeating_the_day_before(clean):
    found = forecast.forecast_pollution(clean)
    errors = forecast.forecast_errors(found, clean).collect()
    assert len(errors) == 4 and all(r["hours"] >= 200 and r["error"] <= 0.95 * r["repeat_error"] for r in errors), errors


def test_the_last_day_does_not_see_itself(clean):
    last = clean.groupBy("city").agg(F.max("timestamp").alias("last"))
    tested = F.col("timestamp") > F.expr("last - INTERVAL 24 HOURS")
    other = clean.join(last, "city").withColumns({p: F.when(tested, 999.0).otherwise(F.col(p)) for p in spec.POLLUTANTS}).drop("last")
    rows = lambda df: sorted(tuple(r) for r in forecast.forecast_pollution(df).where("actual IS NOT NULL").drop("actual").collect())
    changed, plain = rows(other), rows(clean)
    assert len(changed) == len(plain)
    assert all(a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9 for a, b in zip(changed, plain))


def test_values_at_the_same_time_of_day_count(spark):
    """Made-up readings of a place with a fixed daily course, and of one with a single reading."""
    start = dt.datetime(2025, 6, 1)
    rows = [("A", start + dt.timedelta(hours=h), *[float(h % 24)] * 9) for h in range(72)] + [("B", start, *[5.0] * 9)]
    found = forecast.forecast_pollution(spark.createDataFrame(rows, spec.CLEAN_SCHEMA)).where("pollutant = 'ozone'").collect()
    a = [r for r in found if r["city"] == "A"]
    assert len(a) == 48 and all(abs(r["forecast"] - r["target_time"].hour) < 1e-9 for r in a)
    b = {r["target_time"]: r["forecast"] for r in found if r["city"] == "B"}
    assert len(b) == 25 and b.pop(start) is None and set(b.values()) == {5.0}
