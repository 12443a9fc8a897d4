import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from airgrid import jobs, spec
from airgrid.operators.air_index import daily_air_quality_index
from airgrid.operators.forecast import forecast_pollution
from airgrid.operators.measures import with_heat_stress
from airgrid.plans.bulletin import health_bulletin
from airgrid.sources.versions import current_table

INDEX = ["aqi", "aqi_category", "leading_pollutant"]


@pytest.fixture(scope="module")
def to_midnight(spark):
    """Full hours of each place up to the last 23:00, so that its last 24 hours are a calendar day."""
    hourly = jobs._hourly(spark, data_dir("sf0.01")).where("minute(timestamp) = 0")
    last = hourly.where("hour(timestamp) = 23").groupBy("city").agg(F.max("timestamp").alias("last"))
    return hourly.join(last, "city").where("timestamp <= last").drop("last")


def rows(df, *columns):
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.select(*columns).dtypes]
    return {r["city"]: tuple(r) for r in df.select(*rounded).collect()}


def test_bulletin_at_midnight_equals_the_daily_index(to_midnight):
    forecasts = forecast_pollution(to_midnight)
    bulletin = health_bulletin(to_midnight, forecasts)
    day = F.to_date("issued_at").alias("reading_date")
    issued = bulletin.select("city", day)

    expected = daily_air_quality_index(to_midnight).join(issued, ["city", "reading_date"])
    found = rows(bulletin, "city", *INDEX)
    assert len(found) >= 5 and found == rows(expected, "city", *INDEX)

    coming = forecasts.where("actual IS NULL").groupBy("city", "target_time").pivot("pollutant", spec.POLLUTANTS).agg(F.first("forecast"))
    together = to_midnight.select("city", "timestamp", *spec.POLLUTANTS).union(coming.select("city", "target_time", *spec.POLLUTANTS))
    tomorrow = issued.select("city", F.date_add("reading_date", 1).alias("reading_date"))
    expected = daily_air_quality_index(together).join(tomorrow, ["city", "reading_date"])
    expected = expected.select("city", F.col("aqi").alias("next_aqi"), F.col("aqi_category").alias("next_aqi_category"))
    assert rows(bulletin, "city", "next_aqi", "next_aqi_category") == rows(expected, "city", "next_aqi", "next_aqi_category")

    tiers = with_heat_stress(to_midnight).withColumn("reading_date", F.to_date("timestamp")).join(issued, ["city", "reading_date"])
    worst = tiers.groupBy("city").agg(F.max_by("heat_stress", "heat_stress_order").alias("heat_stress"))
    assert rows(bulletin, "city", "heat_stress") == rows(worst, "city", "heat_stress")


def test_job_replaces_the_bulletin_and_the_forecasts(spark):
    found = jobs.health_bulletin(spark, data_dir("sf0.001"))
    clean = jobs.clean_all_sources(spark, data_dir("sf0.001"))
    assert found.count() == clean.select("city").distinct().count() > 0
    kept = current_table(spark, jobs.kept_table(spark, "health_bulletin"), found.schema)
    assert sorted(kept.collect()) == sorted(found.collect())
    forecasts = current_table(spark, jobs.kept_table(spark, "forecasts"), forecast_pollution(clean).schema)
    assert forecasts.select("city").distinct().count() == found.count()
