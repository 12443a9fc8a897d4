import datetime as dt
import os

import pytest
from conftest import data_dir
from duck import rows_of
from pyspark.sql import functions as F

from airgrid import jobs, spec
from airgrid.operators import quality
from airgrid.plans import publish
from airgrid.sources import files
from airgrid.sources.tables import read_table


def rows(df):
    return rows_of([tuple(r) for r in df.select(*spec.CLEAN_COLUMNS).collect()])


def test_merge_is_idempotent_and_new_rows_win(spark, scratch):
    d = data_dir("sf0.001")
    target = os.path.join(scratch, "hourly")
    hourly = read_table(spark, d, "hourly_readings")
    publish.write_by_date(hourly, target)
    new = jobs.clean_readings(spark, d)
    once = rows(publish.merge_by_key(new, target))
    twice = rows(publish.merge_by_key(new, target))
    assert once == twice
    keys_new = {(r[0], r[1]) for r in new.select("city", "timestamp").collect()}
    keys_old = {(r[0], r[1]) for r in hourly.select("city", "timestamp").collect()}
    assert len(once) == len(keys_new | keys_old)


def test_publish_writes_all_copies_and_refuses_invalid_tables(spark, scratch):
    d = data_dir("sf0.001")
    clean = jobs.clean_readings(spark, d)
    csv = os.path.join(scratch, "csv")
    loc = os.path.join(scratch, "warehouse")
    table = publish.publish_clean_readings(clean, csv, database="aq_test", database_location=loc)
    assert rows(table) == rows(clean)
    assert rows(publish.read_export(spark, csv)) == rows(clean)
    bad = clean.withColumn("ozone", F.lit(None).cast("double"))
    with pytest.raises(quality.ValidationError):
        publish.publish_clean_readings(bad, csv, database="aq_test", database_location=loc)
    assert rows(spark.table("aq_test.clean_air_weather")) == rows(clean)


def test_a_stop_between_the_copies_leaves_both_earlier_ones(spark, scratch, monkeypatch):
    """Made-up readings; writing the CSV copy fails in the second run."""
    def table(value):
        hours = [("A", dt.datetime(2025, 6, 1, h), *[value] * 9) for h in range(3)]
        return spark.createDataFrame(hours, spec.CLEAN_SCHEMA)

    csv, loc = os.path.join(scratch, "csv"), os.path.join(scratch, "warehouse")
    send = lambda df: publish.publish_clean_readings(df, csv, database="stop_test", database_location=loc)
    send(table(900.0))
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_csv", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            send(table(901.0))
    assert rows(spark.table("stop_test.clean_air_weather")) == rows(publish.read_export(spark, csv)) == rows(table(900.0))
    assert rows(send(table(902.0))) == rows(publish.read_export(spark, csv)) == rows(table(902.0))


def test_texts_survive_a_csv_export(spark, scratch):
    texts = ["New\nDelhi", " spaced ", "", None, 'a "quoted" one', "back\\slash\\", '\\"', "a,b", "\r\n", "\t", "NULL"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, city string")
    files.write_csv(df, os.path.join(scratch, "texts"))
    back = files.read_csv(spark, os.path.join(scratch, "texts"), "i int, city string")
    assert [r["city"] for r in back.orderBy("i").collect()] == texts


def test_validate_reports_schema_nulls_and_repeated_keys(spark):
    df = spark.createDataFrame(
        [("A", None, 1.0), ("A", None, 1.0)], "city string, timestamp timestamp_ntz, x double")
    got = {(r["check"], r["subject"]): r["n"] for r in quality.validate_readings(df).collect()}
    assert got == {("schema", "*"): 1, ("no_nulls", "timestamp"): 2, ("unique_key", "*"): 1}
