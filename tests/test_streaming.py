"""Streams read their input in several micro-batches and across a restart,
and end with the same rows as the batch jobs."""

import os

from conftest import data_dir
from duck import rows_of
from pyspark.sql import functions as F

from airgrid import jobs
from airgrid.sources.tables import read_table
from airgrid.streaming import feeds as feed_stream
from airgrid.streaming import readings


def split_by(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, one per range."""
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def same(a, b):
    assert rows_of([tuple(r) for r in a.collect()]) == rows_of([tuple(r) for r in b.collect()])


def test_feed_stream_pairs_bodies_across_batches_and_restart(spark, scratch):
    d = data_dir("sf0.001")
    payloads = read_table(spark, d, "feed_payloads")
    parts = split_by(payloads, "fetch_id", 4, os.path.join(scratch, "in"))
    work = os.path.join(scratch, "work")
    staged = os.path.join(scratch, "landing")
    os.makedirs(staged)
    first = sorted(os.listdir(parts))[:2]
    for p in first:
        os.rename(os.path.join(parts, p), os.path.join(staged, p))
    feed_stream.stream_ingest_feeds(spark, staged + "/*/*.parquet", work, max_files=1)
    for p in sorted(os.listdir(parts)):
        os.rename(os.path.join(parts, p), os.path.join(staged, p))
    got = feed_stream.stream_ingest_feeds(spark, staged + "/*/*.parquet", work, max_files=1)
    same(got, jobs.ingest_feeds(spark, d))


def test_latest_readings_stream_matches_batch_dedupe(spark, scratch):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_readings")
    parts = split_by(raw, "_seq", 3, os.path.join(scratch, "in"))
    aliases = read_table(spark, d, "place_aliases")
    got = readings.stream_latest_readings(spark, parts + "/*/*.parquet", aliases,
                                          os.path.join(scratch, "work"), max_files=1)
    same(got, jobs.dedupe_readings(spark, d))


def test_daily_stream_matches_batch_of_on_time_lines(spark, scratch):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_readings")
    parts = split_by(raw, "_seq", 3, os.path.join(scratch, "in"))
    aliases = read_table(spark, d, "place_aliases")
    got = readings.stream_daily_pm25(spark, parts + "/*/*.parquet", aliases,
                                     os.path.join(scratch, "work"), max_files=1)
    from airgrid.operators import cleaning

    parsed = cleaning.parse_readings(raw, aliases, keep=["ingested_at"])
    limit = F.date_add(F.to_date("timestamp"), 3).cast("timestamp_ntz")
    on_time = parsed.where(F.col("ingested_at") < limit).drop("ingested_at")
    want = readings.daily_pm25(cleaning.dedupe_readings(on_time)).select(
        "city", "reading_date", "avg_pm25", "n_readings")
    same(got, want)


def test_replayed_batches_neither_lose_nor_repeat_rows(spark, scratch):
    """A batch id run twice (a restart after a failure) leaves the same output."""
    d = data_dir("sf0.001")
    payloads = read_table(spark, d, "feed_payloads")
    first = payloads.where(F.col("fetch_id") % 2 == 0)
    second = payloads.where(F.col("fetch_id") % 2 == 1)
    out = os.path.join(scratch, "rows")
    handler = feed_stream.FeedPairing(os.path.join(scratch, "state"), out)
    handler(first, 0)
    handler(first, 0)
    handler(second, 1)
    handler(second, 1)
    got = spark.read.parquet(out).select(*feed_stream.feeds.INGEST_COLUMNS)
    same(got, jobs.ingest_feeds(spark, d))

    raw = read_table(spark, d, "raw_readings")
    aliases = read_table(spark, d, "place_aliases")
    latest = readings.LatestReadings(aliases, os.path.join(scratch, "latest"))
    early, late = raw.where(F.col("_seq") <= 1200), raw.where(F.col("_seq") > 1200)
    latest(early, 0)
    latest(late, 1)
    latest(late, 1)
    same(latest.state(spark), jobs.dedupe_readings(spark, d))


def test_daily_means_ignore_lines_landing_after_the_limit(spark, scratch):
    """Made-up lines for the test: two on-time lines of one day, a late
    correction landing 3 days after the day, and a line of a later day."""
    import datetime as dt

    from airgrid import spec

    day = dt.datetime(2025, 6, 1, 10, 0)
    rows = [
        (1, "f", day, "Alpha", "2025-06-01T10:00", "10"),
        (2, "f", dt.datetime(2025, 6, 3, 23, 59), "Alpha", "2025-06-01T11:00", "20"),
        (3, "f", dt.datetime(2025, 6, 4, 0, 0), "Alpha", "2025-06-01T10:00", "99"),
        (4, "f", dt.datetime(2025, 6, 9, 0, 0), "Alpha", "2025-06-08T10:00", "5"),
    ]
    cols = "_seq bigint, source_file string, ingested_at timestamp_ntz, city string, timestamp string"
    measures = ", ".join(f"{m} string" for m in spec.MEASURES)
    data = [(*r[:5], *[r[5] if m == "pm2_5" else "1" for m in spec.MEASURES]) for r in rows]
    raw = spark.createDataFrame(data, f"{cols}, {measures}")
    aliases = spark.createDataFrame([], "alias string, city string")
    handler = readings.DailyPm25(aliases, os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    handler(raw.where("_seq = 1"), 0)
    # An open day shows its mean so far and takes the lines of a later run.
    assert [(r["avg_pm25"], r["n_readings"]) for r in handler.result(spark).collect()] == [(10.0, 1)]
    handler = readings.DailyPm25(aliases, os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    handler(raw.where("_seq = 2"), 0)
    assert [(r["avg_pm25"], r["n_readings"]) for r in handler.result(spark).collect()] == [(15.0, 2)]
    # The late line is ignored and, landing 3 days after the day, closes it.
    handler(raw.where("_seq = 3"), 1)
    closed = {(r["reading_date"], r["avg_pm25"], r["n_readings"]) for r in handler.result(spark).collect()}
    assert closed == {(dt.date(2025, 6, 1), 15.0, 2)}
    handler(raw.where("_seq = 4"), 2)
    assert handler.result(spark).count() == 2
