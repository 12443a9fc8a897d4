"""Continuous upkeep of current readings and daily PM2.5 from landed lines.

State lives in two date-partitioned tables under a work folder:

* ``contents``: every distinct content (place, hour, nine measures) seen,
  with the ``_seq`` of its first arrival;
* ``current``: per (place, hour) the content whose first arrival is latest,
  the same winner as batch deduplication.

Each micro-batch merges its contents into the dates it touches (keeping the
smallest ``_seq`` per content) and recomputes those dates' winners.  Both
merges are idempotent, so a replayed batch leaves the state unchanged, and a
stop while writing leaves the state before the batch.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec
from airgrid.operators import cleaning
from airgrid.sources.versions import current_table, replace_table
from airgrid.streaming.common import file_stream, run_available

DATE = "reading_date"
CONTENT_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in spec.MEASURES]
    + [T.StructField("_seq", T.LongType()), T.StructField(DATE, T.DateType())]
)
CURRENT_COLUMNS = ["city", "timestamp"] + spec.MEASURES + ["_seq"]


class LatestReadings:
    """``foreachBatch`` handler keeping the current reading per (place, hour)."""

    def __init__(self, aliases: DataFrame, state_dir: str, on_time_days: int | None = None):
        self.aliases = aliases
        self.contents = os.path.join(state_dir, "contents")
        self.current = os.path.join(state_dir, "current")
        self.on_time_days = on_time_days

    def typed(self, batch: DataFrame) -> DataFrame:
        """Usable typed rows of a batch; with ``on_time_days``, only lines that
        landed before their reading date plus that many days."""
        keep = ["ingested_at"] if self.on_time_days is not None else []
        rows = cleaning.usable(cleaning.parse_readings(batch, self.aliases, keep=keep))
        if self.on_time_days is not None:
            limit = F.date_add(F.to_date("timestamp"), self.on_time_days).cast("timestamp_ntz")
            rows = rows.where(F.col("ingested_at") < limit).drop("ingested_at")
        return rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = cleaning.drop_exact_duplicates(self.typed(batch)).drop("_copies")
        fresh = fresh.withColumn(DATE, F.to_date("timestamp"))
        dates = fresh.select(DATE).distinct()
        old = current_table(spark, self.contents, CONTENT_SCHEMA, DATE).join(dates, DATE, "left_semi")
        merged = (
            old.unionByName(fresh)
            .groupBy("city", "timestamp", *spec.MEASURES, DATE)
            .agg(F.min("_seq").alias("_seq"))
        )
        merged = replace_table(merged, self.contents, DATE)
        winners = cleaning.keep_last(merged.drop(DATE)).drop("_contents")
        replace_table(winners.withColumn(DATE, F.to_date("timestamp")), self.current, DATE)

    def state(self, spark: SparkSession) -> DataFrame:
        return current_table(spark, self.current, CONTENT_SCHEMA, DATE).select(*CURRENT_COLUMNS)


def _raw_schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).schema


def stream_latest_readings(spark: SparkSession, source: str, aliases: DataFrame, work_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Run the stream over every landed line available at ``source`` and return
    the current-state table."""
    handler = LatestReadings(aliases, os.path.join(work_dir, "state"))
    stream = file_stream(spark, source, _raw_schema(spark, source), max_files)
    run_available(stream, handler, os.path.join(work_dir, "checkpoint"))
    return handler.state(spark)


ON_TIME_DAYS = 3
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("avg_pm25", T.DoubleType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField(DATE, T.DateType()),
    ]
)


def daily_pm25(current: DataFrame) -> DataFrame:
    """Mean PM2.5 and reading count per place and date of a current-state table."""
    return current.groupBy("city", F.to_date("timestamp").alias(DATE)).agg(
        F.avg("pm2_5").alias("avg_pm25"), F.count(F.lit(1)).alias("n_readings")
    )


class DailyPm25(LatestReadings):
    """Current on-time readings plus daily means emitted once a day closes.

    A day closes when a line landed at or after its date plus
    ``ON_TIME_DAYS`` days has been seen: no later line can still count for
    it, because landing times grow with arrival order.  Closed days are
    written once to the output, partitioned by date; days still open are
    computed from the current readings whenever the result is read.
    """

    def __init__(self, aliases: DataFrame, state_dir: str, output_dir: str):
        super().__init__(aliases, state_dir, ON_TIME_DAYS)
        self.output = output_dir
        self.clock = os.path.join(state_dir, "clock")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        seen = batch.agg(F.max("ingested_at").alias("t")).first()["t"]
        previous = current_table(spark, self.clock, "t timestamp_ntz").agg(F.max("t")).first()[0]
        clock = max([t for t in (seen, previous) if t is not None], default=None)
        if clock is None:
            return
        replace_table(spark.createDataFrame([(clock,)], "t timestamp_ntz"), self.clock)
        self.emit(spark, clock.date() - datetime.timedelta(days=ON_TIME_DAYS))

    def unwritten(self, spark: SparkSession) -> DataFrame:
        """Current readings of the days that the output doesn't have yet."""
        done = current_table(spark, self.output, DAILY_SCHEMA, DATE).select(DATE).distinct()
        return current_table(spark, self.current, CONTENT_SCHEMA, DATE).join(done, DATE, "left_anti")

    def emit(self, spark: SparkSession, last_closed: datetime.date) -> None:
        """Write the daily rows of closed days not yet written."""
        days = self.unwritten(spark).where(F.col(DATE) <= F.lit(last_closed))
        replace_table(daily_pm25(days.drop(DATE)), self.output, DATE)

    def result(self, spark: SparkSession) -> DataFrame:
        """The final rows of closed days and, so far, those of open days."""
        columns = ["city", DATE, "avg_pm25", "n_readings"]
        closed = current_table(spark, self.output, DAILY_SCHEMA, DATE).select(*columns)
        return closed.unionByName(daily_pm25(self.unwritten(spark).drop(DATE)).select(*columns))


def stream_daily_pm25(spark: SparkSession, source: str, aliases: DataFrame, work_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Daily mean PM2.5 of on-time lines.  Days still open have their mean so
    far and stay open for lines that a later run brings."""
    handler = DailyPm25(aliases, os.path.join(work_dir, "state"),
                        os.path.join(work_dir, "daily_pm25"))
    stream = file_stream(spark, source, _raw_schema(spark, source), max_files)
    run_available(stream, handler, os.path.join(work_dir, "checkpoint"))
    return handler.result(spark)


STREAM_DAILY_PM25_SQL = f"""
WITH p AS ({cleaning.parse_sql(
    "raw_readings", "_seq, ingested_at")}),
on_time AS (SELECT * FROM p WHERE city IS NOT NULL AND timestamp IS NOT NULL
            AND ingested_at < CAST(timestamp AS DATE) + INTERVAL 3 DAY),
firsts AS (SELECT city, timestamp, {", ".join(spec.MEASURES)}, min(_seq) AS _seq
           FROM on_time GROUP BY ALL),
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, timestamp
                                                   ORDER BY _seq DESC) AS rk FROM firsts)
       WHERE rk = 1)
SELECT city, CAST(timestamp AS DATE) AS reading_date, avg(pm2_5) AS avg_pm25,
       count(*)::BIGINT AS n_readings
FROM dd GROUP BY 1, 2
"""
