"""Alerts on dangerous fine-particle levels, raised and ended while lines land.

Two tables lie under a work folder:

* ``alerts``: one row per alert, kept by the date on which it was raised.  A row
  is written as soon as its alert is raised, and again when it changes.
* ``places``: what the next batch must know of each place (its last counted
  reading and its open alert), and how far the clock has come.

A batch writes the alerts first and the places last, together with its number.
So a batch that a restart repeats is either skipped, or done again from the same
state with the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.operators import cleaning
from airgrid.sources.scratch import materialize
from airgrid.sources.versions import current_table, replace_table
from airgrid.streaming.common import file_stream, run_available

RAISE_ABOVE = 120.0
CLEAR_AT = 90.0
SILENT_HOURS = 24

DATE = "raised_on"
ALERT_COLUMNS = ["city", "raised_at", "cleared_at", "status", "peak_pm2_5"]
ALERTS_SCHEMA = (
    f"city string, raised_at timestamp_ntz, cleared_at timestamp_ntz, status string, peak_pm2_5 double, {DATE} date"
)
# The row without a city holds the clock.
PLACES_SCHEMA = "city string, timestamp timestamp_ntz, clock timestamp_ntz, raised_at timestamp_ntz, peak double, batch long"


def with_clock(lines: DataFrame, start) -> DataFrame:
    """Add ``clock``: the latest landing time of all lines up to each, in order of ``_seq``.

    Lines are dealt into ranges, and each range starts from the latest time of
    those before it.
    """
    dealt = materialize(lines.repartitionByRange("_seq").withColumn("_range", F.spark_partition_id()), "alert-lines")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over the ranges, not the lines
    latest = dealt.groupBy("_range").agg(F.max("ingested_at").alias("_top")).select("_range", F.max("_top").over(earlier).alias("_before"))
    so_far = F.max("ingested_at").over(Window.partitionBy("_range").orderBy("_seq"))
    clock = F.greatest(so_far, F.col("_before"), F.lit(start).cast("timestamp_ntz"))
    return dealt.join(F.broadcast(latest), "_range").withColumn("clock", clock).drop("_range", "_before")


class PollutionAlerts:
    """``foreachBatch`` handler that raises, clears and silences alerts per place."""

    def __init__(self, aliases: DataFrame, work_dir: str, raise_above: float = RAISE_ABOVE, clear_at: float = CLEAR_AT,
                 silent_hours: int = SILENT_HOURS):
        self.aliases = aliases
        self.alerts = os.path.join(work_dir, "alerts")
        self.places = os.path.join(work_dir, "places")
        self.raise_above, self.clear_at, self.silent_hours = raise_above, clear_at, silent_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        places = current_table(spark, self.places, PLACES_SCHEMA)
        last = places.where("city IS NULL").first()
        if last and last["batch"] >= batch_id:
            return
        lines = cleaning.parse_readings(batch, self.aliases, keep=["ingested_at"])
        lines = with_clock(lines.select("_seq", "city", "timestamp", "ingested_at", "pm2_5"), last and last["clock"])
        clock = lines.agg(F.max("clock")).first()[0] or (last and last["clock"])

        found = materialize(self.episodes(places.where("city IS NOT NULL"), lines, clock), "alert-episodes")
        changed = found.where("raised_at IS NOT NULL").select(*ALERT_COLUMNS, F.to_date("raised_at").alias(DATE))
        old = current_table(spark, self.alerts, ALERTS_SCHEMA, DATE).join(changed.select(DATE).distinct(), DATE, "left_semi")
        kept = old.join(changed, ["city", "raised_at"], "left_anti").select(*changed.columns)
        replace_table(kept.unionByName(changed), self.alerts, DATE)

        is_open = F.col("status") == "open"
        state = found.where("newest").select(
            "city", "timestamp", "clock", F.when(is_open, F.col("raised_at")).alias("raised_at"),
            F.when(is_open, F.col("peak_pm2_5")).alias("peak"), F.lit(batch_id).cast("long").alias("batch"),
        )
        now = spark.createDataFrame([(None, None, clock, None, None, batch_id)], PLACES_SCHEMA)
        replace_table(state.unionByName(now), self.places)

    def episodes(self, places: DataFrame, lines: DataFrame, clock) -> DataFrame:
        """Each place's alerts and the calm between them; ``newest`` marks where the place stands now."""
        seeds = places.select(
            "city", F.lit(-1).cast("long").alias("_seq"), "timestamp", "clock", F.col("peak").alias("pm2_5"), "raised_at",
            F.lit(True).alias("seed"),
        )
        rows = lines.where("city IS NOT NULL AND pm2_5 >= 0 AND timestamp <= ingested_at").select(
            "city", "_seq", "timestamp", "clock", "pm2_5", F.lit(None).cast("timestamp_ntz").alias("raised_at"), F.lit(False).alias("seed"),
        )
        place = Window.partitionBy("city").orderBy(F.desc("seed"), "_seq")
        newer = F.col("timestamp") > F.max("timestamp").over(place.rowsBetween(Window.unboundedPreceding, -1))
        counted = seeds.unionByName(rows).withColumn("counts", F.coalesce(newer, F.lit(True))).where("counts")

        limit = F.expr(f"INTERVAL {self.silent_hours} HOURS")
        gap = F.coalesce(F.col("clock") > F.lag("clock").over(place) + limit, F.lit(False))
        spell = counted.withColumn("spell", F.sum(gap.cast("int")).over(place))
        within = Window.partitionBy("city", "spell").orderBy(F.desc("seed"), "_seq")
        signal = F.when(F.col("seed"), F.col("raised_at").isNotNull())
        signal = signal.when(F.col("pm2_5") > self.raise_above, True).when(F.col("pm2_5") <= self.clear_at, False)
        state = spell.withColumn("on", F.coalesce(F.last(signal, True).over(within), F.lit(False)))
        state = state.withColumn("was_on", F.coalesce(F.lag("on").over(within), F.lit(False)))
        # An episode starts where an alert is raised, and where calm follows a silence or an end.
        starts = (F.col("on") & ~F.col("was_on")) | (~F.col("on") & F.lag("on").over(within).isNull())
        numbered = state.withColumn("episode", F.sum(starts.cast("int")).over(place))

        ended = F.max(F.when(~F.col("on") & F.col("was_on"), F.col("timestamp")))
        grouped = numbered.groupBy("city", "episode", "spell").agg(
            F.coalesce(F.max("raised_at"), F.min(F.when(F.col("on"), F.col("timestamp")))).alias("raised_at"),
            ended.alias("cleared_at"),
            F.max(F.when(F.col("on"), F.col("pm2_5"))).alias("peak_pm2_5"),
            F.max("timestamp").alias("timestamp"),
            F.max("clock").alias("clock"),
        )
        newest = F.col("episode") == F.max("episode").over(Window.partitionBy("city"))
        over = (F.col("spell") < F.max("spell").over(Window.partitionBy("city"))) | (F.lit(clock).cast("timestamp_ntz") > F.col("clock") + limit)
        status = F.when(F.col("cleared_at").isNotNull(), "cleared").when(over, "silent").otherwise("open")
        return grouped.select("*", newest.alias("newest"), F.when(F.col("raised_at").isNotNull(), status).alias("status"))

    def result(self, spark: SparkSession) -> DataFrame:
        return current_table(spark, self.alerts, ALERTS_SCHEMA, DATE).select(*ALERT_COLUMNS)


def stream_pollution_alerts(spark: SparkSession, source: str, aliases: DataFrame, work_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Run the alerts over every landed line available at ``source``; one row per alert so far.

    A reading above ``RAISE_ABOVE`` raises an alert, one at or below ``CLEAR_AT``
    clears it.  A place that sends nothing newer for ``SILENT_HOURS``, by the
    landing times of all lines, ends its alert as silent.
    """
    handler = PollutionAlerts(aliases, os.path.join(work_dir, "state"))
    stream = file_stream(spark, source, spark.read.parquet(source).schema, max_files)
    run_available(stream, handler, os.path.join(work_dir, "checkpoint"))
    return handler.result(spark)
