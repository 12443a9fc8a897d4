"""Continuous ingest of feed bodies as they arrive.

Bodies of one run and place may arrive in different micro-batches.  Each
batch pairs its bodies with those still waiting from earlier batches; a
pair whose two feeds are both in is ingested and leaves the waiting set,
the rest wait.  The waiting set of batch ``b`` is written under its own
version, so batch ``b`` always reads version ``b - 1`` and a replayed batch
rewrites exactly what it wrote before.  Ingested rows are written per batch
id, so a replay overwrites its own rows instead of adding them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources import feeds
from airgrid.streaming.common import file_stream, read_or_empty, run_available

_BODY_COLUMNS = [f.name for f in feeds.PAYLOAD_SCHEMA.fields]


class FeedPairing:
    """``foreachBatch`` handler pairing weather and air bodies of a run and place."""

    def __init__(self, state_dir: str, output_dir: str):
        self.waiting = os.path.join(state_dir, "waiting")
        self.output = output_dir

    def _waiting(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], feeds.PAYLOAD_SCHEMA)
        return read_or_empty(spark, f"{self.waiting}/v={batch_id - 1}", feeds.PAYLOAD_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bodies = batch.select(*_BODY_COLUMNS).unionByName(self._waiting(spark, batch_id))
        complete = (
            bodies.where(F.col("feed").isin(*feeds.spec.FEEDS))
            .groupBy("run_id", "city")
            .agg(F.count_distinct("feed").alias("_feeds"))
            .where(F.col("_feeds") == len(feeds.spec.FEEDS))
            .select("run_id", "city")
        )
        ready = bodies.join(complete, ["run_id", "city"], "left_semi")
        rows = feeds.ingest_feeds(feeds.parse_bodies(ready))
        rows.write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}")
        still = bodies.join(complete, ["run_id", "city"], "left_anti")
        still.write.mode("overwrite").parquet(f"{self.waiting}/v={batch_id}")


def stream_ingest_feeds(spark: SparkSession, source: str, work_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Ingest every feed body available at ``source``; returns all rows emitted.

    ``work_dir`` holds the stream checkpoint, the waiting bodies and the
    appended raw readings; rerunning with the same ``work_dir`` resumes.
    """
    output = os.path.join(work_dir, "raw_readings")
    handler = FeedPairing(os.path.join(work_dir, "state"), output)
    stream = file_stream(spark, source, feeds.PAYLOAD_SCHEMA, max_files)
    run_available(stream, handler, os.path.join(work_dir, "checkpoint"))
    schema = feeds.ingest_feeds(feeds.parse_bodies(spark.createDataFrame([], feeds.PAYLOAD_SCHEMA))).schema
    return read_or_empty(spark, output, schema).select(*feeds.INGEST_COLUMNS)
