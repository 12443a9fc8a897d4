"""Shared pieces of the streaming jobs: sources and runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream over Parquet files at ``path`` (a folder, a glob, or one file).

    A single file is read through a glob that matches only that file, since
    a file source needs a folder or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input each batch id covered, so a restart
    replays an unfinished batch with the same id and the same rows.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty one of ``schema`` when nothing was written yet.

    Only a missing path counts as that: a damaged table raises."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
