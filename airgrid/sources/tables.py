"""Reading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables the package reads, each stored as <folder>/<name>.parquet.
TABLES = [
    "locations",
    "place_aliases",
    "feed_payloads",
    "raw_readings",
    "partner_uploads",
    "hourly_readings",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; Parquet keeps pushdown and column pruning."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when it has fewer partitions.

    Used before CPU-heavy per-row work such as parsing text.  A large input
    already has many file splits and passes through unchanged; an input with
    few splits (one large row group, say) is redistributed round-robin so
    every core parses a share.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Rows a task sorts or groups at once (up to 300 MB with all measures), and those worth a task of their own.
TASK_ROWS, LEAST_TASK_ROWS = 100_000, 10_000
# Beyond this many tasks, Spark gathers the rows it deals out in memory instead of writing
# them straight to disk (spark.shuffle.sort.bypassMergeThreshold), so tasks grow first.
DIRECT_TASKS, MOST_TASK_ROWS = 200, 400_000


def deal(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Bring the rows that are equal in ``cols`` together, in tasks that stay small however long the table is.

    ``rows`` is about how many rows ``df`` has.  Left to itself, Spark judges tasks
    by their compressed size, and each then holds a share of memory that grows
    with the table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        min(math.ceil(rows / TASK_ROWS), DIRECT_TASKS),
        min(math.ceil(rows / LEAST_TASK_ROWS), cores),
        math.ceil(rows / MOST_TASK_ROWS),
    )
    return df.repartition(max(1, tasks), *cols)


LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def locations_frame(spark: SparkSession, places: dict[str, tuple[float, float]]) -> DataFrame:
    """A locations table (city, lat, lon) from a mapping of name to coordinates."""
    rows = [(name, float(lat), float(lon)) for name, (lat, lon) in places.items()]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def alias_frame(spark: SparkSession, aliases: dict[str, str]) -> DataFrame:
    """An alias table (alias, city) from a mapping of old name to canonical name."""
    return spark.createDataFrame(list(aliases.items()), "alias string, city string")
