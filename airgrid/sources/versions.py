"""Tables that are replaced safely: readers see the old rows until the new ones are complete.

Every write goes to a new folder.  Only after it has finished, and passed its
check, is a line added to the table's log; readers take what the log names
last.  A stop before that leaves the table as it was.  A table may be kept in
parts by date, and then a write replaces only the dates that it holds.

    <path>/data/version=<number>-<id>/...   rows, by date if the table is kept so
    <path>/log                              which folder holds which part

Older versions stay readable until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, part string, folder string"
WHOLE = "*"  # the only part of a table that is not kept by date
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _newest(spark: SparkSession, path: str) -> dict[str, Row]:
    """The last (number, folder) of each part; nothing for a table never written.

    Only a missing log counts as that: a damaged one raises.
    """
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    rows = log.groupBy("part").agg(F.max(F.struct("number", "folder")).alias("last")).collect()
    return {r["part"]: r["last"] for r in rows}


def new_folder(spark: SparkSession, path: str) -> tuple[int, str]:
    """The number of the next version of the table at ``path`` and a folder name for it."""
    number = max((last["number"] for last in _newest(spark, path).values()), default=0) + 1
    return number, f"version={number:09d}-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, path: str, number: int, folder: str, parts: list[str] | None = None) -> None:
    """Let the log name a complete version as current, for ``parts`` of the table or all of it."""
    lines = spark.createDataFrame([(number, p, folder) for p in parts or [WHOLE]], LOG_SCHEMA)
    lines.coalesce(1).write.mode("append").parquet(f"{path}/log")


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the current version of a table lies that is always replaced as a whole."""
    return f"{path}/data/{_newest(spark, path)[WHOLE]['folder']}"


def replace_table(df: DataFrame, path: str, by: str | None = None,
                  check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df``, or only the dates in ``df`` when kept ``by`` date.

    ``check`` gets the written rows and raises to leave the table as it was.
    Returns the rows just written.  ``df`` may read the table it replaces.
    """
    spark = df.sparkSession
    number, folder = new_folder(spark, path)
    target = f"{path}/data/{folder}"
    if by:
        # Rows are gathered by date first, so that each date gets few files.
        df.hint("rebalance", by).write.partitionBy(by).parquet(target)
    else:
        df.write.parquet(target)
    written = spark.read.schema(df.schema).parquet(target).select(*df.columns)
    if check:
        check(written)
    parts = [WHOLE]
    if by:
        dates = written.select(F.coalesce(F.col(by).cast("string"), F.lit(NO_DATE)).alias("part"))
        parts = [r["part"] for r in dates.distinct().collect()]
    if parts:
        make_current(spark, path, number, folder, parts)
    return written


def current_table(spark: SparkSession, path: str, schema, by: str | None = None) -> DataFrame:
    """The table at ``path`` as last replaced, or an empty one of ``schema``."""
    newest = _newest(spark, path)
    if not newest:
        return spark.createDataFrame([], schema)
    base = f"{path}/data"
    folders = [f"{base}/{last['folder']}" + (f"/{by}={part}" if by else "") for part, last in sorted(newest.items())]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).drop("version")
