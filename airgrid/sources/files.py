"""CSV, JDBC and catalog sinks for the clean hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Values are quoted as in RFC 4180, so texts keep their line breaks, quotes and spaces.
CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# How the reader marks missing values for itself; any text but the empty one will do.
MISSING = "\0"
# A quoted line break keeps a file from being split, so files stay small enough for one task each.
CSV_FILE_ROWS = 1_000_000


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV export with one header line per file; all text unless a schema is given.

    Texts come back as ``write_csv`` got them, line breaks, outer spaces and the
    difference between empty and missing included.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue=MISSING)
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV export (one header line per part file)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Replace a database table, inserting in batches of ``batch_size`` rows."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Full scan of a database table, split over ``partitions`` range reads when a
    numeric ``partition_column`` is given."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def point_table(spark: SparkSession, database: str, table: str, schema: StructType, folder: str) -> str:
    """Let the catalog's ``database.table`` show the Parquet files in ``folder``.

    The files must be complete.  Only the table's entry changes, in one step, so
    readers see either the old rows or the new ones.
    """
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)
    return name
