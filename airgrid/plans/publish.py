"""Publishing the clean table and merging fresh batches into a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec
from airgrid.operators.quality import assert_valid
from airgrid.sources import files
from airgrid.sources.scratch import materialize
from airgrid.sources.versions import current_folder, current_table, make_current, new_folder, replace_table

DATABASE = "airgrid"
TABLE = "clean_air_weather"


def publish_clean_readings(
    clean: DataFrame,
    csv_path: str,
    database: str = DATABASE,
    table: str = TABLE,
    database_location: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = TABLE,
    jdbc_properties: dict | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Validate the clean table, then replace its catalog, CSV and database copies.

    The catalog and CSV copies are written to new folders first, and only when
    both are complete does either show the new rows.  So a violation or a stop
    while writing leaves both earlier copies in place.  ``read_export`` reads
    the CSV copy.  The database copy is written when ``jdbc_url`` is given,
    before the others change.
    """
    clean = materialize(clean.select(*spec.CLEAN_COLUMNS))
    assert_valid(clean)
    spark = clean.sparkSession
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    home = database_location or spark.catalog.getDatabase(database).locationUri
    number, version = new_folder(spark, csv_path)
    rows = f"{home.rstrip('/')}/{table}/{version}"
    clean.write.parquet(rows)
    files.write_csv(clean, f"{csv_path}/data/{version}")
    if jdbc_url:
        files.write_jdbc(clean, jdbc_url, jdbc_table, batch_size, jdbc_properties)
    name = files.point_table(spark, database, table, clean.schema, rows)
    make_current(spark, csv_path, number, version)
    return spark.table(name)


def read_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """The CSV copy as last published."""
    return files.read_csv(spark, current_folder(spark, csv_path), spec.CLEAN_SCHEMA)


PARTITION = "reading_date"
DATED_SCHEMA = T.StructType([*spec.CLEAN_SCHEMA.fields, T.StructField(PARTITION, T.DateType())])


def write_by_date(hourly: DataFrame, path: str) -> None:
    """Write an hourly table kept by reading date, replacing the dates it holds."""
    replace_table(hourly.select(*spec.CLEAN_COLUMNS, F.to_date(spec.TIME).alias(PARTITION)), path, PARTITION)


def merge_by_key(new: DataFrame, path: str, keys: list[str] | None = None) -> DataFrame:
    """Upsert ``new`` into the table kept by date at ``path``; new rows win.

    Only the dates that ``new`` touches are read and rewritten.  Merging the
    same batch again leaves the table unchanged.
    """
    keys = keys or [spec.KEY, spec.TIME]
    spark = new.sparkSession
    incoming = new.select(*spec.CLEAN_COLUMNS).withColumn(PARTITION, F.to_date(spec.TIME))
    current = current_table(spark, path, DATED_SCHEMA, PARTITION)
    touched = current.join(incoming.select(PARTITION).distinct(), PARTITION, "left_semi")
    # Copies of one key in the published table collapse to one row.
    kept = touched.join(incoming.select(*keys), keys, "left_anti").dropDuplicates(keys)
    replace_table(kept.unionByName(incoming), path, PARTITION)
    return current_table(spark, path, DATED_SCHEMA, PARTITION).select(*spec.CLEAN_COLUMNS)


def upsert_sql(new_rows_sql: str) -> str:
    """DuckDB statement of merging ``new_rows_sql`` into ``hourly_readings``."""
    return f"""
WITH n AS ({new_rows_sql})
SELECT * FROM n
UNION ALL
SELECT h.* FROM hourly_readings h ANTI JOIN n USING (city, timestamp)
"""
