"""The end-to-end refresh: feed bodies to raw readings to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec
from airgrid.functions import parse_timestamp
from airgrid.operators import cleaning
from airgrid.plans.clean import CleaningRun, clean_sql, run_cleaning, validated
from airgrid.sources import feeds, files

LANDED_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("city", T.StringType()),
     T.StructField("timestamp", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in spec.MEASURES]
    + [T.StructField("_wpos", T.IntegerType()), T.StructField("_apos", T.IntegerType())]
)


def land_feed_readings(payloads: DataFrame, raw_csv_path: str) -> DataFrame:
    """Ingest feed bodies and replace the raw readings CSV; returns the landed rows.

    Reading the CSV back cuts the lineage, so the JSON is parsed once.
    """
    rows = feeds.ingest_feeds(feeds.parse_bodies(payloads), keep_positions=True)
    files.write_csv(rows, raw_csv_path)
    return files.read_csv(payloads.sparkSession, raw_csv_path, LANDED_SCHEMA)


def arrival_order(landed: DataFrame):
    """Arrival order (run, weather position, air position) as one column.

    Packed into a single non-negative long when the measured maxima fit in
    63 bits, which keeps deduplication a hash aggregation; otherwise a
    struct, which orders the same way but aggregates by sorting.
    """
    top = landed.agg(F.max("run_id"), F.min("run_id"), F.max("_wpos"), F.max("_apos")).first()
    run_max, run_min, w_max, a_max = (int(v) if v is not None else 0 for v in top)
    w_bits, a_bits = max(w_max, 1).bit_length(), max(a_max, 1).bit_length()
    if run_min >= 0 and run_max.bit_length() + w_bits + a_bits <= 63:
        return (
            F.shiftleft(F.col("run_id"), w_bits + a_bits)
            + F.shiftleft(F.col("_wpos").cast("long"), a_bits)
            + F.col("_apos").cast("long")
        )
    return F.struct("run_id", "_wpos", "_apos")


def refresh_run(payloads: DataFrame, aliases: DataFrame, raw_csv_path: str,
                median: str = "exact") -> CleaningRun:
    """Clean the landed feed rows in arrival order (run, weather position, air position)."""
    landed = land_feed_readings(payloads, raw_csv_path)
    typed = landed.select(
        arrival_order(landed).alias("_ord"),
        F.col("city"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        *[F.col(m) for m in spec.MEASURES],
    )
    typed = cleaning.canonical_city(typed, aliases)
    return run_cleaning(typed, "_ord", median)


def refresh_from_feeds(payloads: DataFrame, aliases: DataFrame, raw_csv_path: str) -> DataFrame:
    """The validated clean hourly table the feed bodies define; raises on a
    failed validation, publishing nothing."""
    return validated(refresh_run(payloads, aliases, raw_csv_path))


# DuckDB statement of the refresh; positions stay below 10^4 in a feed body,
# which the single-number arrival order of this test statement relies on.
REFRESH_FROM_FEEDS_SQL = clean_sql(f"""
SELECT w.run_id * 100000000 + w.position * 10000 + a.position AS _ord,
       coalesce(pa.city, canon) AS city, {cleaning._ts_sql("w.time")}::TIMESTAMP AS timestamp,
       {", ".join(f"w.{m}" for m in spec.WEATHER_MEASURES)}, {", ".join(f"a.{m}" for m in spec.AIR_MEASURES)}
FROM (SELECT *, {cleaning._canon_sql("city")} AS canon FROM ({feeds.WEATHER_HOURS_SQL})) w
JOIN ({feeds.AIR_HOURS_SQL}) a ON a.run_id = w.run_id AND a.city = w.city AND a.time = w.time
LEFT JOIN place_aliases pa ON pa.alias = w.canon
""")
