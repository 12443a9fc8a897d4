"""Cleaning the landing table and partner exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators import cleaning
from airgrid.plans.clean import CleaningRun, clean_sql, run_cleaning, validated
from airgrid.sources.versions import replace_table


def stage_raw_sources(raw: DataFrame, partner: DataFrame, path: str | None = None) -> DataFrame:
    """One staging table of untouched text; replaces the table at ``path`` if given."""
    staged = cleaning.stage_raw_sources(raw, partner)
    if path is None:
        return staged
    return replace_table(staged, path)


def arrival_order(staged: DataFrame) -> DataFrame:
    """Add ``_ord``: every raw line by seq, then every partner line by seq.

    A single long order keeps deduplication a hash aggregation; partner
    sequence numbers are shifted past the largest raw one, which costs one
    small aggregate.
    """
    bounds = staged.agg(
        F.max(F.when(F.col("source") == "raw", F.col("seq"))).alias("raw_max"),
        F.min(F.when(F.col("source") == "partner", F.col("seq"))).alias("partner_min"),
    ).first()
    raw_max = bounds["raw_max"] if bounds["raw_max"] is not None else 0
    partner_min = bounds["partner_min"] if bounds["partner_min"] is not None else 0
    shift = raw_max + 1 - partner_min
    return staged.withColumn(
        "_ord",
        F.when(F.col("source") == "raw", F.col("seq")).otherwise(F.col("seq") + F.lit(shift)),
    )


def clean_all_sources_run(raw: DataFrame, partner: DataFrame, aliases: DataFrame,
                          staging_path: str | None = None, median: str = "exact") -> CleaningRun:
    staged = arrival_order(stage_raw_sources(raw, partner, staging_path))
    parsed = cleaning.parse_readings(staged, aliases, seq="_ord")
    return run_cleaning(parsed, "_ord", median)


def clean_all_sources(raw: DataFrame, partner: DataFrame, aliases: DataFrame,
                      staging_path: str | None = None) -> DataFrame:
    """One validated clean hourly series per place from both sources; raises
    when the result breaks the table's rules."""
    return validated(clean_all_sources_run(raw, partner, aliases, staging_path))


CLEAN_ALL_SOURCES_SQL = clean_sql(
    cleaning.parse_sql(
        "(SELECT *, CASE WHEN source = 'raw' THEN seq ELSE seq + "
        "(SELECT coalesce(max(_seq), 0) FROM raw_readings) + 1 - "
        "(SELECT coalesce(min(line_no), 0) FROM partner_uploads) END AS _ord "
        f"FROM ({cleaning.STAGE_RAW_SOURCES_SQL}))",
        "_ord",
    )
)
