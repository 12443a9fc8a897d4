"""Runnable jobs: each takes a Spark session and a folder of landed tables.

Every function reads the tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns the job's result as a DataFrame.
Jobs that publish or stream also write their tables under the session's
shared checkpoint folder and return what they wrote.  Those that can go on
after a stop take the ``work_dir`` of the earlier run; by default they start
anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators import (
    agreement,
    air_index,
    analytics,
    cleaning,
    forecast,
    history,
    measures,
    neighbours,
    patterns,
    pollution,
    quality,
    quantiles,
    similar,
    summaries,
    timeseries,
)
from airgrid.plans import clean as cleaning_plan
from airgrid.sources import feeds
from airgrid.sources.scratch import checkpoint_root, materialize, scratch_folder
from airgrid.sources.tables import TABLES, read_table
from airgrid.sources.versions import replace_table


def _hourly(spark, d):
    return read_table(spark, d, "hourly_readings")


def _raw(spark, d):
    return read_table(spark, d, "raw_readings")


def _aliases(spark, d):
    return read_table(spark, d, "place_aliases")


def _parsed(spark, d, keep=None):
    return cleaning.parse_readings(_raw(spark, d), _aliases(spark, d), keep=keep)


def kept_table(spark: SparkSession, name: str) -> str:
    """Where the jobs keep the table ``name``, which each run replaces."""
    return f"{checkpoint_root(spark)}/airgrid/tables/{name}"


# Analyses of the hourly table.

def avg_pm25_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_pm25_by_city(_hourly(spark, tables_dir))


def weekday_vs_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekday_vs_weekend(_hourly(spark, tables_dir))


def day_vs_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.day_vs_night(_hourly(spark, tables_dir))


def temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.temperature_extremes(_hourly(spark, tables_dir))


def rush_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rush_hour_profile(_hourly(spark, tables_dir))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.volatility_ranking(_hourly(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.coverage(_hourly(spark, tables_dir))


def rainy_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rainy_hours(_hourly(spark, tables_dir))


def rain_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rain_intensity(_hourly(spark, tables_dir))


def worst_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.worst_day(_hourly(spark, tables_dir))


# Dashboard measures.

def heat_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.with_heat_index(_hourly(spark, tables_dir))


def heat_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.with_heat_stress(_hourly(spark, tables_dir))


def heat_stress_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.heat_stress_hours(_hourly(spark, tables_dir))


def pollutant_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.pollutant_long(_hourly(spark, tables_dir))


def pollutant_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.pollutant_kpis(_hourly(spark, tables_dir))


def pollutant_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.pollutant_trend(_hourly(spark, tables_dir))


def peak_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.peak_by_city(_hourly(spark, tables_dir))


def factor_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.factor_split(_hourly(spark, tables_dir))


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.hotspots(_hourly(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def aqi_category_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollution.aqi_category_hours(_hourly(spark, tables_dir))


def pollution_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollution.pollution_spikes(_hourly(spark, tables_dir))


def weather_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollution.weather_drivers(_hourly(spark, tables_dir))


# Series operators on the hourly table.

def interpolate_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.interpolate_by_position(_hourly(spark, tables_dir))


def fill_global_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.fill_global_median(_hourly(spark, tables_dir))


def hourly_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.hourly_spine(_hourly(spark, tables_dir))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.missing_hours(_hourly(spark, tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.gap_report(_hourly(spark, tables_dir))


def fill_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.fill_missing_hours(_hourly(spark, tables_dir))


def describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.describe_measures(_hourly(spark, tables_dir))


def approx_global_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.approx_global_median(_hourly(spark, tables_dir))


def approx_quartiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.approx_quartiles_by(_hourly(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_readings(_hourly(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.preview_rows(_hourly(spark, tables_dir))


# Landed raw lines.

def normalize_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_city_names(_raw(spark, tables_dir), _aliases(spark, tables_dir))


def parse_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def quarantine_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows, written to their own table and read back."""
    rows = cleaning.quarantine_raw_rows(_raw(spark, tables_dir), _aliases(spark, tables_dir))
    return replace_table(rows, kept_table(spark, "quarantine"))


def reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reading_versions(_parsed(spark, tables_dir, keep=["ingested_at"]))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_readings(_parsed(spark, tables_dir)).drop("_contents")


def repair_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repair_ranges(_parsed(spark, tables_dir).select("_seq", *spec.MEASURES))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.range_violations(_parsed(spark, tables_dir))


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_counts(_parsed(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_raw(spark, tables_dir))


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = cleaning.normalize_city_names(_raw(spark, tables_dir), _aliases(spark, tables_dir))
    return quality.distinct_cities(names, read_table(spark, tables_dir, "locations"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_shape({t: read_table(spark, tables_dir, t) for t in TABLES})


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_columns(read_table(spark, tables_dir, "partner_uploads"))


def approx_active_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleaning.usable(_parsed(spark, tables_dir))
    return rows.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.approx_count_distinct("city", 0.01).alias("approx_cities")
    )


# Cleaning.

def _quarantine(df: DataFrame, seq: str, keep: list[str]) -> None:
    """Write the rows the cleaning cannot use to their own table."""
    replace_table(cleaning.quarantine_rows(df, seq, keep), kept_table(df.sparkSession, "quarantine"))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable lines, clean the rest and validate the result."""
    raw = _raw(spark, tables_dir)
    _quarantine(raw, "_seq", ["source_file"])
    run = cleaning_plan.run_cleaning(cleaning.parse_readings(raw, _aliases(spark, tables_dir)))
    return cleaning_plan.validated(run)


def clean_readings_approx_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = cleaning_plan.run_cleaning(_parsed(spark, tables_dir), median="approx")
    return cleaning_plan.validated(run)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = cleaning_plan.run_cleaning(_parsed(spark, tables_dir))
    return cleaning_plan.cleaning_report(run)


def cleaning_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airgrid.plans import deliveries

    return deliveries.cleaning_report_by_file(_parsed(spark, tables_dir, keep=["source_file"]))


def refresh_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning the landing table would change in the published hourly table."""
    return history.change_report(_hourly(spark, tables_dir), clean_readings(spark, tables_dir))


def clean_then_worst_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.worst_day(clean_readings(spark, tables_dir))


# Patterns, indexes and comparisons.

def daily_air_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_index.daily_air_quality_index(_hourly(spark, tables_dir))


def usual_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.usual_levels(_hourly(spark, tables_dir))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.level_shifts(_hourly(spark, tables_dir))


def weather_adjusted_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.weather_adjusted_trend(_hourly(spark, tables_dir))


def peak_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.peak_return_levels(_hourly(spark, tables_dir))


def period_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries, then answer every calendar week and month from them."""
    stored = replace_table(summaries.daily_summaries(_hourly(spark, tables_dir)), kept_table(spark, "daily_summaries"))
    return summaries.period_percentiles(stored)


def estimate_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.estimate_from_neighbours(read_table(spark, tables_dir, "locations"), _hourly(spark, tables_dir))


def forecast_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast from the clean landing table, and keep the errors on the last known day as a table."""
    clean = clean_readings(spark, tables_dir)
    found = materialize(forecast.forecast_pollution(clean), "forecasts")
    replace_table(forecast.forecast_errors(found, clean), kept_table(spark, "forecast_errors"))
    return found


def similar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.similar_days(fill_missing_hours(spark, tables_dir))


def partner_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both deliveries are deduplicated by the same rules and then compared."""
    uploads = read_table(spark, tables_dir, "partner_uploads")
    partner = cleaning.parse_readings(uploads, _aliases(spark, tables_dir), seq="line_no")
    own = cleaning.dedupe_readings(_parsed(spark, tables_dir))
    return agreement.partner_agreement(own, cleaning.dedupe_readings(partner, "line_no"))


# Feeds.

def _parsed_bodies(spark, d):
    return feeds.parse_bodies(read_table(spark, d, "feed_payloads"))


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the tables of raw feed readings and of rejected runs and places; return the readings."""
    parsed = materialize(_parsed_bodies(spark, tables_dir), "parsed-bodies")
    replace_table(feeds.ingest_rejections(parsed), kept_table(spark, "feed_rejections"))
    return replace_table(feeds.ingest_feeds(parsed), kept_table(spark, "feed_readings"))


def ingest_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ingest_rejections(_parsed_bodies(spark, tables_dir))


def payload_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.payload_hours(_parsed_bodies(spark, tables_dir))


def feed_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_alignment_report(_parsed_bodies(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.feed_freshness(
        read_table(spark, tables_dir, "feed_payloads"), read_table(spark, tables_dir, "locations"))


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.plan_requests(read_table(spark, tables_dir, "locations")).drop("endpoint")


# Publishing, merging and resuming.

def stage_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airgrid.plans import combined

    return combined.stage_raw_sources(
        _raw(spark, tables_dir), read_table(spark, tables_dir, "partner_uploads"),
        kept_table(spark, "staging"),
    )


def clean_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both sources, quarantine unusable lines, clean and validate."""
    from airgrid.plans import combined

    staged = combined.stage_raw_sources(
        _raw(spark, tables_dir), read_table(spark, tables_dir, "partner_uploads"),
        kept_table(spark, "staging"),
    )
    _quarantine(staged, "seq", ["source"])
    ordered = combined.arrival_order(staged)
    run = cleaning_plan.run_cleaning(
        cleaning.parse_readings(ordered, _aliases(spark, tables_dir), seq="_ord"), "_ord")
    return cleaning_plan.validated(run)


def publish_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish to the catalog and a CSV export under the shared folder.

    No database URL is configured for this job, so the database copy is not
    written; ``plans.publish.publish_clean_readings`` writes it when given one.
    """
    from airgrid.plans import publish

    root = checkpoint_root(spark)
    raw = _raw(spark, tables_dir)
    _quarantine(raw, "_seq", ["source_file"])
    run = cleaning_plan.run_cleaning(cleaning.parse_readings(raw, _aliases(spark, tables_dir)))
    clean = run.check().clean
    return publish.publish_clean_readings(
        clean,
        csv_path=f"{root}/airgrid/exports/clean_air_weather_csv",
        database_location=f"{root}/airgrid/warehouse/{publish.DATABASE}.db",
    )


def upsert_hourly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned landing table into a copy of the published hourly table."""
    from airgrid.plans import publish

    target = scratch_folder(spark, "hourly")
    publish.write_by_date(_hourly(spark, tables_dir), target)
    return publish.merge_by_key(clean_readings(spark, tables_dir), target)


def resume_cleaning_after_stop(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Commit every landed file in order, republishing after each commit, and
    return the final table."""
    from airgrid.plans import resume

    state = work_dir or scratch_folder(spark, "resume")
    resume.resume_cleaning(_raw(spark, tables_dir), _aliases(spark, tables_dir), state)
    return resume.published_clean(spark, state)


def refresh_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed rows as CSV, clean them, validate, and replace the clean table."""
    from airgrid.plans import refresh

    run = refresh.refresh_run(
        read_table(spark, tables_dir, "feed_payloads"), _aliases(spark, tables_dir),
        scratch_folder(spark, "feed-landing"),
    )
    return cleaning_plan.validated(run, kept_table(spark, "clean_from_feeds"))


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the clean table from the feeds, then the table behind the dashboard."""
    from airgrid.plans import dashboard

    parsed = _parsed_bodies(spark, tables_dir)
    replace_table(feeds.ingest_rejections(parsed), kept_table(spark, "feed_rejections"))
    clean = refresh_from_feeds(spark, tables_dir)
    days = dashboard.daily_summary(clean, read_table(spark, tables_dir, "locations"))
    return replace_table(days, kept_table(spark, "dashboard"))


def health_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all sources, keep the hourly forecasts as a table, then replace the bulletin."""
    from airgrid.plans import bulletin

    clean = clean_all_sources(spark, tables_dir)
    forecasts = replace_table(forecast.forecast_pollution(clean), kept_table(spark, "forecasts"))
    return replace_table(bulletin.health_bulletin(clean, forecasts), kept_table(spark, "health_bulletin"))


# Streams over the landed tables.

def stream_ingest_feeds(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from airgrid.sources.tables import table_path
    from airgrid.streaming import feeds as feed_stream

    return feed_stream.stream_ingest_feeds(
        spark, table_path(tables_dir, "feed_payloads"), work_dir or scratch_folder(spark, "feed-stream")
    )


def stream_latest_readings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from airgrid.sources.tables import table_path
    from airgrid.streaming import readings

    return readings.stream_latest_readings(
        spark, table_path(tables_dir, "raw_readings"), _aliases(spark, tables_dir),
        work_dir or scratch_folder(spark, "latest-stream"),
    )


def stream_daily_pm25(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from airgrid.sources.tables import table_path
    from airgrid.streaming import readings

    return readings.stream_daily_pm25(
        spark, table_path(tables_dir, "raw_readings"), _aliases(spark, tables_dir),
        work_dir or scratch_folder(spark, "daily-stream"),
    )


def stream_pollution_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from airgrid.sources.tables import table_path
    from airgrid.streaming import alerts

    return alerts.stream_pollution_alerts(
        spark, table_path(tables_dir, "raw_readings"), _aliases(spark, tables_dir),
        work_dir or scratch_folder(spark, "alert-stream"),
    )
