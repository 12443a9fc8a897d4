"""Plan shapes that matter at scale."""

from conftest import data_dir

from airgrid import jobs
from airgrid.operators.cleaning import parse_readings
from airgrid.plans.clean import run_cleaning
from airgrid.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_forward_frames(spark):
    raw, aliases = (read_table(spark, data_dir("sf0.001"), t) for t in ("raw_readings", "place_aliases"))
    p = plan(run_cleaning(parse_readings(raw, aliases)).clean)
    assert "Window" in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "UnboundedFollowing" not in p
    assert "SortAggregate" not in p


def test_analysis_reads_only_needed_columns(spark):
    p = plan(jobs.avg_pm25_by_city(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<city:string,pm2_5:double>" in scan


def test_dedupe_uses_partial_hash_aggregation(spark):
    p = plan(jobs.dedupe_readings(spark, data_dir("sf0.001")))
    assert p.count("HashAggregate") >= 4
    assert "SortAggregate" not in p and "Window" not in p


def test_peaks_are_ranked_without_gathering_all_places(spark):
    p = plan(jobs.peak_by_city(spark, data_dir("sf0.001")))
    window = p.index("Window [")
    # Below the ranking, places are already counted by peak.
    assert "keys=[pollutant" in p[window:] and "peak_value" in p[window:].split("HashAggregate(keys=", 2)[1]
