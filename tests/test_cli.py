import os

from conftest import data_dir

from airgrid import __main__ as cli


def test_cli_lists_jobs_and_writes_a_result(spark, scratch, capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "clean_readings" in names and "worst_day" in names
    out = os.path.join(scratch, "worst")
    cli.main(["worst_day", data_dir("sf0.001"), out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["city", "reading_date", "daily_pm25"]
    assert back.count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "hourly_readings.parquet")).select("city").distinct().count()
