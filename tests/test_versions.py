"""Replacing tables: readers never see a table that is only partly written."""

import datetime as dt

import pytest

from airgrid.sources.versions import current_table, replace_table

SCHEMA = "x long, day date"
MONDAY, TUESDAY = dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def rows(df):
    return sorted(tuple(r) for r in df.select("x", "day").collect())


def test_a_failed_check_or_a_stop_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    assert rows(current_table(spark, path, SCHEMA)) == []
    old, new = (spark.createDataFrame([(x, MONDAY)], SCHEMA) for x in (1, 2))
    replace_table(old, path)

    def stop(written):
        assert rows(written) == [(2, MONDAY)]
        raise RuntimeError("stopped after writing")

    with pytest.raises(RuntimeError, match="stopped"):
        replace_table(new, path, check=stop)
    assert rows(current_table(spark, path, SCHEMA)) == [(1, MONDAY)]
    replace_table(new, path)
    assert rows(current_table(spark, path, SCHEMA)) == [(2, MONDAY)]


def test_only_the_dates_written_are_replaced(spark, scratch):
    path = f"{scratch}/table"
    replace_table(spark.createDataFrame([(1, MONDAY), (2, TUESDAY), (3, None)], SCHEMA), path, "day")
    current = current_table(spark, path, SCHEMA, "day")
    # The new rows are computed from the table that they replace.
    replace_table(current.where("x = 2").selectExpr("x + 10 AS x", "day"), path, "day")
    replace_table(current.where("x > 100"), path, "day")
    found = {(r["x"], r["day"]) for r in current_table(spark, path, SCHEMA, "day").collect()}
    assert found == {(1, MONDAY), (12, TUESDAY), (3, None)}
