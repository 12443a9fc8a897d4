"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

import math

import duckdb
import pandas as pd

from airgrid.sources.tables import TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _order(row):
    """Floats are rounded here only, so that two engines' last digits don't change the order."""
    values = (round(x, 6) if isinstance(x, float) else x for x in row)
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in values)


def _sorted(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_order)


def rows_of(records):
    """Sorted rows with rounded floats, for comparison with ``==``."""
    return [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in _sorted(records)]


def assert_same(spark_df, con, sql, abs_tol=1e-9):
    """Same columns and the same multiset of rows, floats within ``abs_tol``."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    assert list(rel.columns) == got_cols, (rel.columns, got_cols)
    got = _sorted([tuple(r) for r in spark_df.collect()])
    want = _sorted(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
