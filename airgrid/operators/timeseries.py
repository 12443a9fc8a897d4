"""Regular hourly series per place: interpolation, time grid and gap filling.

Interpolation is by row position, not by time: per place, rows sorted by
time get positions 0, 1, 2, ... and a missing value between the nearest
known values (p0, v0) and (p1, v1) becomes v0 + (v1 - v0)(p - p0)/(p1 - p0).
Leading and trailing gaps copy the nearest value; an all-null series stays
null.

To keep one long or hot series from landing in a single task, each place's
series is cut into chunks of ``chunk_days`` calendar days.  Windows run per
(place, chunk); a small per-chunk table carries row counts and the boundary
values across chunks, so the answer is the same as over the whole series.
Every window frame is a running frame (unbounded preceding to current row),
which Spark evaluates incrementally; the "next known value" is taken over a
descending order instead of an unbounded-following frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import day_number
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import deal

DEFAULT_CHUNK_DAYS = 7
_CHUNK = "_chunk"
_RN = "_rn"


def interpolate_by_position(
    df: DataFrame,
    key: str = spec.KEY,
    order: str = spec.TIME,
    cols: list[str] | None = None,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Fill nulls of ``cols`` by linear interpolation over row position per ``key``.

    ``(key, order)`` must be unique.  Other columns pass through unchanged and
    the column order is kept.
    """
    cols = cols or [c for c in spec.MEASURES if c in df.columns]
    out_cols = df.columns
    rows = df.withColumn(_CHUNK, F.floor(day_number(F.col(order)) / chunk_days))
    rows = deal(rows, df.count(), key, _CHUNK)
    local = Window.partitionBy(key, _CHUNK).orderBy(order)
    rows = rows.withColumn(_RN, F.row_number().over(local))

    def known_pos(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col(_RN))

    # Per chunk: row count, and position and value of the first and last
    # known value of each column.  Scalar aggregates keep this a hash
    # aggregation with map-side combine.
    stats_aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        stats_aggs += [
            F.max(known_pos(c)).alias(f"_lp{i}"),
            F.max_by(c, known_pos(c)).alias(f"_lv{i}"),
            F.min(known_pos(c)).alias(f"_fp{i}"),
            F.min_by(c, known_pos(c)).alias(f"_fv{i}"),
        ]
    stats = rows.groupBy(key, _CHUNK).agg(*stats_aggs)

    # Carry the nearest known value of earlier and later chunks, in global
    # positions.  One row per chunk, so these windows are small.
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    after = (
        Window.partitionBy(key)
        .orderBy(F.col(_CHUNK).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    carried = [key, _CHUNK, "_offset"]
    for i in range(len(cols)):
        carried += [
            F.last(F.col("_offset") + F.col(f"_lp{i}"), ignorenulls=True).over(before)
            .alias(f"_pp{i}"),
            F.last(F.col(f"_lv{i}"), ignorenulls=True).over(before).alias(f"_pv{i}"),
            F.last(F.col("_offset") + F.col(f"_fp{i}"), ignorenulls=True).over(after)
            .alias(f"_np{i}"),
            F.last(F.col(f"_fv{i}"), ignorenulls=True).over(after).alias(f"_nv{i}"),
        ]
    stats = stats.select(*carried)

    joined = rows.join(stats, [key, _CHUNK], "inner")
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_desc = (
        Window.partitionBy(key, _CHUNK)
        .orderBy(F.col(order).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pos = F.col("_offset") + F.col(_RN)
    filled = {}
    for i, c in enumerate(cols):
        p0 = F.coalesce(F.last(F.col("_offset") + known_pos(c), True).over(running),
                        F.col(f"_pp{i}"))
        v0 = F.coalesce(F.last(c, True).over(running), F.col(f"_pv{i}"))
        p1 = F.coalesce(F.last(F.col("_offset") + known_pos(c), True).over(running_desc),
                        F.col(f"_np{i}"))
        v1 = F.coalesce(F.last(c, True).over(running_desc), F.col(f"_nv{i}"))
        between = v0 + (v1 - v0) * (pos - p0).cast("double") / (p1 - p0).cast("double")
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p0.isNotNull() & p1.isNotNull(), between)
            .when(p0.isNotNull(), v0)
            .otherwise(v1)
        )
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in out_cols])


def _series_sql(source: str, cols: list[str]) -> str:
    """DuckDB statement of positional interpolation over ``source``."""
    parts = []
    for m in cols:
        parts.append(
            f"""CASE WHEN {m} IS NOT NULL THEN {m}
              WHEN max(CASE WHEN {m} IS NOT NULL THEN p END) OVER back IS NOT NULL
               AND min(CASE WHEN {m} IS NOT NULL THEN p END) OVER fwd IS NOT NULL
              THEN last_value({m} IGNORE NULLS) OVER back
                 + (first_value({m} IGNORE NULLS) OVER fwd - last_value({m} IGNORE NULLS) OVER back)
                 * (p - max(CASE WHEN {m} IS NOT NULL THEN p END) OVER back)::DOUBLE
                 / (min(CASE WHEN {m} IS NOT NULL THEN p END) OVER fwd
                    - max(CASE WHEN {m} IS NOT NULL THEN p END) OVER back)::DOUBLE
              ELSE coalesce(last_value({m} IGNORE NULLS) OVER back,
                            first_value({m} IGNORE NULLS) OVER fwd) END AS {m}"""
        )
    return f"""
SELECT city, timestamp, {", ".join(parts)}
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp) AS p FROM {source})
WINDOW back AS (PARTITION BY city ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       fwd AS (PARTITION BY city ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


INTERPOLATE_BY_POSITION_SQL = _series_sql("hourly_readings", spec.MEASURES)


def hourly_spine(df: DataFrame, key: str = spec.KEY, time: str = spec.TIME,
                 max_hours: int | None = None) -> DataFrame:
    """Expected hourly grid per ``key``: first time + k hours, up to the last time.

    The grid starts at each series' own first time, on the hour or not.
    Bounds are one aggregate row per series, so the only per-series work is
    generating its own hours.  With ``max_hours``, a series spanning more
    hours (a stray date, say) fails the job instead of exploding the grid.
    """
    bounds = df.groupBy(key).agg(F.min(time).alias("_t0"), F.max(time).alias("_t1"))
    if max_hours is not None:
        span = F.expr("timestampdiff(HOUR, _t0, _t1)")
        bounds = bounds.withColumn(
            "_t1",
            F.when(span > max_hours,
                   F.raise_error(F.concat(F.lit("hourly grid too long for "), F.col(key))))
            .otherwise(F.col("_t1")),
        )
    return bounds.select(
        key, F.explode(F.sequence("_t0", "_t1", F.expr("INTERVAL 1 HOUR"))).alias(time)
    )


HOURLY_SPINE_SQL = """
SELECT city, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS timestamp
FROM (SELECT city, min(timestamp) AS t0, max(timestamp) AS t1 FROM hourly_readings GROUP BY city)
"""


def missing_hours(df: DataFrame, key: str = spec.KEY, time: str = spec.TIME) -> DataFrame:
    """Grid hours of each series that hold no row."""
    return hourly_spine(df, key, time).join(df.select(key, time), [key, time], "left_anti")


MISSING_HOURS_SQL = f"""
SELECT s.city, s.timestamp FROM ({HOURLY_SPINE_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM hourly_readings h
                  WHERE h.city = s.city AND h.timestamp = s.timestamp)
"""


def gap_report(df: DataFrame, key: str = spec.KEY, time: str = spec.TIME) -> DataFrame:
    """Number of missing grid hours of each series that has any."""
    return missing_hours(df, key, time).groupBy(key).agg(F.count(F.lit(1)).alias("missing_hours"))


GAP_REPORT_SQL = f"""
SELECT city, count(*)::BIGINT AS missing_hours FROM ({MISSING_HOURS_SQL}) GROUP BY city
"""


def insert_missing_hours(df: DataFrame, key: str = spec.KEY, time: str = spec.TIME) -> DataFrame:
    """All rows of ``df`` (off-grid rows kept) plus one all-null row per missing hour."""
    return df.unionByName(missing_hours(df, key, time), allowMissingColumns=True)


def fill_missing_hours(
    df: DataFrame,
    key: str = spec.KEY,
    time: str = spec.TIME,
    cols: list[str] | None = None,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Complete each series: insert missing hours, then interpolate every measure.

    The combined table is written once first: interpolation reads its input
    twice, and re-reading it beats recomputing the grid and its anti-join.
    """
    combined = materialize(insert_missing_hours(df, key, time), "with-missing-hours")
    return interpolate_by_position(combined, key, time, cols, chunk_days)


FILL_MISSING_HOURS_SQL = _series_sql(
    f"(SELECT * FROM hourly_readings UNION ALL BY NAME SELECT * FROM ({MISSING_HOURS_SQL}))",
    spec.MEASURES,
)
