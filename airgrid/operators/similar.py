"""Past days whose course of fine particles was most like a place's latest day."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.timeseries import FILL_MISSING_HOURS_SQL
from airgrid.sources.scratch import materialize

SIMILAR_DAYS = 5
# Days are compared in blocks of about this many, and within them so many pairs at a time (8 MB).
BLOCK_DAYS, PAIRS = 16_384, 1_000_000


def day_curves(filled: DataFrame) -> DataFrame:
    """(city, day, curve) of the days with a value at each full hour; ``curve`` holds the 24 values in order."""
    known = filled.where((F.col("timestamp") == F.date_trunc("hour", "timestamp")) & (F.abs("pm2_5") < float("inf")))
    hours = [F.max(F.when(F.hour("timestamp") == h, F.col("pm2_5"))).alias(f"h{h}") for h in range(24)]
    days = known.groupBy("city", F.to_date("timestamp").alias("day")).agg(*hours)
    return days.dropna(subset=[f"h{h}" for h in range(24)]).select("city", "day", F.array(*[f"h{h}" for h in range(24)]).alias("curve"))


def _curves(days: pa.Table) -> np.ndarray:
    """One row of 24 values per day."""
    return pc.list_flatten(days["curve"]).to_numpy().reshape(-1, 24)


def _bounds(squares: np.ndarray, count: int) -> np.ndarray:
    """For each row a value that at least ``count`` of its squares don't exceed, read off the first of them; else infinity."""
    first = squares[:, : max(2048, count)]
    return np.partition(first, count - 1)[:, count - 1 : count] if first.shape[1] >= count else np.full((len(first), 1), np.inf)


def _nearest_in_block(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of a block of latest days and one of past days: the ``count`` nearest earlier days of each latest day."""

    def nearest(latest: pa.Table, past: pa.Table) -> pa.Table:
        # In the order that decides between equal distances.
        past = past.take(pc.sort_indices(past, [("city", "ascending"), ("day", "ascending")], null_placement="at_start"))
        asked, known = _curves(latest), _curves(past)
        asked_on, known_on = (t["day"].cast(pa.int32()).to_numpy() for t in (latest, past))
        lengths = (known * known).sum(axis=1)
        found = []
        step = max(1, PAIRS // max(1, len(known)))
        for start in range(0, len(asked) if len(known) else 0, step):
            some = asked[start : start + step]
            # The matrix product gives squared distances up to rounding, which ``slack`` covers; those that matter are taken again exactly.
            own = (some * some).sum(axis=1)[:, None]
            squares = (-2 * some) @ known.T
            squares += lengths
            squares += own
            np.copyto(squares, np.inf, where=known_on >= asked_on[start : start + step, None])
            slack = 1e-12 * (own + lengths.max())
            row, column = np.nonzero(~(squares > _bounds(squares, count) + slack))
            earlier = known_on[column] < asked_on[start + row]
            row, column = row[earlier], column[earlier]
            exact = np.zeros(len(row))
            for hour in range(24):
                exact += (some[row, hour] - known[column, hour]) ** 2
            order = np.lexsort((column, exact, row))
            row, column, exact = row[order], column[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < count
            found.append((start + row[best], column[best], np.sqrt(exact[best])))
        row, column, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.array([], int), np.array([], int), np.array([]))
        ours, theirs = latest.take(row), past.take(column)
        return pa.table({
            "city": ours["city"], "day": ours["day"], "similar_city": theirs["city"], "similar_day": theirs["day"], "distance": distance,
        })

    return nearest


def similar_days(filled: DataFrame, count: int = SIMILAR_DAYS) -> DataFrame:
    """The ``count`` earlier days, of any place, most like each place's latest complete day.

    ``filled`` is an hourly table without gaps; only days with all 24 values take
    part.  Rows: city, day, position, similar_city, similar_day and distance.  All
    earlier days are given where there are fewer than ``count``, and none for places
    without any.

    The result is exact: each latest day is compared with every day.  Hourly values
    differ in too many ways for a grid or a tree to leave out many days, whereas
    matrix products of blocks of days take nanoseconds a pair.  Only the ``count``
    nearest of each block leave it.
    """
    days = materialize(day_curves(filled), "day-curves")
    latest = days.groupBy("city").agg(F.max_by(F.struct("day", "curve"), "day").alias("last")).select("city", "last.*")
    n = days.agg(F.count("*").alias("days"), F.count_distinct(F.struct("city")).alias("places")).first()
    blocks, asking = (max(1, math.ceil(x / BLOCK_DAYS)) for x in (n["days"], n["places"]))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in a block of its own table, once for each block of the other."""
        table = table.withColumn(own, F.pmod(F.xxhash64("city", "day"), F.lit(own_blocks)))
        table = table.withColumn(other, F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")))
        return table.repartition(blocks * asking, "asking", "past")

    pairs = dealt(latest, "asking", asking, "past", blocks).groupBy("asking", "past").cogroup(
        dealt(days, "past", blocks, "asking", asking).groupBy("asking", "past"))
    near = pairs.applyInArrow(_nearest_in_block(count), "city string, day date, similar_city string, similar_day date, distance double")
    position = F.row_number().over(Window.partitionBy("city").orderBy("distance", "similar_city", "similar_day"))
    ranked = near.withColumn("position", position).where(F.col("position") <= count)
    return ranked.select("city", "day", "position", "similar_city", "similar_day", "distance")


SIMILAR_DAYS_SQL = f"""
WITH hours AS (
  SELECT city, timestamp, max(pm2_5) AS value FROM ({FILL_MISSING_HOURS_SQL})
  WHERE pm2_5 IS NOT NULL AND timestamp = date_trunc('hour', timestamp) GROUP BY ALL),
days AS (
  SELECT city, timestamp::DATE AS day, list(value ORDER BY timestamp) AS curve
  FROM hours GROUP BY ALL HAVING count(*) = 24),
latest AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY city ORDER BY day DESC) = 1),
pairs AS (
  SELECT l.city, l.day, d.city AS similar_city, d.day AS similar_day, list_distance(l.curve, d.curve) AS distance
  FROM latest l JOIN days d ON d.day < l.day)
SELECT city, day, CAST(row_number() OVER nearest AS INTEGER) AS position, similar_city, similar_day, distance
FROM pairs WINDOW nearest AS (PARTITION BY city ORDER BY distance, similar_city, similar_day)
QUALIFY row_number() OVER nearest <= {SIMILAR_DAYS}
"""
