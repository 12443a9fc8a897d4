"""Medians and quantiles over whole tables.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails once a column holds billions of distinct
values.  ``exact_order_stats`` finds the k-th smallest values without that:

1. ``percentile_approx`` (bounded sketches, merged map-side) names two values
   close around each target rank;
2. exact ``count_if`` aggregates tell whether the rank falls on one of the
   two, which is then the answer, or else below, between or above them;
3. once that stretch holds few enough values, they are counted per distinct
   value and the target rank is read off.

Each round is two aggregation jobs over the table.  It leaves out both named
values, however often they repeat, so the search always ends, and shrinks the
stretch by roughly the sketch accuracy, so a few rounds suffice at any size.
The final read is a window over at most ``max_candidates`` value counts per
target; only bracket bounds and one value per target reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_CANDIDATES = 1_000_000


@dataclass
class _Search:
    col: str
    rank: int  # 0-based rank among the non-null values
    low: float | None = None  # bracket, exclusive; None means unbounded
    high: float | None = None
    below: int = 0  # values up to ``low``
    inside: int = 0  # values inside the bracket
    value: float | None = None
    done: bool = False

    def in_bracket(self):
        c = F.col(self.col)
        cond = c.isNotNull()
        if self.low is not None:
            cond = cond & (c > self.low)
        if self.high is not None:
            cond = cond & (c < self.high)
        return cond


def _counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    if not cols:
        return {}
    row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def exact_order_stats(
    df: DataFrame,
    targets: dict[str, list[int]],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
    counts: dict[str, int] | None = None,
) -> dict[tuple[str, int], float]:
    """Value at each 0-based rank among the non-null values of each column."""
    counts = counts if counts is not None else _counts(df, list(targets))
    searches = [
        _Search(c, r, inside=counts[c]) for c, ranks in targets.items() for r in sorted(set(ranks))
    ]
    while active := [s for s in searches if not s.done]:
        small = [s for s in active if s.inside <= max_candidates]
        large = [s for s in active if s.inside > max_candidates]
        if small:
            _resolve(df, small)
        if large:
            _narrow(df, large, accuracy)
    return {(s.col, s.rank): s.value for s in searches}


def _resolve(df: DataFrame, searches: list[_Search]) -> None:
    """Read each target rank off the value counts inside its bracket.

    Searches over the same column and bracket share one set of value counts.
    The counts are summed cumulatively in a window per bracket (at most
    ``max_candidates`` rows each), and only the value at each target rank
    comes back to the driver.
    """
    brackets: dict[tuple, int] = {}
    for s in searches:
        brackets.setdefault((s.col, s.low, s.high), len(brackets))
    first = {b: next(s for s in searches if (s.col, s.low, s.high) == key)
             for key, b in brackets.items()}
    tagged = F.array(
        *[
            F.when(s.in_bracket(), F.struct(F.lit(b).alias("bid"), F.col(s.col).cast("double").alias("v")))
            for b, s in first.items()
        ]
    )
    targets = df.sparkSession.createDataFrame(
        [(i, brackets[(s.col, s.low, s.high)], s.rank - s.below) for i, s in enumerate(searches)],
        "sid int, bid int, want long",
    )
    counts = (
        df.select(F.explode(F.array_compact(tagged)).alias("t"))
        .groupBy(F.col("t.bid").alias("bid"), F.col("t.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy("bid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        counts.withColumn("seen", F.sum("n").over(upto))
        .join(F.broadcast(targets), "bid")
        .where((F.col("seen") > F.col("want")) & (F.col("seen") - F.col("n") <= F.col("want")))
        .select("sid", "v")
        .collect()
    )
    values = {r["sid"]: r["v"] for r in found}
    for i, s in enumerate(searches):
        s.value = values.get(i)
        s.done = True


# Distance of the two named values from the target rank, in steps of the sketch.
SKETCH_MARGIN = 4.0


def _narrow(df: DataFrame, searches: list[_Search], accuracy: int) -> None:
    """Find each target or the stretch it lies in, from a sketch and exact counts."""
    sketches = []
    for i, s in enumerate(searches):
        frac = (s.rank - s.below + 0.5) / s.inside
        around = [max(0.0, frac - SKETCH_MARGIN / accuracy), min(1.0, frac + SKETCH_MARGIN / accuracy)]
        inside = F.when(s.in_bracket(), F.col(s.col).cast("double"))
        sketches.append(F.percentile_approx(inside, around, accuracy).alias(f"q{i}"))
    bounds = df.agg(*sketches).first()
    checks = []
    for i, s in enumerate(searches):
        lo, hi = bounds[f"q{i}"]
        c, inside = F.col(s.col), s.in_bracket()
        for name, part in (("below", c < lo), ("low", c == lo), ("between", (c > lo) & (c < hi)), ("high", c == hi)):
            checks.append(F.count_if(inside & part).alias(f"{name}{i}"))
    got = df.agg(*checks).first()
    for i, s in enumerate(searches):
        lo, hi = map(float, bounds[f"q{i}"])
        left = s.rank - s.below
        # Parts in rising order: (rows, where the search goes on, or the answer).
        parts = [(got[f"below{i}"], (s.low, lo)), (got[f"low{i}"], lo)]
        if hi > lo:
            parts += [(got[f"between{i}"], (lo, hi)), (got[f"high{i}"], hi)]
        parts.append((s.inside - sum(n for n, _ in parts), (hi, s.high)))
        for rows, found in parts:
            if left < rows:
                break
            left -= rows
            s.below += rows
        if isinstance(found, tuple):
            (s.low, s.high), s.inside = found, rows
        else:
            s.value, s.done = found, True


def exact_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], **kw
) -> dict[str, list[float | None]]:
    """Quantiles at position p(n - 1), interpolating linearly between neighbours."""
    counts = _counts(df, cols)
    targets = {}
    for c in cols:
        n = counts[c]
        ranks = []
        for p in probs:
            if n:
                pos = p * (n - 1)
                ranks += [math.floor(pos), math.ceil(pos)]
        targets[c] = ranks
    found = exact_order_stats(df, {c: r for c, r in targets.items() if r}, counts=counts, **kw)
    out = {}
    for c in cols:
        n = counts[c]
        vals = []
        for p in probs:
            if not n:
                vals.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = found[(c, math.floor(pos))], found[(c, math.ceil(pos))]
            frac = pos - math.floor(pos)
            vals.append(lo if frac == 0 else lo + (hi - lo) * frac)
        out[c] = vals
    return out


def exact_medians(df: DataFrame, cols: list[str], **kw) -> dict[str, float | None]:
    """Median of each column's non-null values; the mean of the two middle
    values for an even count, None when the column is all null."""
    counts = _counts(df, cols)
    targets = {c: [(n - 1) // 2, n // 2] for c, n in counts.items() if n}
    found = exact_order_stats(df, targets, counts=counts, **kw)
    out = {}
    for c in cols:
        n = counts[c]
        if not n:
            out[c] = None
        else:
            a, b = found[(c, (n - 1) // 2)], found[(c, n // 2)]
            out[c] = a if a == b else (a + b) / 2
    return out


def columns_with_nulls(df: DataFrame, cols: list[str]) -> list[str]:
    """Those of ``cols`` that have a null, and so need a value to fill in."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return [c for c in cols if row[c]]


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-row table of approximate medians, rank error about n / accuracy."""
    return df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols])


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each column by its given value (None leaves nulls)."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast("double")).alias(c)
            if c in values and values[c] is not None
            else F.col(c)
            for c in df.columns
        ]
    )


def fill_with_table(df: DataFrame, one_row: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls of ``cols`` by the values of a one-row table, lazily.

    The one-row table is broadcast: its size is fixed by construction.
    """
    renamed = one_row.select(*[F.col(c).alias(f"_fill_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(renamed))
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def fill_global_median(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fill nulls of each measure with its exact median over the whole table."""
    cols = cols or [c for c in spec.MEASURES if c in df.columns]
    return fill_with(df, exact_medians(df, columns_with_nulls(df, cols)))


def describe_measures(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure."""
    cols = cols or [c for c in spec.MEASURES if c in df.columns]
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    quarts = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        q25, q50, q75 = quarts[c]
        rows.append(
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.lit(q25).cast("double").alias("q25"),
                F.lit(q50).cast("double").alias("q50"),
                F.lit(q75).cast("double").alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


DESCRIBE_MEASURES_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count({m})::BIGINT AS count, avg({m}) AS mean,
        stddev_samp({m}) AS stddev, min({m}) AS min,
        quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
        quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM hourly_readings"""
    for m in spec.MEASURES
)

FILL_GLOBAL_MEDIAN_SQL = "SELECT city, timestamp, " + ", ".join(
    f"coalesce({m}, (SELECT median({m}) FROM hourly_readings)) AS {m}" for m in spec.MEASURES
) + " FROM hourly_readings"


def approx_global_median(df: DataFrame, cols: list[str] | None = None,
                         accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median of each measure, one row per measure."""
    cols = cols or [c for c in spec.MEASURES if c in df.columns]
    wide = approx_medians(df, cols, accuracy)
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"),
                                    F.col(c).cast("double").alias("approx_median")) for c in cols]))
    )


def approx_quartiles_by(df: DataFrame, key: str = spec.KEY, col: str = "pm2_5",
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quartiles of ``col`` per ``key``; sketches merge map-side."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(key).agg(q.alias("_q")).select(
        key,
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    )
