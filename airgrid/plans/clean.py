"""The cleaning sequence: landed lines to one validated hourly series per place.

Steps, in an order that changes the result if altered:

1. type the lines and set aside those without a place or time;
2. drop exact copies keeping the first, then keep the last line per
   (place, hour);
3. interpolate each measure over row position per place;
4. fill what is still missing with the measure's median over all places;
5. clamp to physical ranges, floor at zero, raise PM10 to PM2.5;
6. insert missing grid hours and interpolate again;
7. fail if a measure is still null (it was null everywhere).

The deduplicated table of step 2 and the interpolated table of step 3 are
written once to shared storage: interpolation reads its input twice, the
median of step 4 reads the interpolated table several times, and that table
is the base of both the clean table and the cleaning report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators import cleaning, quantiles, timeseries
from airgrid.operators.quality import ValidationError, assert_valid
from airgrid.sources.scratch import materialize
from airgrid.sources.versions import replace_table

_MASK = "_nullmask"


@dataclass
class CleaningRun:
    """Intermediate tables of one cleaning, shared by the clean table and its report."""

    parsed: DataFrame
    interpolated: DataFrame
    medians: dict
    filled: DataFrame
    repaired: DataFrame
    order: str
    chunk_days: int

    @cached_property
    def clean(self) -> DataFrame:
        """The hourly table with missing hours filled in; built when first asked for."""
        return timeseries.fill_missing_hours(
            self.repaired.select(*spec.CLEAN_COLUMNS), spec.KEY, spec.TIME, spec.MEASURES, self.chunk_days
        )

    def empty_measures(self) -> list[str]:
        """Measures without a value anywhere."""
        return [m for m, v in self.medians.items() if v is None]

    def check(self) -> "CleaningRun":
        """Raise when a measure has no value anywhere, so nothing is published."""
        if empty := self.empty_measures():
            raise ValidationError(f"measures null in every row: {', '.join(empty)}")
        return self


def _null_mask():
    bits = [F.when(F.col(m).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
            for i, m in enumerate(spec.MEASURES)]
    return reduce(lambda a, b: a + b, bits)


def run_cleaning(
    parsed: DataFrame,
    order: str = "_seq",
    median: str = "exact",
    chunk_days: int = timeseries.DEFAULT_CHUNK_DAYS,
) -> CleaningRun:
    """Run the cleaning over typed readings (``parse_readings`` output).

    ``order`` is the arrival-order column (any orderable type).  ``median``
    is ``"exact"`` or ``"approx"``; the approximate fill stays lazy and uses
    a mergeable sketch.
    """
    deduped = cleaning.dedupe_readings(parsed, order).withColumn(_MASK, _null_mask())
    # The deduplicated table (one row per place and hour) is written once:
    # interpolation reads it twice, and re-reading it beats re-parsing raw lines.
    deduped = materialize(deduped, "deduped")
    interpolated = timeseries.interpolate_by_position(
        deduped, spec.KEY, spec.TIME, spec.MEASURES, chunk_days
    )
    interpolated = materialize(interpolated, "interpolated")
    if median == "exact":
        medians = quantiles.exact_medians(interpolated, quantiles.columns_with_nulls(interpolated, spec.MEASURES))
        filled = quantiles.fill_with(interpolated, medians)
    elif median == "approx":
        fill_row = materialize(quantiles.approx_medians(interpolated, spec.MEASURES))
        medians = fill_row.first().asDict()
        filled = quantiles.fill_with_table(interpolated, fill_row, spec.MEASURES)
    else:
        raise ValueError(f"median must be 'exact' or 'approx', not {median!r}")
    repaired = cleaning.repair_ranges(filled)
    return CleaningRun(parsed, interpolated, medians, filled, repaired, order, chunk_days)


def validated(run: CleaningRun, path: str | None = None) -> DataFrame:
    """The run's clean table, written once and checked before anyone sees it.

    Fails when a measure is null everywhere, then checks the column list and
    order, nulls and key uniqueness on the written table, so a violation
    publishes nothing.  Replaces the table at ``path`` when given; else the rows
    go to the shared scratch folder.
    """
    run.check()
    table = run.clean.select(*spec.CLEAN_COLUMNS)
    if path is not None:
        return replace_table(table, path, check=assert_valid)
    table = materialize(table, "clean")
    assert_valid(table)
    return table


def clean_readings(raw: DataFrame, aliases: DataFrame, median: str = "exact",
                   chunk_days: int = timeseries.DEFAULT_CHUNK_DAYS) -> DataFrame:
    """The validated hourly table of a raw landing table; raises when it
    breaks the table's rules (a measure null everywhere, say)."""
    parsed = cleaning.parse_readings(raw, aliases)
    return validated(run_cleaning(parsed, "_seq", median, chunk_days))


def cleaning_report(run: CleaningRun) -> DataFrame:
    """(step, subject, n) counts of what each cleaning step found and changed."""
    parsed = run.parsed
    first = parsed.agg(
        F.count_if(F.col("timestamp").isNull()).alias("bad_timestamp"),
        F.count_if(F.col("timestamp").isNotNull() & F.col("city").isNull()).alias("missing_city"),
        F.count_if(F.col("timestamp").isNotNull() & F.col("city").isNotNull()).alias("_usable"),
    )
    interp = run.interpolated
    second = interp.agg(
        F.sum("_contents").alias("_contents"),
        F.count(F.lit(1)).alias("_keys"),
        *[F.count_if((F.col(_MASK).bitwiseAND(1 << i)) != 0).alias(f"mv{i}")
          for i in range(len(spec.MEASURES))],
        *[F.count_if(F.col(m).isNull()).alias(f"mf{i}") for i, m in enumerate(spec.MEASURES)],
    )
    filled = run.filled
    third = filled.agg(
        *[F.count_if(cleaning.out_of_range(m)).alias(f"cl{i}") for i, m in enumerate(spec.MEASURES)]
    )
    # pm10 is raised in the same step that clamps it, so count the pairs on the
    # clamped values of the filled table.
    raised = filled.agg(
        F.count_if(
            cleaning.clamp(F.col("pm10"), 0.0, None) < cleaning.clamp(F.col("pm2_5"), 0.0, None)
        ).alias("pm10_raised")
    )
    gaps = timeseries.gap_report(run.repaired.select(spec.KEY, spec.TIME)).select(
        F.lit("gap_hours").alias("step"), F.col(spec.KEY).alias("subject"),
        F.col("missing_hours").cast("bigint").alias("n"),
    )

    def rows(df, items):
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.lit(sub).alias("subject"),
                                        e.cast("bigint").alias("n")) for s, sub, e in items]))
        )

    totals = first.crossJoin(second)
    parts = [
        rows(totals, [
            ("bad_timestamp", "*", F.col("bad_timestamp")),
            ("missing_city", "*", F.col("missing_city")),
            ("exact_duplicate", "*", F.col("_usable") - F.col("_contents")),
            ("key_duplicate", "*", F.col("_contents") - F.col("_keys")),
        ]
            + [("missing_value", m, F.col(f"mv{i}")) for i, m in enumerate(spec.MEASURES)]
            + [("median_filled", m, F.col(f"mf{i}")) for i, m in enumerate(spec.MEASURES)]),
        rows(third, [("clipped", m, F.col(f"cl{i}")) for i, m in enumerate(spec.MEASURES)]),
        rows(raised, [("pm10_raised", "pm10", F.col("pm10_raised"))]),
        gaps,
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("n") > 0)


def _cleaning_ctes(parsed_sql: str) -> str:
    """DuckDB CTEs of the cleaning steps over typed rows (city, timestamp,
    measures, ``_ord`` arrival order): p, u, firsts, dd, i1, med, f, r, miss, g."""
    measures = ", ".join(spec.MEASURES)
    content = f"city, timestamp, {measures}"
    clamp = ", ".join(f"{cleaning._clamp_sql(m)} AS {m}" for m in spec.MEASURES)
    raise_pm10 = ", ".join(
        "CASE WHEN pm10 < pm2_5 THEN pm2_5 ELSE pm10 END AS pm10" if m == "pm10" else m
        for m in spec.MEASURES
    )
    fill = ", ".join(f"coalesce(i1.{m}, med.{m}) AS {m}" for m in spec.MEASURES)
    meds = ", ".join(f"median({m}) AS {m}" for m in spec.MEASURES)
    return f"""
WITH p AS ({parsed_sql}),
u AS (SELECT * FROM p WHERE city IS NOT NULL AND timestamp IS NOT NULL),
firsts AS (SELECT {content}, min(_ord) AS _ord FROM u GROUP BY ALL),
dd AS (SELECT {content} FROM (SELECT *, row_number() OVER (PARTITION BY city, timestamp
                                                          ORDER BY _ord DESC) AS rk FROM firsts)
       WHERE rk = 1),
i1 AS ({timeseries._series_sql("dd", spec.MEASURES)}),
med AS (SELECT {meds} FROM i1),
f AS (SELECT i1.city, i1.timestamp, {fill} FROM i1, med),
r AS (SELECT city, timestamp, {raise_pm10} FROM (SELECT city, timestamp, {clamp} FROM f)),
bounds AS (SELECT city, min(timestamp) AS t0, max(timestamp) AS t1 FROM r GROUP BY city),
sp AS (SELECT city, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS timestamp FROM bounds),
miss AS (SELECT sp.* FROM sp ANTI JOIN r USING (city, timestamp)),
g AS (SELECT * FROM r UNION ALL BY NAME SELECT * FROM miss)
"""


def clean_sql(parsed_sql: str) -> str:
    """DuckDB statement of the whole cleaning over typed rows (city,
    timestamp, measures, ``_ord`` arrival order)."""
    return _cleaning_ctes(parsed_sql) + timeseries._series_sql("g", spec.MEASURES)


def cleaning_report_sql(parsed_sql: str) -> str:
    """DuckDB statement of the cleaning report over the same typed rows."""
    def out_of_range(m):
        if m in spec.RANGES:
            lo, hi = spec.RANGES[m]
            return f"{m} < {lo} OR {m} > {hi}"
        return f"{m} < 0"

    parts = [
        "SELECT 'bad_timestamp' AS step, '*' AS subject, count(*) FILTER (WHERE timestamp IS NULL) AS n FROM p",
        "SELECT 'missing_city', '*', count(*) FILTER (WHERE timestamp IS NOT NULL AND city IS NULL) FROM p",
        "SELECT 'exact_duplicate', '*', (SELECT count(*) FROM u) - (SELECT count(*) FROM firsts)",
        "SELECT 'key_duplicate', '*', (SELECT count(*) FROM firsts) - (SELECT count(*) FROM dd)",
    ]
    parts += [f"SELECT 'missing_value', '{m}', count(*) FILTER (WHERE {m} IS NULL) FROM dd"
              for m in spec.MEASURES]
    parts += [f"SELECT 'median_filled', '{m}', count(*) FILTER (WHERE {m} IS NULL) FROM i1"
              for m in spec.MEASURES]
    parts += [f"SELECT 'clipped', '{m}', count(*) FILTER (WHERE {out_of_range(m)}) FROM f"
              for m in spec.MEASURES]
    parts.append(
        "SELECT 'pm10_raised', 'pm10', count(*) FILTER (WHERE "
        f"{cleaning._clamp_sql('pm10')} < {cleaning._clamp_sql('pm2_5')}) FROM f"
    )
    parts.append("SELECT 'gap_hours', city, count(*) FROM miss GROUP BY city")
    union = " UNION ALL ".join(parts)
    return (_cleaning_ctes(parsed_sql)
            + f"SELECT step, subject, n::BIGINT AS n FROM ({union}) WHERE n > 0")


CLEAN_READINGS_SQL = clean_sql(
    f"SELECT *, _seq AS _ord FROM ({cleaning.PARSE_RAW_READINGS_SQL})"
)

CLEANING_REPORT_SQL = cleaning_report_sql(
    f"SELECT *, _seq AS _ord FROM ({cleaning.PARSE_RAW_READINGS_SQL})"
)

CLEAN_THEN_WORST_DAY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
daily AS (SELECT city, CAST(timestamp AS DATE) AS reading_date, avg(pm2_5) AS m
          FROM clean GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY m DESC NULLS LAST,
                                        reading_date) AS rk FROM daily)
SELECT city, reading_date, round_even(round(m * 100, 6), 0) / 100 AS daily_pm25
FROM ranked WHERE rk = 1
"""
