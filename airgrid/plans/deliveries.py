"""The cleaning report split by landed file, to trace bad deliveries to their sender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators import cleaning
from airgrid.plans.clean import _MASK, run_cleaning
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import deal


def _counts(df: DataFrame, file: Column, items: list[tuple[str, str, Column]]) -> DataFrame:
    """(source_file, step, subject, n) of several counts, taken in one pass."""
    wide = df.groupBy(file.alias("source_file")).agg(*[n.alias(f"n{i}") for i, (_, _, n) in enumerate(items)])
    rows = [
        F.struct(F.lit(step).alias("step"), F.lit(subject).alias("subject"), F.col(f"n{i}").cast("bigint").alias("n"))
        for i, (step, subject, _) in enumerate(items)
    ]
    return wide.select("source_file", F.inline(F.array(*rows)))


def cleaning_report_by_file(parsed: DataFrame) -> DataFrame:
    """What the cleaning of all files together found and changed in the lines of each.

    ``parsed`` is ``parse_readings`` output that keeps ``source_file``.  Each
    finding counts for the file of its line: of the removed copy, not the kept
    one, and of the line that survives for an hour where values were missing
    or changed.  Inserted hours have no line and are left out.
    """
    # The file travels with the arrival order, so no line has to be looked up again.
    lines = materialize(
        parsed.select(F.struct("_seq", "source_file").alias("_line"), "city", "timestamp", *spec.MEASURES), "lines"
    )
    file, every = F.col("_line.source_file"), F.count(F.lit(1))
    timed, placed = F.col("timestamp").isNotNull(), F.col("city").isNotNull()
    run = run_cleaning(lines, "_line")
    contents = cleaning.drop_exact_duplicates(deal(cleaning.usable(lines), lines.count(), "city", "timestamp"), "_line")
    low, high = (cleaning.clamp(F.col(m), 0.0, None) for m in ("pm10", "pm2_5"))
    parts = [
        # Lines before a step less those after it are the lines it removed.
        _counts(lines, file, [
            ("bad_timestamp", "*", F.count_if(~timed)),
            ("missing_city", "*", F.count_if(timed & ~placed)),
            ("exact_duplicate", "*", F.count_if(timed & placed)),
        ]),
        _counts(contents, file, [("exact_duplicate", "*", -every), ("key_duplicate", "*", every)]),
        _counts(run.interpolated, file, [
            ("key_duplicate", "*", -every),
            *[("missing_value", m, F.count_if(F.col(_MASK).bitwiseAND(1 << i) != 0)) for i, m in enumerate(spec.MEASURES)],
            *[("median_filled", m, F.count_if(F.col(m).isNull())) for m in spec.MEASURES],
        ]),
        _counts(run.filled, file, [
            *[("clipped", m, F.count_if(cleaning.out_of_range(m))) for m in spec.MEASURES],
            ("pm10_raised", "pm10", F.count_if(low < high)),
        ]),
    ]
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("source_file", "step", "subject").agg(F.sum("n").alias("n")).where("n > 0")
