"""Numbering the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.joins import lookup_join

# Rows that one task numbers, on average.
PART_ROWS = 50_000


def number_rows(df: DataFrame, group: str, order: list[str], name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``, which is never null.

    Rows are dealt into parts by a hash of the ``order`` columns.  Each part is
    numbered on its own, and the counts of the parts before it are added.
    ``df`` is read twice, so it should be a written table of ``rows`` rows.
    """
    parts = max(1, rows // PART_ROWS)
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        dealt.groupBy(group, "_part")
        .count()
        .select(group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    )
    within = Window.partitionBy("_part", group).orderBy(*order)
    numbered = dealt.withColumn(name, (F.row_number().over(within) - 1).cast("long"))
    return (
        lookup_join(numbered, ahead, [group, "_part"])
        .withColumn(name, F.col(name) + F.col("_ahead"))
        .drop("_ahead", "_part")
    )
