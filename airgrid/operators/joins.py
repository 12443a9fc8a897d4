"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table without shuffling ``big`` when possible.

    The lookup table is counted first.  Within ``max_broadcast_rows`` it is
    broadcast, so the large side is neither shuffled nor split by a hot key.
    Beyond that the planner's shuffle join is used, and adaptive execution
    splits skewed partitions of the large side.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
