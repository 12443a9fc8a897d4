"""Rounding used by every reported mean and spread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Two decimals with ties to even, as SQL engines round doubles.

    The value is scaled by 100 and first rounded to six decimals, which
    absorbs summation-order noise, then ``rint`` rounds half to even.
    """
    return F.rint(F.round(c * 100, 6)) / 100
