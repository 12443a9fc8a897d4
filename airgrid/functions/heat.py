"""Heat index and heat-stress tiers for the dashboard's heat measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid import spec

# Rothfusz regression (NWS, 1990) for the heat index in degrees F, with T in
# degrees F and R relative humidity in percent: intercept, then the
# coefficients of T, R, TR, T^2, R^2, T^2R, TR^2, T^2R^2.
ROTHFUSZ = (
    -42.379,
    2.04901523,
    10.14333127,
    -0.22475541,
    -0.00683783,
    -0.05481717,
    0.00122874,
    0.00085282,
    -0.00000199,
)
# Below this temperature in degrees F the air temperature is the heat index.
REGRESSION_FROM_F = 80.0


def heat_index_c(temp_c: Column, humidity: Column) -> Column:
    """Heat index in degrees C; the air temperature below 80 degrees F."""
    t = temp_c * 9.0 / 5.0 + 32.0
    r = humidity
    c0, c1, c2, c3, c4, c5, c6, c7, c8 = ROTHFUSZ
    hi = (
        F.lit(c0)
        + c1 * t
        + c2 * r
        + c3 * t * r
        + c4 * t * t
        + c5 * r * r
        + c6 * t * t * r
        + c7 * t * r * r
        + c8 * t * t * r * r
    )
    # Converting 80 degrees F to C and back may give a little less.
    return F.when(t < REGRESSION_FROM_F - 1e-9, temp_c).otherwise((hi - 32.0) * 5.0 / 9.0)


def heat_stress(hi_c: Column) -> tuple[Column, Column]:
    """Tier label and sort order (1 mild to 5 severe) of a heat index; null stays null."""
    label = None
    order = None
    for bound, name, rank in spec.HEAT_STRESS_TIERS:
        label = (F.when(hi_c >= bound, F.lit(name)) if label is None
                 else label.when(hi_c >= bound, F.lit(name)))
        order = (F.when(hi_c >= bound, F.lit(rank)) if order is None
                 else order.when(hi_c >= bound, F.lit(rank)))
    base_name, base_rank = spec.HEAT_STRESS_BASE
    label = label.when(hi_c.isNotNull(), F.lit(base_name))
    order = order.when(hi_c.isNotNull(), F.lit(base_rank))
    return label, order.cast("int")
