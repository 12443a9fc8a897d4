"""How far a partner's readings agree with our own, before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import round2
from airgrid.operators.analytics import _ROUND
from airgrid.operators.cleaning import DEDUPE_READINGS_SQL, parse_sql


def partner_agreement(own: DataFrame, partner: DataFrame) -> DataFrame:
    """Differences between partner and own readings of the same place and hour, per place and measure.

    Both tables have one row per place and hour.  Large mean differences point
    to a miscalibrated station, large absolute ones to mislabelled places.
    """
    theirs = partner.select("city", "timestamp", *spec.MEASURES)
    ours = own.select("city", "timestamp", *[F.col(m).alias(f"own_{m}") for m in spec.MEASURES])
    aggs, rows = [], []
    for m in spec.MEASURES:
        apart = F.col(m) - F.col(f"own_{m}")
        found = {"hours": F.count(m), "shared": F.count(apart), "mean": F.avg(apart), "size": F.avg(F.abs(apart))}
        aggs += [c.alias(f"{m}_{k}") for k, c in found.items()]
        rows.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}_hours").alias("partner_hours"),
                F.col(f"{m}_shared").alias("shared_hours"),
                round2(F.col(f"{m}_mean")).alias("mean_difference"),
                round2(F.col(f"{m}_size")).alias("mean_abs_difference"),
            )
        )
    joined = theirs.join(ours, ["city", "timestamp"], "left")
    return joined.groupBy("city").agg(*aggs).select("city", F.inline(F.array(*rows)))


_PARTNER_SQL = DEDUPE_READINGS_SQL.replace(parse_sql("raw_readings"), parse_sql("(SELECT line_no AS _seq, * FROM partner_uploads)"))

PARTNER_AGREEMENT_SQL = " UNION ALL ".join(
    f"""
SELECT p.city, '{m}' AS measure, count(p.{m})::BIGINT AS partner_hours, count(p.{m} - o.{m})::BIGINT AS shared_hours,
       {_ROUND.format(x=f"avg(p.{m} - o.{m})")} AS mean_difference,
       {_ROUND.format(x=f"avg(abs(p.{m} - o.{m}))")} AS mean_abs_difference
FROM partner_rows p LEFT JOIN own_rows o ON o.city = p.city AND o.timestamp = p.timestamp GROUP BY p.city"""
    for m in spec.MEASURES
)
PARTNER_AGREEMENT_SQL = (
    f"WITH own_rows AS MATERIALIZED ({DEDUPE_READINGS_SQL}), partner_rows AS MATERIALIZED ({_PARTNER_SQL}) {PARTNER_AGREEMENT_SQL}"
)
