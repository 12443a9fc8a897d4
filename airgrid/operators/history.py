"""How readings change: versions of an hour, differences between tables, age of the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.functions import parse_timestamp
from airgrid.operators import cleaning
from airgrid.sources import feeds

# Values no further apart than this count as equal.
TOLERANCE = 1e-6


def reading_versions(parsed: DataFrame) -> DataFrame:
    """Every version of each place's hourly reading and when it was current.

    ``parsed`` is ``parse_readings`` output that keeps ``ingested_at``.  A
    version lasts from ``first_seq`` until ``replaced_seq``, null for the
    current one.  A later copy of an old version doesn't bring it back.
    """
    dealt = cleaning.usable(parsed).repartition("city", "timestamp")
    contents = dealt.groupBy("city", "timestamp", *spec.MEASURES).agg(
        F.min("_seq").alias("first_seq"), F.min_by("ingested_at", "_seq").alias("arrived_at")
    )
    by_arrival = Window.partitionBy("city", "timestamp").orderBy("first_seq")
    return contents.select(
        "city",
        "timestamp",
        F.row_number().over(by_arrival).cast("bigint").alias("version"),
        *spec.MEASURES,
        "first_seq",
        F.lead("first_seq").over(by_arrival).alias("replaced_seq"),
        "arrived_at",
    )


READING_VERSIONS_SQL = f"""
WITH v AS (
  SELECT city, timestamp, {", ".join(spec.MEASURES)}, min(_seq) AS first_seq, arg_min(ingested_at, _seq) AS arrived_at
  FROM ({cleaning.parse_sql("raw_readings", "_seq, ingested_at")})
  WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY city, timestamp, {", ".join(spec.MEASURES)})
SELECT city, timestamp,
       (SELECT count(*) FROM v o WHERE o.city = v.city AND o.timestamp = v.timestamp
                                   AND o.first_seq <= v.first_seq)::BIGINT AS version,
       {", ".join(spec.MEASURES)}, first_seq,
       (SELECT min(o.first_seq) FROM v o WHERE o.city = v.city AND o.timestamp = v.timestamp
                                           AND o.first_seq > v.first_seq) AS replaced_seq, arrived_at
FROM v
"""


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """The hours that differ between two hourly tables: added, removed or changed.

    ``changed_measures`` lists the measures that differ in a changed hour.
    """
    keys = [spec.KEY, spec.TIME]
    before = old.select(*keys, F.struct(*spec.MEASURES).alias("old"))
    after = new.select(*keys, F.struct(*spec.MEASURES).alias("new"))

    def differs(m: str) -> Column:
        a, b = F.col(f"old.{m}"), F.col(f"new.{m}")
        return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))

    names = F.concat_ws(",", *[F.when(differs(m), F.lit(m)) for m in spec.MEASURES])
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(names != "", "changed")
    )
    return (
        before.join(after, keys, "full")
        .select(*keys, change.alias("change"), names.alias("names"))
        .where(F.col("change").isNotNull())
        .select(*keys, "change", F.when(F.col("change") == "changed", F.col("names")).alias("changed_measures"))
    )


def change_report_sql(new_rows_sql: str) -> str:
    """DuckDB statement of the changes from ``hourly_readings`` to ``new_rows_sql``."""
    parts = ", ".join(
        f"CASE WHEN (o.{m} IS NULL) <> (n.{m} IS NULL) OR abs(o.{m} - n.{m}) > {TOLERANCE} THEN '{m}' END"
        for m in spec.MEASURES
    )
    return f"""
WITH n AS ({new_rows_sql})
SELECT city, timestamp, 'added' AS change, NULL AS changed_measures FROM n ANTI JOIN hourly_readings USING (city, timestamp)
UNION ALL
SELECT city, timestamp, 'removed', NULL FROM hourly_readings ANTI JOIN n USING (city, timestamp)
UNION ALL
SELECT * FROM (SELECT city, timestamp, 'changed', concat_ws(',', {parts}) AS names
               FROM hourly_readings o JOIN n USING (city, timestamp)) WHERE names <> ''
"""


def feed_freshness(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """The latest hour each feed delivered for each place, and the hours since then.

    An hour counts when a usable body has a number for it.  Age is measured
    from the last request of the whole table.  Places that never delivered
    appear with nulls.
    """
    parsed = feeds.parse_bodies(payloads)
    hours = [
        table(parsed)
        .where(F.coalesce(*spec.FEEDS[feed]).isNotNull())
        .select("city", F.lit(feed).alias("feed"), parse_timestamp(F.col("time")).alias("hour"))
        for feed, table in (("weather", feeds.weather_hours), ("air_quality", feeds.air_hours))
    ]
    latest = hours[0].unionByName(hours[1]).groupBy("city", "feed").agg(F.max("hour").alias("latest_hour"))
    places = locations.select("city").union(payloads.select("city")).where("city IS NOT NULL").distinct()
    expected = places.select("city", F.explode(F.lit(list(spec.FEEDS))).alias("feed"))
    # One row.
    asked = F.broadcast(payloads.agg(F.max("requested_at").alias("asked")))

    def second(c: str) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    seconds = F.date_diff("asked", "latest_hour").cast("bigint") * 86400 + second("asked") - second("latest_hour")
    return (
        expected.join(latest, ["city", "feed"], "left")
        .crossJoin(asked)
        .select("city", "feed", "latest_hour", F.floor(seconds / 3600).cast("bigint").alias("hours_since"))
    )


FEED_FRESHNESS_SQL = f"""
WITH hours AS (
  SELECT city, 'weather' AS feed, time FROM ({feeds.WEATHER_HOURS_SQL})
  WHERE coalesce({", ".join(spec.WEATHER_MEASURES)}) IS NOT NULL
  UNION ALL
  SELECT city, 'air_quality', time FROM ({feeds.AIR_HOURS_SQL})
  WHERE coalesce({", ".join(spec.AIR_MEASURES)}) IS NOT NULL),
latest AS (SELECT city, feed, max({cleaning._ts_sql("time")})::TIMESTAMP AS latest_hour FROM hours GROUP BY ALL),
expected AS (SELECT city, unnest(['weather', 'air_quality']) AS feed
             FROM (SELECT city FROM locations UNION SELECT city FROM feed_payloads) WHERE city IS NOT NULL)
SELECT city, feed, latest_hour,
       floor(epoch((SELECT max(requested_at) FROM feed_payloads) - latest_hour) / 3600)::BIGINT AS hours_since
FROM expected LEFT JOIN latest USING (city, feed)
"""
