"""Hourly forecast and air-quality feeds: requests, bodies and their hours.

A feed body is JSON whose member ``hourly`` holds parallel arrays: ``time``
and one array per measure.  Bodies are parsed once into Spark's VARIANT
type (JVM-side, no Python), checked against the feed's schema, and exploded
into one row per hour.  The weather and air-quality hours of one run and
place are matched on their exact time text by an equi-join.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import spread

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _array(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.hourly.{name}", "array<variant>")


def _number(e: Column) -> Column:
    """A JSON number as double; null for JSON null, text, booleans, objects."""
    return F.when(F.schema_of_variant(e).rlike(_NUMERIC), F.try_variant_get(e, "$", "double"))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Feed rows with their parsed arrays and a ``usable`` flag.

    A body is usable when it is a JSON object whose ``hourly`` is an object
    holding an array ``time`` and one array per measure of its feed, all of
    the same length.  ``reason`` is the body's string member ``reason``.
    """
    v = F.try_parse_json(F.col("body"))
    staged = spread(payloads).select(
        "fetch_id", "run_id", "city", "feed", "requested_at", v.alias("_v")
    )
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    reason_v = F.try_variant_get("_v", "$.reason", "variant")
    reason = F.when(
        is_object & (F.schema_of_variant(reason_v) == "STRING"),
        F.try_variant_get("_v", "$.reason", "string"),
    )
    hourly_object = F.coalesce(
        F.schema_of_variant(F.try_variant_get("_v", "$.hourly", "variant")).startswith("OBJECT"),
        F.lit(False),
    )
    times = _array(F.col("_v"), "time")
    cols = {"_times": times}
    for m in spec.MEASURES:
        cols[f"_a_{m}"] = _array(F.col("_v"), m)
    staged = staged.select(
        "fetch_id", "run_id", "city", "feed", "requested_at",
        is_object.alias("_is_object"), hourly_object.alias("_hourly_object"),
        reason.alias("reason"), *[c.alias(n) for n, c in cols.items()],
    )

    def complete(measures: list[str]) -> Column:
        ok = F.col("_times").isNotNull()
        for m in measures:
            ok = ok & F.col(f"_a_{m}").isNotNull() & (F.size(f"_a_{m}") == F.size("_times"))
        return ok

    usable = (
        F.col("_is_object")
        & F.col("_hourly_object")
        & F.when(F.col("feed") == "weather", complete(spec.WEATHER_MEASURES))
        .when(F.col("feed") == "air_quality", complete(spec.AIR_MEASURES))
        .otherwise(F.lit(False))
    )
    return staged.withColumn("usable", F.coalesce(usable, F.lit(False)))


def _feed_hours(parsed: DataFrame, feed: str, measures: list[str]) -> DataFrame:
    """One row per position of each usable body of ``feed``."""
    body = parsed.where(F.col("feed") == feed)
    zipped = F.arrays_zip(
        F.transform("_times", lambda e: F.try_variant_get(e, "$", "string")).alias("time"),
        *[F.transform(f"_a_{m}", _number).alias(m) for m in measures],
    )
    # A filter on ``usable`` would be pushed below the parse and parse each body again.
    hours = body.select(
        "fetch_id", "run_id", "city", F.posexplode_outer(F.when(F.col("usable"), zipped)).alias("position", "_h")
    )
    return hours.where("position IS NOT NULL").select("fetch_id", "run_id", "city", "position", "_h.time", *[f"_h.{m}" for m in measures])


def weather_hours(parsed: DataFrame) -> DataFrame:
    return _feed_hours(parsed, "weather", spec.WEATHER_MEASURES)


def air_hours(parsed: DataFrame) -> DataFrame:
    return _feed_hours(parsed, "air_quality", spec.AIR_MEASURES)


def payload_hours(parsed: DataFrame) -> DataFrame:
    """Long rows (fetch, position, time, variable, value) of every usable body."""
    parts = []
    for feed, measures in spec.FEEDS.items():
        hours = _feed_hours(parsed, feed, measures)
        pairs = F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("value"))
                          for m in measures])
        parts.append(
            hours.select(
                "fetch_id", "run_id", "city", F.lit(feed).alias("feed"),
                F.col("position").cast("int").alias("position"), "time", F.inline(pairs),
            )
        )
    return parts[0].unionByName(parts[1])


def matched_hours(parsed: DataFrame) -> DataFrame:
    """Weather and air hours of one run and place joined on their exact time text.

    Keeps both array positions (``_wpos``, ``_apos``) for arrival ordering.
    A repeated time multiplies rows, as an inner join does.
    """
    w = weather_hours(parsed).select(
        "run_id", "city", "time", F.col("position").alias("_wpos"), *spec.WEATHER_MEASURES
    )
    a = air_hours(parsed).select(
        "run_id", "city", "time", F.col("position").alias("_apos"), *spec.AIR_MEASURES
    )
    return w.join(a, ["run_id", "city", "time"], "inner")


INGEST_COLUMNS = ["run_id", "city", "timestamp"] + spec.MEASURES


def ingest_feeds(parsed: DataFrame, keep_positions: bool = False) -> DataFrame:
    """Raw hourly readings: one row per hour present in both feeds of a run and place."""
    rows = matched_hours(parsed).withColumnRenamed("time", "timestamp")
    extra = ["_wpos", "_apos"] if keep_positions else []
    return rows.select(*INGEST_COLUMNS, *extra)


def ingest_rejections(parsed: DataFrame) -> DataFrame:
    """Each run and place whose two feeds are not both present and usable."""
    def flag(feed: str, col: str) -> Column:
        return F.max(F.when(F.col("feed") == feed, F.col(col)))

    per_pair = parsed.groupBy("run_id", "city").agg(
        F.coalesce(flag("weather", "usable"), F.lit(False)).alias("weather_ok"),
        F.coalesce(flag("air_quality", "usable"), F.lit(False)).alias("air_ok"),
        flag("weather", "reason").alias("weather_reason"),
        flag("air_quality", "reason").alias("air_reason"),
    )
    return per_pair.where(~(F.col("weather_ok") & F.col("air_ok")))


def feed_alignment_report(parsed: DataFrame) -> DataFrame:
    """Per usable pair: hours each feed delivered, hours matched and hours dropped."""
    sizes = parsed.where(F.col("usable")).groupBy("run_id", "city").agg(
        F.max(F.when(F.col("feed") == "weather", F.size("_times"))).alias("weather_hours"),
        F.max(F.when(F.col("feed") == "air_quality", F.size("_times"))).alias("air_hours"),
    ).where(F.col("weather_hours").isNotNull() & F.col("air_hours").isNotNull())
    joined = matched_hours(parsed).groupBy("run_id", "city").agg(
        F.count(F.lit(1)).alias("matched_hours"),
        F.count_distinct("_wpos").alias("_wmatched"),
        F.count_distinct("_apos").alias("_amatched"),
    )
    return sizes.join(joined, ["run_id", "city"], "left").select(
        "run_id",
        "city",
        F.col("weather_hours").cast("bigint"),
        F.col("air_hours").cast("bigint"),
        F.coalesce("matched_hours", F.lit(0)).cast("bigint").alias("matched_hours"),
        (F.col("weather_hours") - F.coalesce("_wmatched", F.lit(0))).cast("bigint")
        .alias("dropped_weather_hours"),
        (F.col("air_hours") - F.coalesce("_amatched", F.lit(0))).cast("bigint")
        .alias("dropped_air_hours"),
    )


def plan_requests(locations: DataFrame, past_days: int = spec.PAST_DAYS) -> DataFrame:
    """One request per place and feed with coordinates, variables and look-back.

    The feed table has one row per feed, so it is broadcast to the places.
    """
    spark = locations.sparkSession
    feeds = spark.createDataFrame(
        [(f, ",".join(ms), spec.FEED_ENDPOINTS[f]) for f, ms in spec.FEEDS.items()],
        "feed string, variables string, endpoint string",
    )
    return locations.crossJoin(F.broadcast(feeds)).select(
        "city",
        "feed",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "variables",
        F.lit(past_days).cast("int").alias("past_days"),
        "endpoint",
    )


def request_url(requests: DataFrame) -> Column:
    """Full request URL of a planned request row."""
    return F.concat(
        F.col("endpoint"), F.lit("?latitude="), F.col("latitude").cast("string"),
        F.lit("&longitude="), F.col("longitude").cast("string"),
        F.lit("&hourly="), F.col("variables"),
        F.lit("&past_days="), F.col("past_days").cast("string"),
    )


def http_get(url: str, timeout: float = 30.0, attempts: int = 3) -> str:
    """Body of a GET request; a failure becomes a JSON body with ``reason``.

    A service that is busy or failing (429 or 5xx) is asked again after a pause.
    """
    import json
    import time

    last = "no attempt"
    for i in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            if i == attempts - 1 or (e.code != 429 and e.code < 500):
                return e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as e:
            last = str(e)
        if i < attempts - 1:
            time.sleep(min(2 ** i, 10))
    return json.dumps({"error": True, "reason": f"request failed: {last}"})


BODIES_AT_ONCE = 50

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch_payloads(
    requests: DataFrame,
    run_id: int,
    transport: Callable[[str], str] = http_get,
    archive: DataFrame | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every planned request on the executors and return feed payload rows.

    Requests are spread over ``parallelism`` tasks; each task calls
    ``transport`` per URL.  Requests whose URL is in ``archive`` (url, body)
    reuse the archived body instead of calling the service.  The bodies are
    written once and read back, so later steps never call a service again.
    ``requested_at`` is in UTC.
    """
    spark = requests.sparkSession
    planned = requests.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "city", "feed",
        request_url(requests).alias("url"),
    ).withColumn("fetch_id", F.xxhash64("run_id", "city", "feed"))
    if archive is not None:
        planned = planned.join(archive.select("url", F.col("body").alias("_archived")), "url", "left")
    else:
        planned = planned.withColumn("_archived", F.lit(None).cast("string"))
    n = parallelism or spark.sparkContext.defaultParallelism

    def fetch(batches):
        import datetime

        import pandas as pd

        for batch in batches:
            # Few bodies at a time, as each may be long.
            for start in range(0, len(batch), BODIES_AT_ONCE):
                pdf = batch.iloc[start:start + BODIES_AT_ONCE]
                bodies, stamps = [], []
                for url, archived in zip(pdf["url"], pdf["_archived"]):
                    stamps.append(datetime.datetime.now(datetime.UTC).replace(tzinfo=None))
                    bodies.append(archived if isinstance(archived, str) else transport(url))
                yield pd.DataFrame({
                    "fetch_id": pdf["fetch_id"], "run_id": pdf["run_id"], "city": pdf["city"],
                    "feed": pdf["feed"], "requested_at": stamps, "body": bodies,
                })

    return materialize(planned.repartition(n, "url").mapInPandas(fetch, PAYLOAD_SCHEMA), "feed-bodies")


# DuckDB statements of the feed rules over a view ``feed_payloads``, using
# DuckDB's JSON functions; used to test the Spark plans.
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"


def _usable_sql(measures: list[str]) -> str:
    return " AND ".join(
        f"coalesce(json_type(j, '$.hourly.{m}') = 'ARRAY' AND json_array_length(j, '$.hourly.{m}') = n, false)"
        for m in measures
    )


PARSED_BODIES_SQL = f"""
SELECT fetch_id, run_id, city, feed, j, n, is_obj,
       CASE WHEN is_obj AND json_type(j, '$.reason') = 'VARCHAR'
            THEN json_extract_string(j, '$.reason') END AS reason,
       is_obj AND coalesce(json_type(j, '$.hourly') = 'OBJECT', false)
         AND coalesce(json_type(j, '$.hourly.time') = 'ARRAY', false)
         AND CASE WHEN feed = 'weather' THEN {_usable_sql(spec.WEATHER_MEASURES)}
                  WHEN feed = 'air_quality' THEN {_usable_sql(spec.AIR_MEASURES)}
                  ELSE false END AS usable
FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
             json_array_length(j, '$.hourly.time') AS n
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM feed_payloads))
"""


def _hours_sql(feed: str, measures: list[str]) -> str:
    vals = ", ".join(
        f"CASE WHEN json_type(j, '$.hourly.{m}[' || p || ']') IN {_NUM_TYPES} "
        f"THEN json_extract(j, '$.hourly.{m}[' || p || ']')::DOUBLE END AS {m}"
        for m in measures
    )
    return f"""
SELECT fetch_id, run_id, city, p::INTEGER AS position,
       json_extract_string(j, '$.hourly.time[' || p || ']') AS time, {vals}
FROM (SELECT * FROM ({PARSED_BODIES_SQL}) WHERE usable AND feed = '{feed}'), range(n::BIGINT) r(p)
"""


WEATHER_HOURS_SQL = _hours_sql("weather", spec.WEATHER_MEASURES)
AIR_HOURS_SQL = _hours_sql("air_quality", spec.AIR_MEASURES)

INGEST_FEEDS_SQL = f"""
SELECT w.run_id, w.city, w.time AS timestamp, {", ".join(f"w.{m}" for m in spec.WEATHER_MEASURES)},
       {", ".join(f"a.{m}" for m in spec.AIR_MEASURES)}
FROM ({WEATHER_HOURS_SQL}) w JOIN ({AIR_HOURS_SQL}) a
  ON a.run_id = w.run_id AND a.city = w.city AND a.time = w.time
"""

INGEST_REJECTIONS_SQL = f"""
SELECT run_id, city,
       coalesce(bool_or(usable) FILTER (WHERE feed = 'weather'), false) AS weather_ok,
       coalesce(bool_or(usable) FILTER (WHERE feed = 'air_quality'), false) AS air_ok,
       max(reason) FILTER (WHERE feed = 'weather') AS weather_reason,
       max(reason) FILTER (WHERE feed = 'air_quality') AS air_reason
FROM ({PARSED_BODIES_SQL}) GROUP BY run_id, city
HAVING NOT (weather_ok AND air_ok)
"""

PAYLOAD_HOURS_SQL = " UNION ALL ".join(
    f"""SELECT fetch_id, run_id, city, '{feed}' AS feed, position, time, variable, value
FROM ({_hours_sql(feed, ms)}) UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(ms)}))"""
    for feed, ms in spec.FEEDS.items()
)

FEED_ALIGNMENT_REPORT_SQL = f"""
WITH w AS ({WEATHER_HOURS_SQL}), a AS ({AIR_HOURS_SQL}),
sizes AS (SELECT run_id, city,
                 max(n) FILTER (WHERE feed = 'weather') AS weather_hours,
                 max(n) FILTER (WHERE feed = 'air_quality') AS air_hours
          FROM ({PARSED_BODIES_SQL}) WHERE usable GROUP BY 1, 2)
SELECT s.run_id, s.city, s.weather_hours::BIGINT AS weather_hours, s.air_hours::BIGINT AS air_hours,
  (SELECT count(*) FROM w JOIN a ON a.run_id = w.run_id AND a.city = w.city AND a.time = w.time
   WHERE w.run_id = s.run_id AND w.city = s.city)::BIGINT AS matched_hours,
  (s.weather_hours - (SELECT count(*) FROM w WHERE w.run_id = s.run_id AND w.city = s.city
     AND EXISTS (SELECT 1 FROM a WHERE a.run_id = w.run_id AND a.city = w.city AND a.time = w.time)))::BIGINT
     AS dropped_weather_hours,
  (s.air_hours - (SELECT count(*) FROM a WHERE a.run_id = s.run_id AND a.city = s.city
     AND EXISTS (SELECT 1 FROM w WHERE w.run_id = a.run_id AND w.city = a.city AND w.time = a.time)))::BIGINT
     AS dropped_air_hours
FROM sizes s WHERE s.weather_hours IS NOT NULL AND s.air_hours IS NOT NULL
"""

PLAN_REQUESTS_SQL = f"""
SELECT city, feed, lat AS latitude, lon AS longitude, variables, 30 AS past_days
FROM locations, (VALUES ('weather', '{",".join(spec.WEATHER_MEASURES)}'),
                        ('air_quality', '{",".join(spec.AIR_MEASURES)}')) f(feed, variables)
"""
