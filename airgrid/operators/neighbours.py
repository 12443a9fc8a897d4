"""Pollutants that a place doesn't measure, estimated from the nearest places that do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import spec
from airgrid.operators.measures import POLLUTANT_LONG_SQL, pollutant_long
from airgrid.sources.scratch import materialize

EARTH_KM = 6371.0
NEIGHBOURS = 5
SAME_PLACE_KM = 0.001
# The search starts with places this near and widens where they don't suffice.
FIRST_KM, WIDEN = 20.0, 8.0
HALF_AROUND_KM = 20_100.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the great circle."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(edge: float) -> list[Column]:
    """The cube, of ``edge`` kilometres, in which a place lies on the globe."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(EARTH_KM * c / edge).alias(n) for c, n in zip(place, "xyz")]


def _within(asking: DataFrame, donors: DataFrame, radius: float) -> DataFrame:
    """(city, pollutant, donor, km) of the donors within ``radius`` of each place.

    A straight line is never longer than the way along the globe, so they lie in
    the place's own cube or one that touches it.
    """
    around = F.explode(F.expr("sequence(-1, 1)"))
    cells = asking.select("city", "pollutant", "lat", "lon", *_cell(radius))
    for axis in "xyz":
        cells = cells.withColumn("_step", around).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    others = donors.select(F.col("city").alias("donor"), "pollutant", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *_cell(radius))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return cells.join(others, ["pollutant", "x", "y", "z"]).select("city", "pollutant", "donor", km.alias("km")).where(F.col("km") <= radius)


def estimate_from_neighbours(locations: DataFrame, hourly: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Hourly estimates of each pollutant for the places that never report it.

    Each full hour takes the nearest places with a value at that very time,
    weighted by one over the squared distance; places less than a metre away
    count alone.  Rows: city, pollutant, timestamp, estimate, neighbours (how many
    were used) and nearest_km.

    The search goes outwards in rings, and only hours that still lack neighbours
    go on to the next, so places are never paired with all others.
    """
    places = locations.select("city", "lat", "lon")
    values = pollutant_long(hourly).where("value IS NOT NULL").join(places.select("city"), "city", "left_semi")
    known = values.select("city", "pollutant").distinct()
    every = places.withColumn("pollutant", F.explode(F.array(*map(F.lit, spec.POLLUTANTS))))
    donors = materialize(every.join(known, ["city", "pollutant"], "left_semi"), "neighbour-donors")
    asking = materialize(every.join(known, ["city", "pollutant"], "left_anti"), "neighbour-places")
    on_the_hour = values.where("timestamp = date_trunc('hour', timestamp)").select(
        F.col("city").alias("donor"), "pollutant", "timestamp", "value"
    )
    on_the_hour = materialize(on_the_hour, "neighbour-values")
    hours = on_the_hour.select("pollutant", "timestamp").distinct()
    open_hours = asking.select("city", "pollutant").join(hours, "pollutant")

    key = ["city", "pollutant", "timestamp"]
    hour = Window.partitionBy(*key)
    close = F.col("km") < SAME_PLACE_KM
    weight = F.when(~close, 1 / F.col("km") ** 2)
    estimate = F.coalesce(F.avg(F.when(close, F.col("value"))), F.sum(F.col("value") * weight) / F.sum(weight))
    found, radius = None, FIRST_KM
    while True:
        last = radius >= HALF_AROUND_KM
        ranked = (
            _within(asking, donors, radius)
            .join(on_the_hour, ["pollutant", "donor"])
            .join(open_hours, key, "left_semi")
            .withColumn("place", F.row_number().over(hour.orderBy("km", "donor")))
            .where(F.col("place") <= neighbours)
        )
        done = ranked.groupBy(*key).agg(
            estimate.alias("estimate"), F.count("*").alias("neighbours"), F.min("km").alias("nearest_km")
        )
        done = materialize(done if last else done.where(F.col("neighbours") >= neighbours), "neighbour-estimates")
        found = done if found is None else found.unionByName(done)
        if last:
            return found
        open_hours = materialize(open_hours.join(done, key, "left_anti"), "neighbour-hours")
        if open_hours.isEmpty():
            return found
        asking = asking.join(open_hours.select("city", "pollutant").distinct(), ["city", "pollutant"], "left_semi")
        radius *= WIDEN


ESTIMATE_FROM_NEIGHBOURS_SQL = f"""
WITH v AS (SELECT l.city, l.lat, l.lon, pollutant, timestamp, value
           FROM ({POLLUTANT_LONG_SQL}) p JOIN locations l USING (city) WHERE value IS NOT NULL),
asking AS (SELECT l.*, pollutant FROM locations l, (SELECT unnest({spec.POLLUTANTS}) AS pollutant) q
           WHERE (l.city, pollutant) NOT IN (SELECT city, pollutant FROM v)),
pairs AS (
  SELECT a.city, a.pollutant, v.timestamp, v.value, v.city AS donor,
         2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin(radians(v.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - a.lon) / 2), 2)))) AS km
  FROM asking a JOIN v ON v.pollutant = a.pollutant AND v.timestamp = date_trunc('hour', v.timestamp)),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city, pollutant, timestamp ORDER BY km, donor) <= {NEIGHBOURS})
SELECT city, pollutant, timestamp,
       coalesce(avg(value) FILTER (WHERE km < {SAME_PLACE_KM}), sum(value / (km * km)) / sum(1 / (km * km))) AS estimate,
       count(*)::BIGINT AS neighbours, min(km) AS nearest_km
FROM near GROUP BY ALL
"""
