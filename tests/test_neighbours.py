import datetime as dt

from airgrid import spec
from airgrid.operators import neighbours


def test_nearest_places_across_the_date_line(spark):
    """Made-up places: two near ones beyond 180 degrees, one at the same spot, and one far away."""
    places = [("A", 0.0, 179.9), ("B", 0.0, -179.9), ("C", 0.0, 179.0), ("D", 50.0, 0.0), ("E", 0.0, 179.0)]
    locations = spark.createDataFrame(places, "city string, lat double, lon double")
    hour = dt.datetime(2025, 6, 1, 5)
    levels = {"B": 10.0, "C": 20.0, "D": 90.0, "X": 500.0}
    rows = [(c, t, *[v if m == "pm2_5" else None for m in spec.MEASURES]) for c, v in levels.items() for t in (hour, hour.replace(minute=30))]
    found = neighbours.estimate_from_neighbours(locations, spark.createDataFrame(rows, spec.CLEAN_SCHEMA), 2)
    got = {(r["city"], r["pollutant"]): r for r in found.collect()}
    assert got.keys() == {("A", "pm2_5"), ("E", "pm2_5")}
    near, far = 0.2, 0.9  # degrees from A to B and C
    assert abs(got["A", "pm2_5"]["estimate"] - (10 / near**2 + 20 / far**2) / (1 / near**2 + 1 / far**2)) < 1e-6
    assert got["E", "pm2_5"]["estimate"] == 20.0 and got["E", "pm2_5"]["neighbours"] == 2
