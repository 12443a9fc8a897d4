import datetime as dt

from conftest import data_dir
from duck import assert_same, duck

from airgrid import jobs
from airgrid.operators import similar
from airgrid.operators.similar import SIMILAR_DAYS_SQL, similar_days

START = dt.datetime(2025, 6, 1)


def hours(city, day, level, skip=()):
    return [(city, START + dt.timedelta(days=day, hours=h), None if h in skip else level + h % 3) for h in range(24)]


def find(spark, rows, **options):
    filled = spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, pm2_5 double")
    found = similar_days(filled, **options).orderBy("city", "position").collect()
    return [(r["city"], r["day"].day, r["position"], r["similar_city"], r["similar_day"].day, round(r["distance"], 6)) for r in found]


def test_more_places_than_one_search_distance_serves(spark):
    assert_same(jobs.similar_days(spark, data_dir("sf0.01")), duck(data_dir("sf0.01")), SIMILAR_DAYS_SQL)


def test_nearest_earlier_days_of_any_place(spark):
    """Made-up days of even level: the distance is the difference times the root of 24."""
    rows = hours("A", 0, 10.0) + hours("A", 1, 500.0) + hours("A", 2, 12.0) + hours("B", 1, 12.0) + hours("B", 3, 14.0, skip=[5])
    root = 24**0.5
    assert find(spark, rows, count=2) == [
        ("A", 3, 1, "B", 2, 0.0),
        ("A", 3, 2, "A", 1, round(2 * root, 6)),
        ("B", 2, 1, "A", 1, round(2 * root, 6)),
    ]
    assert [r[3:5] for r in find(spark, rows) if r[0] == "A"] == [("B", 2), ("A", 1), ("A", 2)]


def test_odd_rows(spark):
    """Ties go by place and day; a place without a name, unusable values and empty tables do no harm."""
    rows = hours("B", 0, 5.0) + hours("A", 0, 5.0) + hours(None, 1, 5.0) + hours("C", 1, float("nan")) + hours("B", 0, 5.0)
    assert find(spark, rows) == [(None, 2, 1, "A", 1, 0.0), (None, 2, 2, "B", 1, 0.0)]
    assert find(spark, []) == []


def test_days_in_several_blocks_match_a_comparison_of_all(spark, monkeypatch):
    """Made-up days, many of them equal, in blocks of a few days."""
    monkeypatch.setattr(similar, "BLOCK_DAYS", 7)
    levels = {(f"P{p:02}", d): float((p * 7 + d * 5) % 9) for p in range(12) for d in range(4)}
    got = find(spark, [row for (city, d), level in levels.items() for row in hours(city, d, level)], count=3)
    want = []
    for city in sorted({c for c, _ in levels}):
        past = sorted((abs(levels[city, 3] - v) * 24**0.5, c, d + 1) for (c, d), v in levels.items() if d < 3)
        want += [(city, 4, i, c, d, round(x, 6)) for i, (x, c, d) in enumerate(past[:3], 1)]
    assert got == want


def test_the_number_of_jobs_does_not_follow_the_distances(spark):
    """Made-up days that lie ever further apart are found in as many Spark jobs as days that are alike."""
    def jobs_for(group, levels):
        spark.sparkContext.setJobGroup(group, group)
        find(spark, [row for i, level in enumerate(levels) for row in hours(f"P{i}", i, level)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for("far", [10.0**i for i in range(6)]) <= jobs_for("near", [10.0] * 6) + 2
