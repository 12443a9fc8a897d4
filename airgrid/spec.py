"""Names, schemas, physical bounds and labels shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "city"
TIME = "timestamp"

# The five weather measures, in feed order.
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "surface_pressure",
]
# The four air-quality measures, in feed order.
AIR_MEASURES = ["pm2_5", "pm10", "nitrogen_dioxide", "ozone"]
MEASURES = WEATHER_MEASURES + AIR_MEASURES
POLLUTANTS = AIR_MEASURES

# Column list and order of the clean hourly table.
CLEAN_COLUMNS = [KEY, TIME] + MEASURES

CLEAN_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField(TIME, T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Inclusive physical ranges used to clamp readings; measures not listed here
# are only floored at zero.
RANGES = {
    "relative_humidity_2m": (0.0, 100.0),
    "surface_pressure": (850.0, 1085.0),
    "temperature_2m": (-10.0, 55.0),
}
NON_NEGATIVE = [m for m in MEASURES if m not in RANGES]

# Feed definitions: which measures each feed delivers.
FEEDS = {"weather": WEATHER_MEASURES, "air_quality": AIR_MEASURES}
FEED_ENDPOINTS = {
    "weather": "https://api.open-meteo.com/v1/forecast",
    "air_quality": "https://air-quality-api.open-meteo.com/v1/air-quality",
}
PAST_DAYS = 30

# Labels of the analyses.
WEEKEND = "Weekend"
WEEKDAY = "Weekday"
DAYTIME = "Daytime (6 AM - 6 PM)"
NIGHTTIME = "Nighttime (6 PM - 6 AM)"
MORNING_RUSH = "1. Morning Rush (7-10 AM)"
EVENING_RUSH = "2. Evening Rush (5-9 PM)"
LATE_NIGHT = "3. Late Night"
OFF_PEAK = "4. Midday / Off-Peak"

# Heat-stress tiers: (inclusive lower bound in degrees C, label, sort order).
HEAT_STRESS_TIERS = [
    (54.0, "Extreme Danger", 5),
    (41.0, "Danger", 4),
    (32.0, "Extreme Caution", 3),
    (27.0, "Caution", 2),
]
HEAT_STRESS_BASE = ("Normal", 1)

# Rain split of the intensity analysis, in mm per hour.
HEAVY_RAIN_ABOVE = 1.0

RAW_TEXT_COLUMNS = [KEY, TIME] + MEASURES
