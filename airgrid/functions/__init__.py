"""Column expressions: text clean-up, parsing, rounding, calendar buckets, heat."""

from airgrid.functions.calendar import day_number, day_type, reading_date, time_of_day, time_period
from airgrid.functions.heat import heat_index_c, heat_stress
from airgrid.functions.parsing import (
    finite,
    number_core,
    number_from_core,
    parse_number,
    parse_timestamp,
    strip_white_space,
    timestamp_core,
    timestamp_from_core,
)
from airgrid.functions.rounding import round2
from airgrid.functions.text import (
    collapse_white_space,
    normalize_header,
    normalize_text,
    title_case,
)

__all__ = [
    "collapse_white_space",
    "day_number",
    "day_type",
    "finite",
    "heat_index_c",
    "heat_stress",
    "normalize_header",
    "normalize_text",
    "number_core",
    "number_from_core",
    "parse_number",
    "parse_timestamp",
    "reading_date",
    "round2",
    "strip_white_space",
    "time_of_day",
    "time_period",
    "timestamp_core",
    "timestamp_from_core",
    "title_case",
]
