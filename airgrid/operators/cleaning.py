"""Row-level cleaning of landed readings: names, parsing, duplicates, ranges.

Raw lines arrive as text.  They are typed leniently (unreadable values
become null), rows without a usable place or time are set aside, repeated
and corrected lines are resolved, and impossible values are repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec
from airgrid.functions import (
    normalize_header,
    normalize_text,
    number_core,
    number_from_core,
    parse_timestamp,
    timestamp_core,
    timestamp_from_core,
)
from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import deal, spread


def _alias_table(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.col("alias").alias("_canon"), F.col("city").alias("_alias_city"))


def spelling_map(texts: DataFrame, aliases: DataFrame, text_col: str = "city") -> DataFrame:
    """Canonical name of each distinct spelling in ``text_col``: (_spelling, _canonical).

    Spellings are deduplicated first (a partial aggregation), so the text
    functions and the alias lookup run once per spelling, not once per line.
    """
    spellings = texts.select(F.col(text_col).alias("_spelling")).where(
        F.col("_spelling").isNotNull()).distinct()
    staged = spellings.withColumn("_canon", normalize_text(F.col("_spelling")))
    joined = lookup_join(staged, _alias_table(aliases), "_canon", "left")
    return joined.select("_spelling", F.coalesce("_alias_city", "_canon").alias("_canonical"))


def canonical_city(df: DataFrame, aliases: DataFrame, text_col: str = "city",
                   out_col: str = "city") -> DataFrame:
    """Add ``out_col``: the normalised spelling of ``text_col``, old names replaced.

    The distinct spellings are normalised once and joined back; the map has
    one row per spelling, so it is broadcast when its counted size allows.
    Columns of ``df`` keep their order; ``out_col`` replaces ``text_col`` in
    place when they share a name, else it is appended.
    """
    cols = df.columns
    # Written once: the map is counted, then broadcast or joined.
    mapping = materialize(spelling_map(df, aliases, text_col), "spellings")
    joined = lookup_join(df, mapping, df[text_col] == mapping["_spelling"], "left")
    city = F.col("_canonical").alias(out_col)
    if out_col in cols:
        return joined.select(*[city if c == out_col else df[c] for c in cols])
    return joined.select(*[df[c] for c in cols], city)


def normalize_city_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical place name of every distinct raw spelling."""
    return spelling_map(raw, aliases, "city").select(
        F.col("_spelling").alias("raw_city"), F.col("_canonical").alias("city"))


def parse_readings(raw: DataFrame, aliases: DataFrame, keep: list[str] | None = None,
                   seq: str = "_seq") -> DataFrame:
    """Typed readings: canonical city, zone-less timestamp, nine doubles.

    Nothing is dropped.  ``keep`` lists extra raw columns to carry along.
    The accepted text of each value is extracted in one projection and cast
    in the next, so every regular expression runs once per value.
    """
    keep = keep or []
    cores = spread(raw).select(
        F.col(seq),
        *[F.col(k) for k in keep],
        F.col("city"),
        timestamp_core(F.col("timestamp")).alias("timestamp"),
        *[number_core(F.col(m)).alias(m) for m in spec.MEASURES],
    )
    typed = cores.select(
        F.col(seq),
        *[F.col(k) for k in keep],
        F.col("city"),
        timestamp_from_core(F.col("timestamp")).alias("timestamp"),
        *[number_from_core(F.col(m)).alias(m) for m in spec.MEASURES],
    )
    return canonical_city(typed, aliases, "city", "city").select(
        seq, "city", "timestamp", *spec.MEASURES, *keep
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Rows with both a place and a time."""
    return parsed.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())


def quarantine_reason() -> Column:
    return (
        F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("city").isNull(), F.lit("missing_city"))
    )


def quarantine_rows(df: DataFrame, seq: str = "_seq", keep: list[str] | None = None) -> DataFrame:
    """Rows of a text table the cleaning cannot use, with their original text
    and the reason: 'bad_timestamp' (whatever the city), else 'missing_city'."""
    keep = keep if keep is not None else ["source_file"]
    flagged = df.select(
        F.col(seq),
        *[F.col(k) for k in keep],
        F.col("city").alias("city_text"),
        F.col("timestamp").alias("timestamp_text"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        normalize_text(F.col("city")).alias("city"),
    )
    # Aliases map one non-empty name to another, so they cannot turn a
    # missing city into a present one: the alias lookup is not needed here.
    return flagged.select(
        seq, *keep, "city_text", "timestamp_text", quarantine_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def quarantine_raw_rows(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw rows the cleaning cannot use, with their original text and the reason."""
    return quarantine_rows(raw, "_seq", ["source_file"])


def drop_exact_duplicates(df: DataFrame, order: str = "_seq") -> DataFrame:
    """Keep the earliest arrival of each exact copy (place, time and all measures).

    Grouping treats null as equal to null.  ``_copies`` counts the merged rows.
    """
    return df.groupBy("city", "timestamp", *spec.MEASURES).agg(
        F.min(order).alias(order), F.count(F.lit(1)).alias("_copies")
    )


def keep_last(df: DataFrame, order: str = "_seq") -> DataFrame:
    """Keep the latest arrival per (place, time).

    An aggregation taking each measure at the maximum ``order``: partial
    aggregation collapses each key inside the input tasks, so a key with
    many corrections never gathers its rows in one place.  ``order`` must be
    unique; ``_contents`` counts the distinct contents the key had.
    """
    return df.groupBy("city", "timestamp").agg(
        *[F.max_by(m, order).alias(m) for m in spec.MEASURES],
        F.max(order).alias(order),
        F.count(F.lit(1)).alias("_contents"),
    )


def dedupe_readings(readings: DataFrame, order: str = "_seq") -> DataFrame:
    """Drop exact copies keeping the first, then keep the last row per (place, time).

    For one key whose contents arrive as A, B, A the result is B.  The
    output keeps ``order`` of the winning row and ``_contents``.
    """
    # Dealing lines out by key first serves both groupings with one shuffle.
    dealt = deal(usable(readings), readings.count(), "city", "timestamp")
    return keep_last(drop_exact_duplicates(dealt, order), order)


def clamp(c: Column, low: float | None, high: float | None) -> Column:
    """Clamp into [low, high]; null stays null."""
    out = c
    if low is not None:
        out = F.when(out < low, F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(out > high, F.lit(high)).otherwise(out)
    return out


def out_of_range(m: str) -> Column:
    """True where a measure lies outside its physical range."""
    c = F.col(m)
    if m in spec.RANGES:
        low, high = spec.RANGES[m]
        return (c < low) | (c > high)
    return c < 0


def repair_ranges(df: DataFrame) -> DataFrame:
    """Clamp to physical ranges, floor other measures at 0, raise PM10 to PM2.5."""
    fixed = {}
    for m in spec.MEASURES:
        low, high = spec.RANGES.get(m, (0.0, None))
        fixed[m] = clamp(F.col(m), low, high)
    pm10 = F.when(fixed["pm10"] < fixed["pm2_5"], fixed["pm2_5"]).otherwise(fixed["pm10"])
    fixed["pm10"] = pm10
    return df.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in df.columns])


def range_violations(parsed: DataFrame) -> DataFrame:
    """Out-of-range values per measure and PM10-below-PM2.5 rows, before repair."""
    counts = [F.count_if(out_of_range(m)).alias(m) for m in spec.MEASURES]
    counts.append(F.count_if(F.col("pm10") < F.col("pm2_5")).alias("pm10_below_pm2_5"))
    wide = parsed.agg(*counts)
    names = spec.MEASURES + ["pm10_below_pm2_5"]
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("n")) for n in names]))
    )


def duplicate_counts(parsed: DataFrame) -> DataFrame:
    """Surplus exact copies and surplus readings per (place, time), in one row."""
    contents = drop_exact_duplicates(usable(parsed))
    per_key = contents.groupBy("city", "timestamp").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("contents")
    )
    return per_key.agg(
        (F.sum("rows") - F.sum("contents")).alias("exact_duplicates"),
        (F.sum("contents") - F.count(F.lit(1))).alias("key_duplicates"),
    ).select(
        F.coalesce("exact_duplicates", F.lit(0)).cast("bigint").alias("exact_duplicates"),
        F.coalesce("key_duplicates", F.lit(0)).cast("bigint").alias("key_duplicates"),
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Delivered headers with their snake-case form, in stored order."""
    rows = [(i + 1, c, normalize_header(c)) for i, c in enumerate(df.columns)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("original", T.StringType()),
            T.StructField("normalized", T.StringType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def with_normalized_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


STAGED_COLUMNS = ["source", "seq"] + spec.RAW_TEXT_COLUMNS


def stage_raw_sources(raw: DataFrame, partner: DataFrame) -> DataFrame:
    """Raw lines and partner export lines as one table of untouched text."""
    partner = with_normalized_headers(partner)
    raw_part = raw.select(
        F.lit("raw").alias("source"), F.col("_seq").alias("seq"), *spec.RAW_TEXT_COLUMNS
    )
    partner_part = partner.select(
        F.lit("partner").alias("source"),
        F.col("line_no").alias("seq"),
        *[F.col(c).cast("string").alias(c) if c in partner.columns else F.lit(None).cast("string").alias(c)
          for c in spec.RAW_TEXT_COLUMNS],
    )
    return raw_part.unionByName(partner_part)


# DuckDB statements of the same rules over views ``raw_readings`` and
# ``place_aliases``, used to test the Spark plans.
_WS = r"[\s\p{Z}\x{85}]+"
_LETTER = r"^\p{L}$"


def _title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: CASE "
        f"WHEN regexp_matches(substr({x}, i, 1), '{_LETTER}') AND "
        f"(i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '{_LETTER}')) "
        f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')"
    )


def _canon_sql(x: str) -> str:
    collapsed = f"trim(regexp_replace({x}, '{_WS}', ' ', 'g'))"
    return f"CASE WHEN {collapsed} <> '' THEN {_title_sql(collapsed)} END"


def _strip_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{_WS}', ''), '{_WS}$', '')"


_TS_RE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?$"
_NUM_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _ts_sql(x: str) -> str:
    t = _strip_sql(x)
    return (
        f"CASE WHEN regexp_matches({t}, '{_TS_RE}') THEN try_strptime("
        f"regexp_extract({t}, '{_TS_RE}', 1) || ' ' || regexp_extract({t}, '{_TS_RE}', 2) || "
        f"coalesce(nullif(regexp_extract({t}, '{_TS_RE}', 3), ''), ':00'), '%Y-%m-%d %H:%M:%S') END"
    )


def _num_sql(x: str) -> str:
    t = _strip_sql(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"CASE WHEN regexp_matches({t}, '{_NUM_RE}') AND isfinite({v}) THEN {v} END"


NORMALIZE_CITY_NAMES_SQL = f"""
SELECT raw_city, coalesce(a.city, canon) AS city
FROM (SELECT raw_city, {_canon_sql('raw_city')} AS canon
      FROM (SELECT DISTINCT city AS raw_city FROM raw_readings WHERE city IS NOT NULL))
LEFT JOIN place_aliases a ON a.alias = canon
"""

def parse_sql(source: str, seq: str = "_seq") -> str:
    """DuckDB statement typing the text rows of ``source``, keeping ``seq``."""
    return f"""
SELECT {seq}, coalesce(a.city, canon) AS city, ts AS timestamp, {", ".join(spec.MEASURES)}
FROM (SELECT {seq}, {_canon_sql('city')} AS canon, {_ts_sql('timestamp')}::TIMESTAMP AS ts,
             {", ".join(f"{_num_sql(m)} AS {m}" for m in spec.MEASURES)}
      FROM {source})
LEFT JOIN place_aliases a ON a.alias = canon
"""


PARSE_RAW_READINGS_SQL = parse_sql("raw_readings")

QUARANTINE_RAW_ROWS_SQL = f"""
SELECT _seq, source_file, city AS city_text, timestamp AS timestamp_text,
       CASE WHEN ({_ts_sql('timestamp')}) IS NULL THEN 'bad_timestamp' ELSE 'missing_city' END AS reason
FROM raw_readings
WHERE ({_ts_sql('timestamp')}) IS NULL OR ({_canon_sql('city')}) IS NULL
"""

_CONTENT = ", ".join(["city", "timestamp"] + spec.MEASURES)

DEDUPE_READINGS_SQL = f"""
WITH p AS ({PARSE_RAW_READINGS_SQL}),
firsts AS (SELECT {_CONTENT}, min(_seq) AS _seq FROM p
           WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT {_CONTENT}, _seq FROM (
  SELECT *, row_number() OVER (PARTITION BY city, timestamp ORDER BY _seq DESC) AS rk FROM firsts)
WHERE rk = 1
"""

def _clamp_sql(m: str) -> str:
    if m in spec.RANGES:
        lo, hi = spec.RANGES[m]
        return f"CASE WHEN {m} < {lo} THEN {lo} WHEN {m} > {hi} THEN {hi} ELSE {m} END"
    return f"CASE WHEN {m} < 0 THEN 0.0 ELSE {m} END"


REPAIR_RANGES_SQL = f"""
SELECT _seq, {", ".join("CASE WHEN pm10 < pm2_5 THEN pm2_5 ELSE pm10 END AS pm10" if m == "pm10" else m
                        for m in spec.MEASURES)}
FROM (SELECT _seq, {", ".join(f"{_clamp_sql(m)} AS {m}" for m in spec.MEASURES)}
      FROM ({PARSE_RAW_READINGS_SQL}))
"""

RANGE_VIOLATIONS_SQL = "WITH p AS (" + PARSE_RAW_READINGS_SQL + ") " + " UNION ALL ".join(
    [
        f"SELECT '{m}' AS rule, count(*) FILTER (WHERE {m} < {spec.RANGES[m][0]} OR {m} > {spec.RANGES[m][1]})::BIGINT AS n FROM p"
        if m in spec.RANGES
        else f"SELECT '{m}' AS rule, count(*) FILTER (WHERE {m} < 0)::BIGINT AS n FROM p"
        for m in spec.MEASURES
    ]
    + ["SELECT 'pm10_below_pm2_5', count(*) FILTER (WHERE pm10 < pm2_5)::BIGINT FROM p"]
)

DUPLICATE_COUNTS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSE_RAW_READINGS_SQL}) WHERE city IS NOT NULL AND timestamp IS NOT NULL)
SELECT ((SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM p)))::BIGINT
         AS exact_duplicates,
       ((SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM p))
        - (SELECT count(*) FROM (SELECT DISTINCT city, timestamp FROM p)))::BIGINT AS key_duplicates
"""

STAGE_RAW_SOURCES_SQL = f"""
SELECT 'raw' AS source, _seq AS seq, {", ".join(spec.RAW_TEXT_COLUMNS)} FROM raw_readings
UNION ALL
SELECT 'partner', line_no, {", ".join(spec.RAW_TEXT_COLUMNS)} FROM partner_uploads
"""

DISTINCT_CITIES_SQL = f"""
SELECT DISTINCT n.city, l.city IS NOT NULL AS in_locations
FROM ({NORMALIZE_CITY_NAMES_SQL}) n LEFT JOIN locations l ON l.city = n.city
WHERE n.city IS NOT NULL
"""

NORMALIZE_COLUMNS_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name AS original,
       replace(lower(trim(column_name)), ' ', '_') AS normalized
FROM information_schema.columns WHERE table_name = 'partner_uploads'
"""
