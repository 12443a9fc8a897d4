"""Profiles and contract checks: shapes, column profiles, validation, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid import spec


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, present and missing counts of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_cities(canonical: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct canonical names, flagged when the locations table lacks them.

    ``canonical`` is the spelling map of ``normalize_city_names``.
    """
    names = canonical.select("city").where(F.col("city").isNotNull()).distinct()
    known = locations.select("city", F.lit(True).alias("_known")).distinct()
    return (
        names.join(known, "city", "left")
        .select("city", F.coalesce("_known", F.lit(False)).alias("in_locations"))
        .orderBy("city")
    )


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def validate_readings(
    df: DataFrame, columns: list[str] | None = None, keys: list[str] | None = None
) -> DataFrame:
    """One row per contract violation of an hourly table; empty means valid.

    Checks the exact column list and order, nulls per column, and keys held
    by more than one row.  Null and duplicate counts are aggregations, so the
    check scales with the table.
    """
    columns = columns or spec.CLEAN_COLUMNS
    keys = keys or [spec.KEY, spec.TIME]
    spark = df.sparkSession
    parts = []
    if df.columns != columns:
        parts.append(spark.createDataFrame([("schema", "*", 1)], _CHECK_SCHEMA))
    nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}")
                     for i, c in enumerate(df.columns)])
    parts.append(
        nulls.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("no_nulls").alias("check"),
                            F.lit(c).alias("subject"),
                            F.col(f"__n{i}").cast("bigint").alias("n"),
                        )
                        for i, c in enumerate(df.columns)
                    ]
                )
            )
        )
    )
    if all(k in df.columns for k in keys):
        repeated = (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("unique_key").alias("check"), F.lit("*").alias("subject"),
                    F.col("n").cast("bigint"))
        )
        parts.append(repeated)
    return reduce(DataFrame.unionByName, parts).where(F.col("n") > 0)


class ValidationError(RuntimeError):
    """Raised when a table breaks its contract; nothing is published."""


def assert_valid(df: DataFrame, **kw) -> None:
    """Raise ``ValidationError`` listing every violation of ``validate_readings``."""
    found = validate_readings(df, **kw).collect()
    if found:
        detail = ", ".join(f"{r['check']}[{r['subject']}]={r['n']}" for r in found)
        raise ValidationError(f"hourly table breaks its contract: {detail}")


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by place and time, a top-k that never sorts the table."""
    return df.orderBy(spec.KEY, spec.TIME).limit(n)


VALIDATE_READINGS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT 'no_nulls' AS \"check\", '{c}' AS subject, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n FROM hourly_readings"
        for c in spec.CLEAN_COLUMNS
    )
    + " UNION ALL SELECT 'unique_key', '*', count(*)::BIGINT FROM "
    "(SELECT city, timestamp FROM hourly_readings GROUP BY 1, 2 HAVING count(*) > 1)"
    + ") WHERE n > 0"
)

PREVIEW_ROWS_SQL = "SELECT * FROM hourly_readings ORDER BY city, timestamp LIMIT 5"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null, "
    f"(count(*) - count({c}))::BIGINT AS nulls FROM raw_readings"
    for c, t in [("_seq", "bigint"), ("source_file", "string"), ("ingested_at", "timestamp_ntz")]
    + [(c, "string") for c in spec.RAW_TEXT_COLUMNS]
)


def table_shape_sql(tables: list[str]) -> str:
    """DuckDB statement of ``table_shape`` over views named as the tables."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
        f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER "
        f"AS column_count"
        for t in tables
    )
