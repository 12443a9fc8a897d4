"""Web archive records that say "not modified", resolved to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.sources.scratch import materialize

# Headers that a "not modified" reply may bring up to date; all others, such as
# those on the body's length and encoding, stay as the full response had them.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
BUCKET_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, fragment, default port, tracking parameters and last slash."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(?:www\.)?|#.*$", "")
    clean = F.regexp_replace(bare, r"(?i)(?<=[?&])(?:utm_[^&=]*|ref)=[^&]*(?:&|$)", "")
    tidy = F.regexp_replace(F.regexp_replace(clean, r"^([^/:?]+):(?:80|443)(?=[/?]|$)", "$1"), r"[/?&]+$", "")
    host = F.regexp_extract(tidy, r"^[^/?]*", 0)
    return F.concat(F.lower(host), F.substring(tidy, F.length(host) + 1, F.length(tidy)))


def resolve_revisits(records: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Find the latest earlier full response of each revisit's address.

    ``records`` has record_id, kind ("response" or "revisit"), url, seconds (when
    it was fetched), headers (a map with lower-case names) and payload.
    Returns for each revisit: record_id, url, response_id, status, headers and
    payload.  The status is "resolved"; "changed" where both sides have an
    entity tag, or else a modification time, and they differ; or "missing"
    without an earlier response.  Only resolved rows have headers merged and a
    payload.  A response of the same second counts as earlier.  Records without
    an address or a time match nothing and stay out of the search.  Missing
    headers count as none.

    An address is searched a span of time after the other, with the last
    response of earlier spans carried on, so no address needs one task.
    """
    keyed = materialize(
        records.select(
            "record_id",
            "kind",
            "url",
            canonical_url(F.col("url")).alias("address"),
            "seconds",
            F.floor(F.col("seconds") / bucket_seconds).alias("bucket"),
            F.coalesce("headers", F.expr("cast(map() AS map<string, string>)")).alias("headers"),
        ),
        "archive-records",
    )
    placed = F.coalesce(F.col("address"), F.lit("")) != ""
    lost = keyed.where(~placed | F.col("seconds").isNull()).where("kind = 'revisit'")
    keyed = keyed.where(placed & F.col("seconds").isNotNull())
    full = F.when(F.col("kind") == "response", F.struct("seconds", "record_id", "headers"))
    within = Window.partitionBy("address", "bucket").orderBy("seconds", "kind", "record_id")
    latest = (
        keyed.where("kind = 'response'")
        .groupBy("address", "bucket")
        .agg(F.max_by(F.struct("record_id", "headers"), F.struct("seconds", "record_id")).alias("carried"))
    )
    until = Window.partitionBy("address").orderBy("bucket")
    asked = keyed.select("address", "bucket").distinct()
    seen = (
        asked.join(latest, ["address", "bucket"], "left")
        .withColumn("carried", F.last("carried", True).over(until.rowsBetween(Window.unboundedPreceding, -1)))
        .select("address", "bucket", "carried")
    )
    found = (
        keyed.withColumn("near", F.last(full, True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where("kind = 'revisit'")
        .join(seen, ["address", "bucket"], "left")
        .withColumn("response_id", F.coalesce("near.record_id", "carried.record_id"))
        .withColumn("original", F.coalesce("near.headers", "carried.headers"))
    )
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = F.coalesce(
        tag(F.col("headers")) == tag(F.col("original")),
        F.col("headers")["last-modified"] == F.col("original")["last-modified"],
        F.lit(True),
    )
    status = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    newer = F.map_filter("headers", lambda k, v: k.isin(PERMITTED))
    kept = F.map_filter("original", lambda k, v: ~F.array_contains(F.map_keys(newer), k))
    merged = F.when(status == "resolved", F.map_concat(kept, newer))
    answered = found.select("record_id", "url", "response_id", status.alias("status"), merged.alias("headers"))
    none = F.lit(None)
    answered = answered.union(lost.select("record_id", "url", none, F.lit("missing"), none))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("_id"), "payload")
    return answered.join(
        bodies, (F.col("response_id") == F.col("_id")) & (F.col("status") == "resolved"), "left"
    ).drop("_id")
