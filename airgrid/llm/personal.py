"""Personal data in documents: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by
format.  They are the seeds of a bootstrap: the words before a seed form a
pattern, patterns and the values they introduce form a graph, and scores pass
back and forth over it.  A pattern that nearly always introduces one kind of
data marks the other identifiers that it introduces as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize

# A match begins where the run of its characters does, or right behind the last
# match; with the possessive quantifiers, long runs then take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

# Identifiers of unknown kind: groups of digits with spaces between, and words of six
# or more characters with a digit or one of _ @ +.
NUMBER = r"[0-9]++(?:[()/.-]{1,2}[0-9]++)*+"
UNKNOWN = (
    r"(?<![\p{L}\p{N}_.@+-])(?:(?=[0-9 ()/.-]{6})" + NUMBER + rf"(?: (?=[0-9][0-9]){NUMBER})++(?![\p{{L}}\p{{N}}_@])"
    r"|(?=[\p{L}.-]*+[0-9_@+])[\p{L}\p{N}_.@+-]{6,}+)"
)
CONTEXT_CHARS = 60  # looked at for the two words before an identifier
ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5  # different values, known or confidently discovered, that a pattern must introduce
BLOCK = 256


def _running(values: str, join: Callable[[str, str], str]) -> str:
    """0 and what the first 1, 2, ... elements but all come to, such as their sum, in time near linear."""
    inner = (
        f"transform(sequence(0, (size({values}) - 1) div {BLOCK}), b -> aggregate(slice({values}, b * {BLOCK} + 1, "
        f"{BLOCK}), array(0L), (s, x) -> array_append(s, {join('element_at(s, -1)', 'x')})))"
    )
    return (
        f"flatten(zip_with({inner}, aggregate({inner}, array(0L), (s, b) -> "
        f"array_append(s, {join('element_at(s, -1)', 'element_at(b, -1)')})), "
        f"(b, o) -> if(b IS NULL, array(), transform(slice(b, 1, greatest(size(b) - 1, 0)), x -> {join('x', 'o')}))))"
    )


def _apart(spans: str, known: str) -> str:
    """Those of ``spans`` that overlap none of ``known``.

    The text is cut into up to ``BLOCK`` cells, and a span is compared only with
    the known ones in its own cells.
    """
    width = f"greatest(1000L, array_max(transform({known}, k -> k.end)) div {BLOCK} + 1)"
    cells = (
        f"transform(sequence(0L, array_max(transform({known}, k -> k.end)) div w), "
        f"c -> filter({known}, k -> k.start < (c + 1) * w AND k.end > c * w))"
    )
    # Inside the lambdas the width and the cells have names, so they are worked out once.
    hit = "exists(sequence(o.start div w, (o.end - 1) div w), c -> exists(get(cells, cast(c AS int)), k -> k.start < o.end AND o.start < k.end))"
    kept = f"transform(array({cells}), cells -> filter({spans}, o -> NOT coalesce({hit}, false)))[0]"
    return f"if(size({known}) = 0, {spans}, transform(array({width}), w -> {kept})[0])"


def _matches(df: DataFrame, regex: str, name: str, keep: str) -> DataFrame:
    """Add ``name``: (start, end, value, before) of the matches that pass ``keep``.

    The text between matches gives their places, counted in code points.
    """
    some = F.col("text").rlike(regex)
    df = df.withColumn("_m", F.when(some, F.regexp_extract_all("text", F.lit(regex), F.lit(0)))).withColumn(
        "_between", F.when(some, F.split("text", regex, -1))
    )
    lengths = "transform(_m, (m, i) -> cast(length(_between[i]) + length(m) AS long))"
    df = df.withColumn("_sum", F.when(some, F.expr(_running(lengths, lambda a, b: f"{a} + {b}"))))
    value = (
        "transform(_m, (m, i) -> named_struct('start', _sum[i] + length(_between[i]), "
        f"'end', _sum[i] + length(_between[i]) + length(m), 'value', m, 'before', right(_between[i], {CONTEXT_CHARS})))"
    )
    kept = F.filter(F.expr(value), lambda m: F.expr("true") if not keep else _valid(m["value"], keep))
    empty = F.expr("cast(array() AS array<struct<start: bigint, end: bigint, value: string, before: string>>)")
    return df.withColumn(name, F.coalesce(kept, empty)).drop("_m", "_between", "_sum")


def _valid(value: Column, kind: str) -> Column:
    """Whether a match of the format is one of the kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def known_spans(docs: DataFrame) -> DataFrame:
    """Add an array column of matches for each of ``KINDS``; a null text counts as empty."""
    df = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, regex in zip(KINDS, (EMAIL, IP, CARD, PHONE)):
        df = _matches(df, regex, kind, "" if kind == "email" else kind)
    return df


def _pattern(before: Column) -> Column:
    """The last two words before an identifier, in lower case; null without two."""
    found = F.regexp_extract(before, r"(?:^|\s)(\S{1,25}\s+\S{1,25})\s*$", 1)
    return F.when(found != "", F.regexp_replace(F.lower(found), r"\s+", " "))


def discover(spans: DataFrame) -> DataFrame:
    """Unknown identifiers that confident patterns introduce.

    ``spans`` has doc_id, digest, known (kind, start, end, value, before) and
    unknown (the same without a kind).  Returns (doc_id, digest, kind, start, end).
    """
    known = spans.select("doc_id", "digest", F.explode("known").alias("m")).select("doc_id", "digest", "m.*")
    unknown = spans.select("doc_id", "digest", F.explode("unknown").alias("m")).select("doc_id", "digest", "m.*")
    both = known.unionByName(unknown, allowMissingColumns=True).withColumn("pattern", _pattern(F.col("before")))
    seen = materialize(both.where("pattern IS NOT NULL").drop("before"), "personal-contexts")
    edges = materialize(seen.groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "personal-graph")
    values = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    values = values.distinct()
    all_of = edges.groupBy("pattern").count()
    for _ in range(ROUNDS):
        patterns = (
            edges.join(values, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("mass"), F.count_if(F.col("score") >= MIN_CONFIDENCE).alias("sure"))
            .groupBy("pattern")
            .agg(F.sum("sure").alias("seeds"), F.collect_list(F.struct("kind", "mass")).alias("kinds"))
            # Values discovered in earlier rounds support a pattern as well as seeds do.
            .where(F.col("seeds") >= MIN_SEEDS)
            .select("pattern", F.inline("kinds"))
            .join(all_of, "pattern")
            .select("pattern", "kind", (F.col("mass") / F.col("count")).alias("confidence"))
        )
        patterns = materialize(patterns, "personal-patterns")
        values = (
            edges.join(patterns, "pattern")
            .groupBy("value", "kind")
            .agg(
                F.when(F.max("seed").isNotNull(), (F.max("seed") == F.col("kind")).cast("double"))
                .otherwise(F.avg("confidence"))
                .alias("score")
            )
            .where("score > 0")
        )
    sure = patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern", F.col("kind").alias("found"))
    return lookup_join(seen.where("kind IS NULL"), sure, "pattern", "inner").select(
        "doc_id", "digest", F.col("found").alias("kind"), "start", "end"
    )


def _labelled(kind: str) -> str:
    return f"transform({kind}, m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'value', m.value, 'before', m.before))"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each document's whole text, one row per input row.

    Returns doc_id, digest (a hash of the text), known and found: arrays of
    (kind, start, end) in code points, the end exclusive, sorted by kind as in
    ``KINDS`` and start.  ``known`` are the format matches, and ``found`` the
    identifiers that only their context gives away, which overlap none of them.
    """
    df = known_spans(docs.select("doc_id", "text"))
    df = _matches(df, UNKNOWN, "other", "")
    df = df.withColumn("known", F.expr(f"concat({', '.join(_labelled(k) for k in KINDS)})"))
    spans = materialize(
        df.select("doc_id", F.xxhash64("text").alias("digest"), "known", F.expr(_apart("other", "known")).alias("unknown")), "personal"
    )
    found = (
        discover(spans)
        .distinct()
        .groupBy("doc_id", "digest")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found"))
    )
    bare = F.expr("transform(known, m -> named_struct('kind', m.kind, 'start', m.start, 'end', m.end))")
    nothing = F.expr("cast(array() AS array<struct<kind: string, start: bigint, end: bigint>>)")
    same = spans["doc_id"].eqNullSafe(found["doc_id"]) & (spans["digest"] == found["digest"])
    return spans.join(found, same, "left").select(
        spans["doc_id"], spans["digest"], bare.alias("known"), F.coalesce("found", nothing).alias("found")
    )


def span_report(spans: DataFrame) -> DataFrame:
    """Counts and listings of ``find_personal_data`` as one flat row per document."""
    listed = lambda column: F.array_join(
        F.transform(column, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ","
    )
    rank = lambda m: F.array_position(F.lit(KINDS), m["kind"])
    ranked = F.array_sort(
        F.transform(F.concat("known", "found"), lambda m: F.struct(rank(m).alias("rank"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))
    )
    counts = [F.expr(f"cast(size(filter(known, m -> m.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return spans.select(
        "doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(ranked).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, as in ``<EMAIL>``.

    All rows and columns stay; ``n_chars``, if there, is counted anew.  Null texts stay null.
    """
    spans = find_personal_data(docs).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.concat("known", "found").alias("_spans")
    )
    marked = spans.where(F.size("_spans") > 0).distinct()
    joined = lookup_join(
        docs.withColumn("_d", F.xxhash64("text")), marked, F.expr("doc_id <=> _id AND _d = _digest"), "left"
    )
    # Spans in order; one that begins inside an earlier one only extends what is cut out.
    ordered = F.array_sort(F.transform("_spans", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    joined = joined.withColumn("_spans", ordered)
    ends = "transform(_spans, m -> m.end)"
    joined = joined.withColumn("_cut", F.when(F.col("_spans").isNotNull(), F.expr(_running(ends, lambda a, b: f"greatest({a}, {b})"))))
    walk = (
        "concat(array_join(transform(_spans, (m, i) -> if(m.start < _cut[i], '', concat(substring(text, cast(_cut[i] + 1 AS int), "
        f"cast(m.start - _cut[i] AS int)), '<', upper(m.kind), '>'))), ''), substring(text, cast(array_max({ends}) + 1 AS int)))"
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.expr(walk))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", kept.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
