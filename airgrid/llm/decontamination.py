"""Benchmark questions leaked into documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined with the benchmark's.  Where a
matched window has placeholders, the values behind them are compared: a
re-parameterised question puts one value everywhere the benchmark had another,
while a chance match doesn't.  Values are compared within one occurrence of the
question, as a document may hold it several times with different values.

A match must cover half of all words of the item, those between its windows
included.  An item with few plain words can't be told from a stock phrase once its
values may change, so it is looked for as it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize

WINDOW_WORDS = 5
# Words of a window that must be no placeholders for it to tell anything.
PLAIN_WORDS = 3
# Share of an item's windows, and of its words, found in a document that makes a leak.
COVERAGE = 0.5
# Words other than numbers, names and units that an item needs to be found with other
# values, and that a match must then cover.
TEMPLATE_WORDS = 8
# Shorter items may stand in a text by chance, so they are reported but delete nothing.
LEAST_WORDS = 8
# An item this short in windows must be found as a whole.
FEW_WINDOWS = 4
# Share of an item's values that must map to one value each.
CONSISTENT = 0.8

UNITS = (
    "percent|km|m|cm|mm|mi|miles?|kg|g|mg|lb|pounds?|l|ml|litres?|liters?|s|seconds?|min|minutes?|h|hours?|days?|"
    "weeks?|months?|years?|dollars?|usd|euros?|eur|cents?|degrees?|metres?|meters?|feet|inches"
)
SENTENCE = "\u0002"  # stands before the first word of a sentence


def _plain(text: Column) -> Column:
    """Words with single spaces; a capital that only begins a sentence is marked."""
    joined = F.regexp_replace(text, r"(?<=\d)[.,:](?=\d)", "")
    begun = F.regexp_replace(joined, r"(?:^|[.!?:\n])[^\p{L}\p{N}]*+(?=\p{Lu})", f" {SENTENCE}")
    return F.trim(F.regexp_replace(begun, rf"[^\p{{L}}\p{{M}}\p{{N}}{SENTENCE}]++", " "))


def _template(plain: Column) -> Column:
    """The same words with placeholders: #p for names, #n for numbers, #u for units."""
    named = F.regexp_replace(plain, r"(?<= )\p{Lu}[\p{L}\p{M}]++", "#p")
    counted = F.regexp_replace(named, r"(?<![^ ])\p{N}[\p{L}\p{N}]*+", "#n")
    measured = F.regexp_replace(counted, rf"(?<=#n )(?:{UNITS})(?![^ ])", "#u")
    return F.lower(F.translate(measured, SENTENCE, ""))


def template_words(docs: DataFrame) -> DataFrame:
    """Add ``words``, as written, and ``template``, with placeholders, of the same length."""
    plain = docs.withColumn("_plain", _plain(F.coalesce("text", F.lit(""))))
    return plain.select(
        *docs.columns,
        F.split(F.translate("_plain", SENTENCE, ""), " ").alias("words"),
        F.split(_template(F.col("_plain")), " ").alias("template"),
    )


def _windows(template: str) -> Column:
    """Hashes of all windows, by position; none for fewer words than a window has."""
    at = ", ".join(f"{template}[i + {k}]" for k in range(WINDOW_WORDS))
    last = f"size({template}) - {WINDOW_WORDS}"
    return F.expr(f"if({last} < 0, array(), transform(sequence(0, greatest({last}, 0)), i -> xxhash64({at})))")


def _literal_windows(size: str) -> Column:
    """Hashes of all windows of ``size`` words as written, but for capitals, by position."""
    last = f"size(words) - {size}"
    return F.expr(
        f"if({last} < 0 OR words[0] = '', array(), transform(sequence(0, greatest({last}, 0)), "
        f"i -> xxhash64(transform(slice(words, i + 1, {size}), w -> lower(w)))))"
    )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, at, hash, item_words, slots, literal, n_words, plain): the windows of each item.

    Items with enough plain words have windows of their template, those with too
    many placeholders left out, and ``slots`` has the places of the others.  The
    rest have windows of their words as written, and ``literal`` is their
    length: the item's own where it is shorter than a window.  ``n_words`` and
    ``plain``, the places of plain words, are those of the item.
    """
    texts = template_words(benchmark.select("item_id", "text").distinct()).withColumns(
        {
            "n_words": F.size("words"),
            "plain": F.expr("filter(transform(template, (w, i) -> if(w LIKE '#%', -1, i)), i -> i >= 0)"),
        }
    )
    part = F.slice("template", F.col("at") + 1, WINDOW_WORDS)
    slots = F.expr(f"filter(sequence(0, {WINDOW_WORDS - 1}), i -> part[i] LIKE '#%')")
    templates = (
        texts.where(F.size("plain") >= TEMPLATE_WORDS)
        .select("*", F.posexplode(_windows("template")).alias("at", "hash"))
        .withColumn("part", part)
        .withColumn("slots", slots)
        .where(F.size("slots") <= WINDOW_WORDS - PLAIN_WORDS)
        .select(
            "item_id",
            "at",
            "hash",
            F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("item_words"),
            "slots",
            F.lit(None).cast("int").alias("literal"),
            "n_words",
            "plain",
        )
    )
    none = F.expr("cast(array() AS array<int>)")
    literals = (
        texts.join(templates.select("item_id").distinct(), "item_id", "left_anti")
        .withColumn("literal", F.least("n_words", F.lit(WINDOW_WORDS)))
        .select("*", F.posexplode(_literal_windows("literal")).alias("at", "hash"))
        .select("item_id", "at", "hash", F.col("words").alias("item_words"), none.alias("slots"), "literal", "n_words", none.alias("plain"))
    )
    return templates.unionByName(literals)


def _rare_windows(items: DataFrame) -> DataFrame:
    """(item_id, hash): the rarest windows of each item; a leak has at least one of them.

    Enough windows are taken that the others alone are too few for a leak.  So
    stock phrases, which many items share, are not looked up first.
    """
    own = items.select("item_id", "hash").distinct()
    shared = own.groupBy("hash").agg(F.count("*").alias("items"))
    item = Window.partitionBy("item_id")
    size = F.count("*").over(item)
    place = F.row_number().over(item.orderBy("items", "hash"))
    least = F.greatest(F.ceil(size * COVERAGE), F.least(size, F.lit(FEW_WINDOWS)))
    return own.join(shared, "hash").withColumn("spare", size - least - place).where("spare >= -1").select("item_id", "hash")


def _matches(found: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, hash, pos, at) of the items that a document may hold; ``found`` has doc_id, pos and hash."""
    pairs = found.select("doc_id", "hash").distinct().join(_rare_windows(items), "hash").select("doc_id", "item_id").distinct()
    return pairs.join(items.select("item_id", "hash", "at"), "item_id").join(found, ["doc_id", "hash"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, coverage, n_words, consistency).

    ``coverage`` is the share of the item's words that stand in windows which the
    document has too, ``n_words`` the item's length, and ``consistency`` the
    share of its numbers, names and units that stand for one value each where it
    is most consistent; 1 where it has none.  Items with few plain words are found
    only as they are written, and those of up to four words wherever these
    stand together: ``n_words`` lets users judge.  Documents without a leak
    and null and empty texts give no rows.  Repeated rows of a document count once.
    """
    items = materialize(benchmark_windows(benchmark), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(
        F.countDistinct("hash").alias("windows"),
        (F.max("at") + 1).alias("width"),
        F.max(F.size("slots") > 0).alias("slotted"),
        F.first("n_words").alias("n_words"),
        F.first("plain").alias("plain"),
        F.coalesce(F.first("literal"), F.lit(WINDOW_WORDS)).alias("length"),
    )
    # A document's windows stay where they are; the benchmark's are sent to them.
    kinds = {r[0] for r in items.select("literal").distinct().collect()}
    hashes = [_windows("template") if n is None else _literal_windows(str(n)) for n in sorted(kinds, key=lambda n: n or 0)]
    cut = template_words(docs.select("doc_id", "text"))
    if len(hashes) > 1:
        cut = cut.select("doc_id", F.explode(F.array(*hashes)).alias("hashes")).select("doc_id", F.posexplode("hashes").alias("pos", "hash"))
    else:
        cut = cut.select("doc_id", F.posexplode(hashes[0] if hashes else _windows("template")).alias("pos", "hash"))
    known = lookup_join(cut, items.select("hash").distinct(), "hash", "left_semi")
    found = materialize(_matches(materialize(known, "benchmark-found"), items), "benchmark-matches")
    covers = F.expr("array_distinct(flatten(transform(places, a -> sequence(a, a + length - 1))))")
    covered = (
        found.groupBy("doc_id", "item_id")
        .agg(F.countDistinct("hash").alias("matched"), F.collect_set("at").alias("places"))
        .join(sizes, "item_id")
        .withColumn("covered", covers)
        .withColumn("coverage", F.size("covered") / F.col("n_words"))
        .where(_enough() & (F.col("coverage") >= COVERAGE))
        .where(~F.col("slotted") | (F.size(F.array_intersect("covered", "plain")) >= TEMPLATE_WORDS))
        .select("doc_id", "item_id", "coverage", "n_words", "windows", "width", "slotted")
    )
    covered = materialize(covered, "benchmark-covered")
    return (
        covered.select("doc_id", "item_id", "coverage", "n_words")
        .join(_consistency(docs, found, items, covered), ["doc_id", "item_id"], "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= CONSISTENT)
    )


def _enough() -> Column:
    """Whether ``matched`` of an item's ``windows`` make a leak."""
    return (F.col("matched") / F.col("windows") >= COVERAGE) & (
        F.col("matched") >= F.least("windows", F.lit(FEW_WINDOWS))
    )


def _occurrences(found: DataFrame, covered: DataFrame) -> DataFrame:
    """(doc_id, item_id, part, at, hash, pos): matched windows by occurrence of the item.

    Windows of an unedited occurrence have one distance between their places in
    the document and in the item.  Inserted or missing words shift it a little,
    so distances are dealt into ranges as wide as the item, twice and half a
    range apart: one of the two keeps an occurrence together and its neighbours
    out.  Part 0 is the whole document, for items whose pieces lie far apart.
    A window that matches several times in a part goes with most of the others.
    """
    parts = "array('0', concat('a', floor(start / width)), concat('b', floor(start / width + 0.5)))"
    return (
        found.join(covered.drop("coverage", "slotted", "n_words"), ["doc_id", "item_id"])
        .withColumn("start", F.col("pos") - F.col("at"))
        .groupBy("doc_id", "item_id", "windows", "width", "start")
        .agg(F.collect_set(F.struct("at", "hash")).alias("aligned"))
        .withColumn("part", F.explode(F.expr(parts)))
        .select("*", F.inline("aligned"))
        .groupBy("doc_id", "item_id", "windows", "part", "at", "hash")
        .agg(F.max_by("start", F.struct(F.size("aligned"), -F.col("start"))).alias("start"))
        .groupBy("doc_id", "item_id", "windows", "part")
        .agg(
            F.countDistinct("hash").alias("matched"),
            F.collect_set(F.struct("at", "hash", (F.col("start") + F.col("at")).alias("pos"))).alias("places"),
        )
        .where((F.col("part") == "0") | _enough())
        .select("doc_id", "item_id", "part", F.inline("places"))
    )


def _consistency(docs: DataFrame, found: DataFrame, items: DataFrame, covered: DataFrame) -> DataFrame:
    """(doc_id, item_id, consistency) of the most consistent occurrence of each item that has placeholders."""
    valued = covered.where("slotted")
    asked = "transform(slots, s -> named_struct('value', item_words[s], 'place', pos + s))"
    placed = (
        _occurrences(found, valued)
        .join(items, ["item_id", "at", "hash"])
        .groupBy("doc_id", "item_id", "part")
        .agg(F.flatten(F.collect_list(F.expr(asked))).alias("asked"))
    )
    placed = materialize(placed, "benchmark-values")
    texts = lookup_join(docs.select("doc_id", "text"), placed.select("doc_id").distinct(), "doc_id", "left_semi")
    pairs = "transform(asked, a -> named_struct('value', a.value, 'stands_for', words[a.place]))"
    return (
        lookup_join(template_words(texts), placed, "doc_id", "inner")
        .select("doc_id", "item_id", "part", F.expr(pairs).alias("pairs"))
        .select("doc_id", "item_id", "part", F.inline_outer("pairs"))
        .groupBy("doc_id", "item_id", "part", "value")
        .agg((F.min("stands_for") == F.max("stands_for")).cast("double").alias("single"))
        .groupBy("doc_id", "item_id", "part")
        .agg(F.coalesce(F.avg("single"), F.lit(1.0)).alias("consistency"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("consistency").alias("consistency"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay.

    Items of fewer than ``least_words`` words delete nothing.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark).where(F.col("n_words") >= least_words)
    return lookup_join(keyed, found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").drop("_key")
