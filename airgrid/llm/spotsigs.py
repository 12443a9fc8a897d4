"""Document fingerprints from spot signatures.

Common words serve as anchors.  The content words that follow an anchor form a
chain, and the set of a text's chains is its fingerprint.  Running prose is full
of anchors, so the chains follow what a page says.  Sentences and lines without
an anchor, such as the rows of a table, add the chains of all their words.  Each
is judged on its own, so a sentence more only adds signatures.

Two fingerprints are as alike as their sets' Jaccard similarity.  Sets fall into
classes by length; where only near duplicates matter, sets of distant classes
are told apart without looking inside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.sources.scratch import materialize

# Frequent words of prose, spread evenly.
ANCHORS = {
    "en": ["a", "an", "the", "is", "was", "are", "of", "to"],
    "de": ["der", "die", "das", "ein", "eine", "ist", "und", "von"],
    "fr": ["la", "le", "les", "un", "une", "est", "et", "des"],
    "es": ["el", "los", "las", "una", "es", "son", "de", "y"],
}
# Further words that carry no content and are skipped within a chain.
FILLERS = ["and", "in", "that", "it", "den", "zu", "mit", "que", "du", "en", "por"]
CHAIN_WORDS = 2
# Sets are dealt into classes in which lengths differ by at most this factor.
CLASS_FACTOR = 2.0
# At most so many signatures are known as common, each with more than this part of all entries.
COMMON_SIGNATURES = 100_000

LETTER = r"[\p{L}\p{M}\p{N}]"
OTHERS = r"[^\p{L}\p{M}\p{N}]++"


def _anchors() -> str:
    return "|".join(dict.fromkeys(w for words in ANCHORS.values() for w in words))


def _chains(text: Column) -> Column:
    """Hashes of the chains of content words behind each anchor; ``text`` is in lower case."""
    anchors = _anchors()
    longest = max(map(len, anchors.split("|")))  # longer words are passed over at once
    fillers = rf" (?:{anchors}|{'|'.join(FILLERS)})(?= )"
    chain = rf"(?:(?:{fillers})*+ [^ ]++)" + f"{{{CHAIN_WORDS}}}"
    words = F.concat(F.lit(" "), F.regexp_replace(text, OTHERS, " "), F.lit(" "))
    found = F.regexp_extract_all(words, F.lit(rf" (?=[^ ]{{1,{longest}}} )(?:{anchors})(?=({chain}) )"), F.lit(1))
    return F.transform(found, lambda c: F.xxhash64(F.ltrim(F.regexp_replace(c, fillers, ""))))


def _plain_chains(text: Column) -> Column:
    """Hashes of the chains that begin at every word of the sentences and lines without an anchor."""
    anchor = rf"(?<!{LETTER})(?:{_anchors()})(?!{LETTER})"
    bare = F.filter(F.split(text, r"\n|(?<=[.!?])\s"), lambda part: ~part.rlike(anchor))
    words = F.transform(bare, lambda part: F.filter(F.split(part, OTHERS), lambda w: w != ""))
    last = lambda w: F.greatest(F.size(w) - CHAIN_WORDS + 1, F.lit(1))
    chains = lambda w: F.transform(F.sequence(F.lit(1), last(w)), lambda i: F.xxhash64(F.array_join(F.slice(w, i, CHAIN_WORDS), " ")))
    return F.flatten(F.transform(F.filter(words, lambda w: F.size(w) > 0), chains))


def fingerprint(text: Column) -> Column:
    """The text's signatures as sorted 32-bit hex hashes with spaces between.

    A text without any chain has one signature, of the whole text, so it is like
    equal texts only.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    lower = F.lower(text)
    whole = F.array(F.xxhash64(text, F.lit("whole")))
    # Inside the lambda the hashes have a name, so they are worked out once.
    hashes = F.transform(F.array(F.concat(_chains(lower), _plain_chains(lower))), lambda h: F.when(F.size(h) > 0, h).otherwise(whole))[0]
    short = F.transform(hashes, lambda h: F.lower(F.right(F.lpad(F.hex(h), 16, F.lit("0")), F.lit(8))))
    return F.array_join(F.array_sort(F.array_distinct(short)), " ")


def length_class(signatures: Column) -> Column:
    """The class of a set by its length."""
    return F.floor(F.log(CLASS_FACTOR, F.size(signatures)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1."""
    x, y = F.split(a, " "), F.split(b, " ")
    shared = F.size(F.array_intersect(x, y))
    return F.when(a == b, 1.0).otherwise(shared / (F.size(x) + F.size(y) - shared))


def near(a: Column, b: Column, least: float = 0.8) -> Column:
    """Whether two fingerprints are at least so alike.

    Sets whose classes lie too far apart are pruned, then those whose lengths
    alone keep the similarity below ``least``; only the others are intersected.
    """
    x, y = F.split(a, " "), F.split(b, " ")
    apart = F.abs(length_class(x) - length_class(y)) > F.ceil(F.log(CLASS_FACTOR, F.lit(1 / least)))
    bound = F.least(F.size(x), F.size(y)) / F.greatest(F.size(x), F.size(y))
    return F.when(apart | (bound < least), False).otherwise(likeness(a, b) >= least)


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group, fingerprint): documents with equal fingerprints have the same ``group``.

    One row per input row; a null text counts as empty.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    return prints.select("doc_id", F.md5("fingerprint").alias("group"), "fingerprint")


def near_groups(groups: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints that are at least so alike: (group_a, group_b, likeness).

    ``groups`` comes from ``fingerprint_groups`` and says which documents a group
    stands for.  ``group_a`` has the shorter set, or the smaller name in a tie.

    Two near sets share one of their rarest signatures, so only these are looked
    up, and only among sets of a length class near enough.  A pair is dropped
    before its sets are compared where their lengths, or the signatures left
    behind the shared one, are too few for the likeness asked for.
    """
    sets = materialize(groups.select("group", "fingerprint").dropDuplicates(["group"]), "signature-sets")
    entries = sets.select("group", F.explode(F.split("fingerprint", " ")).alias("signature"))
    total = entries.count()
    common = entries.groupBy("signature").count().where(F.col("count") > total / COMMON_SIGNATURES)
    size = F.size("signatures")
    ordered = (
        entries.join(F.broadcast(common), "signature", "left")
        .groupBy("group")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "signature"))).alias("signatures"))
        .select("group", size.alias("n"), length_class(F.col("signatures")).alias("class"), "signatures")
    )
    rarest = F.slice("signatures", 1, (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int"))
    probes = ordered.select("group", "n", "class", F.posexplode(rarest).alias("at", "entry")).withColumn("signature", F.col("entry.signature"))
    probes = materialize(probes.drop("entry"), "signature-probes")
    reach = math.ceil(math.log(1 / least, CLASS_FACTOR))
    shorter = probes.withColumn("class", F.explode(F.sequence("class", F.col("class") + reach))).alias("a")
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    may_be_near = (
        (F.struct("a.n", "a.group") < F.struct("b.n", "b.group"))
        & (F.col("a.n") >= F.col("b.n") * least - 1e-9)
        & (left >= (F.col("a.n") + F.col("b.n")) * (least / (1 + least)) - 1e-9)
    )
    same = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.class") == F.col("b.class"))
    pairs = shorter.join(probes.alias("b"), same & may_be_near).select(F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b"))
    side = lambda name: sets.select(F.col("group").alias(f"group_{name}"), F.col("fingerprint").alias(name))
    return (
        pairs.distinct()
        .join(side("a"), "group_a")
        .join(side("b"), "group_b")
        .select("group_a", "group_b", likeness(F.col("a"), F.col("b")).alias("likeness"))
        .where(F.col("likeness") >= least)
    )
