"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of slots, for good.  A map says
which shard owns each slot.  It is edited, not rebuilt, when shards are added
or outgrow each other, so that only the moved slots' records travel, and each
edit is stored as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.ranking import number_rows
from airgrid.sources.scratch import materialize, scratch_folder

SLOTS = 4096
SHARDS = 8
# A slot with more than this part of a shard's bytes is split by text, and a text
# whose copies alone have more than that part of them by record.
SPLIT_SHARE, COPIES_SHARE = 0.05, 0.5

Slot = tuple[int, int, int]  # slot number, part of a split slot, part of a text's copies


def edit_map(owner: dict[Slot, int], weight: dict[Slot, int], shards: int) -> dict[Slot, int]:
    """A map in which the shards' bytes are near equal, close to the map ``owner``.

    Slots without an owner go, heaviest first, to the lightest shard; empty ones
    are dealt out in turn, so that later records have a shard too.  Then the heaviest shard hands slots to the lightest as long as that evens them out.
    """
    out = {s: n for s, n in owner.items() if s in weight and n < shards}
    load = [0] * shards
    held: list[set[Slot]] = [set() for _ in range(shards)]
    for slot, shard in out.items():
        load[shard] += weight[slot]
        held[shard].add(slot)
    for slot in sorted(weight.keys() - out.keys(), key=lambda s: (-weight[s], s)):
        shard = load.index(min(load)) if weight[slot] else slot[0] % shards
        out[slot] = shard
        load[shard] += weight[slot]
        held[shard].add(slot)
    while True:
        high, low = load.index(max(load)), load.index(min(load))
        spare = load[high] - load[low]
        fits = [s for s in held[high] if 0 < weight[s] < spare]
        if not fits:
            return out
        slot = min(fits, key=lambda s: (abs(spare - 2 * weight[s]), s))
        held[high].remove(slot)
        held[low].add(slot)
        out[slot] = low
        load[high] -= weight[slot]
        load[low] += weight[slot]


def save_map(spark: SparkSession, owner: dict[Slot, int], folder: str, version: int) -> None:
    """Store a map as a version of its own; it fails if the version exists."""
    rows = [(*slot, shard) for slot, shard in sorted(owner.items())]
    table = spark.createDataFrame(rows, "virtual_slot int, part int, copy int, shard int")
    table.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored version of the map: (virtual_slot, part, copy, shard).

    It names every slot, empty ones too, and every part of a split one.
    """
    return spark.read.parquet(f"{folder}/version={version}")


def _keyed(docs: DataFrame, slots: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.xxhash64(text, F.lit("part")).alias("_text"),
    )


def _dealt(records: DataFrame, counts: dict, keys: list[str], by: str, name: str) -> DataFrame:
    """Add ``name``: which of its ``counts`` parts a record belongs to; 0 where its slot isn't split."""
    if not counts:
        return records.withColumn(name, F.lit(0))
    spark = records.sparkSession
    rows = [(*(key if isinstance(key, tuple) else (key,)), n) for key, n in counts.items()]
    table = spark.createDataFrame(rows, ", ".join(f"{k} int" for k in keys) + ", _n int")
    dealt = records.join(F.broadcast(table), keys, "left")  # some split slots, never more than SLOTS
    return dealt.withColumn(name, F.coalesce(F.pmod(F.xxhash64(by), "_n"), F.lit(0)).cast("int")).drop("_n")


def route(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The shard of each record under a stored map, also of records it was not made from: (doc_id, shard, ...)."""
    known = {tuple(r)[:3] for r in slot_map.collect()}
    parts, copies = _counts(known)
    return _owned(_dealt(_dealt(_keyed(docs, slots), parts, SLOT[:1], "_text", "part"), copies, SLOT[:2], "doc_id", "copy"), slot_map)


SLOT = ["virtual_slot", "part", "copy"]


def _owned(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    # The map has a bounded number of rows: the slots and the parts of heavy ones.
    return records.join(F.broadcast(slot_map), SLOT)


def _counts(known: set[Slot]) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """The number of parts of each split slot, and of each text split by record."""
    parts = {slot: part + 1 for slot, part, _ in sorted(known) if part}
    copies = {(slot, part): copy + 1 for slot, part, copy in sorted(known) if copy}
    return parts, copies


def shard_documents(
    docs: DataFrame,
    shards: int = SHARDS,
    slots: int = SLOTS,
    map_folder: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Put documents into shards of near equal bytes, equal texts together.

    ``version`` names the stored map in ``map_folder`` to start from; the edited
    map is stored as the next version.  Without it the map starts empty as
    version 0.  Texts hash into slots.  A heavy slot is split by a second hash of
    the text, so copies stay together, unless one text's copies are too heavy to
    keep the shards even; these are dealt out by ``doc_id``.  A slot that was
    split keeps its parts from then on, so only records whose slot or part has
    changed its owner move.

    Returns doc_id, size (UTF-8 bytes plus 1; a null text has none),
    text_crc32, law ("bytes"), shard, slot (the record's place in its shard,
    from 0 without gaps), grown_shard (null) and virtual_slot.
    """
    spark = docs.sparkSession
    folder = map_folder or scratch_folder(spark, "slot-map")
    records = materialize(_keyed(docs, slots), "sharding")
    known = {tuple(r)[:3]: r["shard"] for r in load_map(spark, folder, version).collect()} if version is not None else {}
    parts, copies = _counts(set(known))

    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    share = sum(r["size"] for r in totals) / shards
    for r in totals:
        if r["size"] > max(1.0, share * SPLIT_SHARE) and r["n"] > 1:
            parts.setdefault(r["virtual_slot"], int(r["size"] / share / SPLIT_SHARE + 1) * 4)
    dealt = _dealt(records, parts, SLOT[:1], "_text", "part")
    if parts:
        for r in dealt.where("part > 0 OR virtual_slot IN (%s)" % ", ".join(map(str, parts))).groupBy(SLOT[:2]).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        ).collect():
            if r["size"] > share * COPIES_SHARE and r["n"] > 1:
                copies.setdefault((r["virtual_slot"], r["part"]), min(r["n"], int(r["size"] / share / SPLIT_SHARE + 1) * 4))
    dealt = _dealt(dealt, copies, SLOT[:2], "doc_id", "copy")

    every = [(s, p, c) for s in range(slots) for p in range(parts.get(s, 1)) for c in range(copies.get((s, p), 1))]
    weight = dict.fromkeys(every, 0) | {tuple(r)[:3]: r["size"] for r in dealt.groupBy(SLOT).agg(F.sum("size").alias("size")).collect()}
    # The parts of a newly split slot start where the slot was.
    before = {s: known.get(s, known.get((s[0], s[1], 0), known.get((s[0], 0, 0)))) for s in every}
    owner = edit_map({s: shard for s, shard in before.items() if shard is not None}, weight, shards)
    new = 0 if version is None else version + 1
    save_map(spark, owner, folder, new)
    placed = _owned(dealt, load_map(spark, folder, new)).drop("part", "copy", "_text")
    rows = sum(r["n"] for r in totals)
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot", rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
