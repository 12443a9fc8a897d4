"""Documents that share most of their word shingles, found exactly.

The set of a text is its distinct runs of a few words.  Two documents are
linked when the shingles they share are at least ``percent`` of all shingles of
both, and linked documents form groups.

Shingles have one global order, which is cut into fragments.

1. Hashes order the shingles.  The first fragment of a set, about a third of
   it, must share a known number of shingles with that of any linked set.  So
   counts over these fragments alone say which sets can have a partner: most
   shingles occur once, and a set keeps only its rarest shared ones.
2. Sets that share one of these, directly or through others, form a cluster.
   Within a cluster the overlap of two sets is counted separately in each
   fragment of the order and summed per pair.

A cluster too large for one task is dealt into blocks.  Each block is compared
on its own, together with a few sets that all blocks see.  That joins nearly all
of a large group of near copies.  Then the sets outside the cluster's largest
group are compared with all others, block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from airgrid.llm.components import connected_components
from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize

SHINGLE_WORDS = 5
PERCENT = 80
SEED = 42
# Shingles compared by one task at a time; larger clusters are dealt into blocks.
BLOCK_SHINGLES = 400_000
# Sets of a large cluster that every block sees, on average.
LEADERS = 16
# Shingles in one fragment of the order while overlaps are counted.
FRAGMENT = 2048
CACHED_WORDS = 300_000
BATCH_ROWS = 1000

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    """Hashes of words seen before; emptied when full, so that its size stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word, SEED)
        return found


def shingle_set(text: bytes, words: int, hashes: _WordHashes) -> np.ndarray:
    """The distinct shingles of one UTF-8 text as sorted 64-bit hashes.

    ASCII letters count as lower case and ASCII white space separates words.  A
    text with fewer words is one shingle; without any word the set is empty.
    """
    tokens = text.translate(LOWER).split()
    if not tokens:
        return np.empty(0, np.uint64)
    width = min(words, len(tokens))
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    count = len(one) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = out * STEP + one[i : i + count]
    out ^= out >> np.uint64(32)
    out *= MIX
    out ^= out >> np.uint64(32)
    return np.unique(out)


def least_shared(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any linked set, at least."""
    return -(-size * percent // 100)


def shared_in_first(size: int, percent: int) -> int:
    """Shingles that two linked sets, the smaller of this size, share in their first fragments."""
    return min(least_shared(size, percent), 24 + size // 16)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate([np.empty(0, np.uint64), *arrays])))


def _hash_sets(docs: DataFrame, words: int, percent: int, first_only: bool) -> DataFrame:
    """(key, node, n_shingles, spare, shingles) and any further columns of each row of (key, text, ...).

    ``node`` names the set and is null for an empty one.  ``first_only`` gives
    the first fragment of the set instead of the whole; ``spare`` is how many of
    its rarest shingles must hold a shared one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = part.column(1).cast(pa.binary())
                sets = [shingle_set(text.as_py() or b"", words, hashes) for text in texts]
                nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else None for s in sets]
                nodes = [n and n - (n >> 63 << 64) for n in nodes]
                sizes, spare = [len(s) for s in sets], [0] * len(sets)
                if first_only:
                    for i, n in enumerate(sizes):
                        shared = least_shared(n, percent)
                        sets[i] = sets[i][: n - shared + shared_in_first(n, percent)]
                        spare[i] = len(sets[i]) - shared_in_first(shared, percent) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(nodes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(spare, pa.int64()),
                        _lists(sets),
                        *part.columns[2:],
                    ],
                    names=names,
                )

    more = "".join(f", {f.name} {f.dataType.simpleString()}" for f in docs.schema[2:])
    names = ["key", "node", "n_shingles", "spare", "shingles", *docs.columns[2:]]
    schema = f"key long, node long, n_shingles long, spare long, shingles array<long>{more}"
    return docs.mapInArrow(run, schema)


def overlaps(sets: list[np.ndarray], fragment: int = FRAGMENT) -> np.ndarray:
    """Shared shingles of each pair of sets: counted in each fragment of the order, then summed."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    lengths = np.diff(np.r_[starts, len(shingles)])
    column = np.repeat(np.cumsum(lengths > 1) - 1, lengths)
    kept = np.repeat(lengths > 1, lengths)
    owner, column = owner[kept], column[kept]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, fragment):
        a, b = np.searchsorted(column, [low, low + fragment])
        has = np.zeros((len(sets), fragment), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest position reachable by links within the block."""
    sizes = np.array([len(s) for s in sets])
    shared = overlaps(sets)
    linked = shared * 100 >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        low = np.where(linked, label, len(sets)).min(1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _block_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that join the linked sets of each block; ``placed`` has node, cluster, x and y."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        lists = table.column("shingles").combine_chunks()
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        label = link_block([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        moved = np.flatnonzero(nodes != nodes[label])
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    blocks = sets.select("node", "shingles").join(placed, "node")
    return blocks.groupBy("cluster", "x", "y").applyInArrow(run, "a long, b long")


def _blocks(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK_SHINGLES).cast("int")


def _every(count: str) -> F.Column:
    return F.explode(F.expr(f"sequence(0, {count} - 1)"))


def _own(count: str, seed: int = 0) -> F.Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count)).cast("int")


def _clusters(firsts: DataFrame) -> DataFrame:
    """(node, cluster) of the sets that may be linked; ``firsts`` has one row per set."""
    rows = firsts.select("node", "spare", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = materialize(rows.groupBy("shingle").count().where("count > 1"), "shingle-counts")
    own = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("count", "shingle"))
    # Both sides grow with the corpus, so they are sorted and merged at every size.
    rare = rows.join(counts.hint("merge"), "shingle").withColumn("place", place).where("place <= spare")
    rare = materialize(rare.select("node", "shingle"), "rare-shingles")
    lowest = rare.groupBy("shingle").agg(F.min("node").alias("low"))
    reach = connected_components(rare.join(lowest, "shingle").select("node", "low"))
    return reach.select("node", F.col("component").alias("cluster")).union(
        reach.select("component", "component").distinct()
    )


def links(firsts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets with the same connected components as all links.

    ``firsts`` has one row per set, from its first fragment; ``docs`` has key and text.
    """
    members = _clusters(firsts).join(firsts.select("node", "key", "n_shingles"), "node")
    members = materialize(members, "similar-members")
    texts = lookup_join(docs, members.select("key"), "key", "left_semi")
    sets = materialize(_hash_sets(texts, words, percent, False), "similar-sets")
    size = members.groupBy("cluster").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("sets"))
    dealt = lookup_join(members, size.withColumn("m", _blocks("size")), "cluster", "inner")
    leads = F.expr(f"m > 1 AND pmod(xxhash64(node, 1), sets) < {LEADERS}")
    first = dealt.withColumn("x", F.explode(F.when(leads, F.expr("sequence(0, m - 1)")).otherwise(F.array(_own("m")))))
    found = materialize(_block_links(first.select("node", "cluster", "x", F.lit(0).alias("y")), sets, percent), "links")

    large = dealt.where("m > 1")
    if large.isEmpty():
        return found
    reach = connected_components(found)
    group = F.coalesce("component", "node").alias("part")
    large = materialize(large.join(reach, "node", "left").select("node", "cluster", "n_shingles", "m", group), "large")
    parts = large.groupBy("cluster", "part").agg(F.sum("n_shingles").alias("size"))
    main = parts.groupBy("cluster").agg(F.max_by("part", "size").alias("main"), (F.sum("size") - F.max("size")).alias("rest"))
    rest = lookup_join(large, main.where("rest > 0").withColumn("k", _blocks("rest")), "cluster", "inner")
    everyone = rest.select("node", "cluster", _own("m").alias("x"), _every("k").alias("y"))
    others = rest.where("part <> main").select("node", "cluster", _every("m").alias("x"), _own("k", 2).alias("y"))
    more = _block_links(everyone.union(others).distinct(), sets, percent)
    return found.union(materialize(more, "links"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns (doc_id, n_shingles, component_id), one row per input row.
    ``component_id`` is the smallest ``doc_id`` of the group, null only where the
    whole group has none.  Null, empty and wordless texts have no shingles and
    are linked with nothing.  Repeated rows stay.  Other columns are ignored.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    sets = materialize(_hash_sets(keyed, words, percent, True), "first-fragments")
    copies = sets.groupBy("node").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = lookup_join(sets.where("node IS NOT NULL"), copies, "node").where("first IS NULL OR key = first")
    reach = connected_components(links(firsts, keyed.select("key", "text"), words, percent))
    component = F.coalesce("component", "node").alias("component")
    grouped = sets.join(reach, "node", "left").select("doc_id", "n_shingles", component)
    lowest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(lowest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))
