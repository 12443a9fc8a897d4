"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint has 64 bits.  Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Finding the links: the 64 bits are dealt into a few parts, correlated bits
together, and part ``i`` gets a threshold ``t_i``.  If the ``t_i + 1`` sum to
``distance + 1``, two fingerprints within ``distance`` must be within ``t_i``
in some part.  A dynamic program picks the thresholds, and with them the
number of parts, that promise the fewest candidates on the given corpus.  Every
fingerprint is filed under its value in each part and, where ``t_i`` is over 0,
under the values some bits away; those that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints of one value compared in one piece of work; fuller values are
# split into blocks and every pair of blocks is compared.
CELL_ROWS = 4096
# Filing a fingerprint once costs about as much as comparing this many pairs.
ROW_COST = 50
PART_COUNTS = (2, 3, 4)

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text; 0 without any word."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones, total = np.zeros(BITS, np.int64), 0
    while block := list(islice(hashes, 1 << 16)):
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = pa.array((simhash(t.as_py() or b"", words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits set, for each pair of bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["cell", "n"]
        )

    cells = prints.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for cell, n in cells:
        out[cell] = n
    return out.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near equal width, each next to those it moves with."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    free, out = list(range(BITS)), []
    for i in range(parts):
        part = [max(free, key=lambda b: tied[b, free].sum())]
        free.remove(part[0])
        while len(part) < BITS * (i + 1) // parts - BITS * i // parts:
            best = max(free, key=lambda b: tied[b, part].sum())
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def allocate(cost: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost whose ``t + 1`` sum to ``distance + 1``.

    ``cost[i][t + 1]`` is the cost of threshold ``t`` in part ``i``; -1 skips it.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for more in range(distance + 2 - used):
                found = (total + part[more], [*chosen, more - 1])
                step[used + more] = min(step.get(used + more, found), found)
        best = step
    return best[distance + 1]


def _radius(threshold: int) -> int:
    """Both sides are filed this far around, so that they meet half way."""
    return ceil(threshold / 2)


def _file(prints: DataFrame, parts: list[list[int]], thresholds: list[int]) -> DataFrame:
    """(part, key, fingerprint): each fingerprint under its values in each part."""
    plan = []
    for i, (bits, t) in enumerate(zip(parts, thresholds)):
        flips = [sum(1 << b for b in c) for r in range(_radius(t) + 1) for c in combinations(range(len(bits)), r)]
        plan.append((i, bits, flips if t >= 0 else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for i, bits, flips in plan:
                key = np.zeros(len(prints), np.int64)
                for k, b in enumerate(bits):
                    key |= ((prints >> b) & 1) << k
                for flip in flips:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), i, np.int32)), pa.array(key ^ flip), batch.column(0)],
                        names=["part", "key", "fingerprint"],
                    )

    return prints.mapInArrow(run, "part int, key long, fingerprint long")


def _candidate_cost(width: int, equal_pairs: float, odds: np.ndarray, n: int, threshold: int) -> float:
    """Estimated cost of a part: rows to file and pairs of fingerprints that meet."""
    if threshold < 0:
        return 0.0
    r = _radius(threshold)
    apart = np.zeros(2 * r + 1)  # pairs that differ in so many bits of the part, per pair that differs in none
    apart[0] = 1
    for odd in odds:
        apart[1:] += apart[:-1] * odd
    meet = [
        sum(comb(d, a) * comb(width - d, b) for a in range(d + 1) for b in range(r + 1) if max(a, d - a) + b <= r)
        for d in range(2 * r + 1)
    ]
    rows = n * sum(comb(width, k) for k in range(r + 1))
    return ROW_COST * rows + equal_pairs * float(np.dot(apart, meet))


def plan_parts(prints: DataFrame, distance: int) -> tuple[list[list[int]], list[int]]:
    """Parts and thresholds for this corpus, from counts over all its fingerprints."""
    both = _bit_counts(prints)
    n = prints.count()
    share = np.diag(both) / max(n, 1)
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)
    splits = {m: correlated_parts(both, n, m) for m in PART_COUNTS}
    flat = [part for m in PART_COUNTS for part in splits[m]]
    sizes = _file(prints, flat, [0] * len(flat)).groupBy("part", "key").count()
    equal = dict(sizes.groupBy("part").agg(F.sum(F.expr("count * (count - 1.0D) / 2"))).collect())
    found, i = [], 0
    for m in PART_COUNTS:
        cost = []
        for part in splits[m]:
            odds = differ[part] / (1 - differ[part])
            pairs = max(equal.get(i, 0.0), n * n / 2 * float(np.prod(1 - differ[part])))
            cost.append([_candidate_cost(len(part), pairs, odds, n, t) for t in range(-1, distance + 1)])
            i += 1
        found.append((*allocate(cost, distance), m))
    _, thresholds, m = min(found)
    return splits[m], thresholds


def _forest(prints: np.ndarray, start: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that span every linked set among rows of one group.

    Rows of a group are consecutive and ``start`` numbers the groups.  Rows
    ``i`` and ``i + s`` are compared for all ``i`` at once; a link between rows
    that earlier links already join is left out, so edges never outnumber rows.
    """
    parent = np.arange(len(prints))
    last = np.searchsorted(start, start, "right")
    rows, step, kept = np.arange(len(prints)), 0, []
    while len(rows):
        step += 1
        rows = rows[rows + step < last[rows]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        while True:  # every row points at its root
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up
        for a in near[parent[near] != parent[near + step]]:
            x, y = int(a), int(a) + step
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                kept.append((a, a + step))
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def links(prints: DataFrame, distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that join all within ``distance``.

    ``prints`` has one column of distinct fingerprints.  The edges are a subset
    of the links with the same connected components.
    """
    parts, thresholds = plan_parts(prints, distance)
    filed = materialize(_file(prints, parts, thresholds), "simhash-filed")
    full = filed.groupBy("part", "key").count().where(F.col("count") > cell_rows)
    blocks = F.coalesce(F.ceil(F.col("count") * 2 / cell_rows), F.lit(1)).cast("int")
    dealt = (
        lookup_join(filed, full, ["part", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("part", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint")
    )
    group = ["part", "key", "x", "y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 5), np.int64)
        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            table = np.concatenate([rest, new])
            if not len(table):
                continue
            start = np.concatenate([[0], np.cumsum((table[1:, :4] != table[:-1, :4]).any(1))])
            whole = int(np.searchsorted(start, start[-1]))
            yield edges(table[:whole], start[:whole])
            rest = table[whole:]
        yield edges(rest, np.zeros(len(rest), np.int64))

    def edges(table: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        a, b = _forest(np.ascontiguousarray(table[:, 4]).view(np.uint64), start, distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id), one row per input row.  The
    fingerprint is 16 hex digits; ``component_id`` is the smallest ``doc_id``
    of the group, null only where the whole group has none.  Null and wordless
    texts share fingerprint 0 and group like any other.  Repeated rows stay.
    """
    prints = materialize(fingerprints(docs, words), "simhash")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    reach = connected_components(links(firsts.select("fingerprint"), distance))
    grouped = firsts.join(reach, firsts["fingerprint"] == reach["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest ``doc_id`` stays (null comes first), once
    even if its row is repeated.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), words, distance)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.xxhash64("doc_id").alias("_key"))
    return docs.withColumn("_key", F.xxhash64(key)).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
