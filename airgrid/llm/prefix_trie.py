"""The tree of all beginnings that conversations share, with totals for each node.

Training can compute a beginning that many conversations share once, so the tree
shows how much a shared cache would save, and where.

The tree is built by the recursion of van Emde Boas trees.  A block of turns is
cut at half depth.  The upper halves, cut off there, form one trie; each name of
an upper half is the root of a lower trie.  Upper and lower tries are cut again
until blocks are single turns.  All blocks of one size are treated in the same
step, so 400 turns take nine steps, not 400.  Totals go the other way: those of a
lower trie are grafted onto the node above it and that node's ancestors in the
upper trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.sources.scratch import materialize

NO_ENDS = hashlib.sha256(b"").hexdigest()


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv, depth, length, turn, words): each turn's place from 1, digest and number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.expr(r"size(array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), ''))")
    short = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.col("turn").alias("at"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        words.cast("long").alias("words"),
    )
    own = Window.partitionBy("conv")
    depth = F.row_number().over(own.orderBy("at", "turn"))
    return short.select("conv", depth.alias("depth"), F.count("*").over(own).cast("int").alias("length"), "turn", "words")


def _halves(turns: DataFrame, steps: int) -> list[DataFrame]:
    """For each block size 1, 2, 4 ... a digest of every full block: (conv, block, half)."""
    found = [turns.select("conv", (F.col("depth") - 1).alias("block"), F.col("turn").alias("half"))]
    for _ in range(steps - 1):
        pairs = found[-1].groupBy("conv", F.expr("block div 2").cast("int").alias("block")).agg(
            F.count("*").alias("n"), F.min_by("half", "block").alias("a"), F.max_by("half", "block").alias("b")
        )
        pairs = pairs.where("n = 2").select("conv", "block", F.unhex(F.md5(F.concat("a", "b"))).alias("half"))
        found.append(materialize(pairs, "trie-halves"))
    return found


def _cut(blocks: DataFrame, halves: DataFrame, size: int) -> DataFrame:
    """Cut blocks of ``2 * size`` turns in half: (conv, length, block, tree).

    ``tree`` names the beginning that stands before a block: it is the smallest
    conversation that has it.
    """
    above = blocks.withColumn("block", F.col("block") * 2)
    full = above.join(halves, ["conv", "block"])
    names = full.groupBy("tree", "block", "half").agg(F.min("conv").alias("name"))
    lower = (
        full.withColumn("block", F.col("block") + 1)
        .where(F.col("length") > F.col("block") * size)
        .join(names.withColumn("block", F.col("block") + 1), ["tree", "block", "half"])
        .select("conv", "length", "block", F.col("name").alias("tree"))
    )
    return materialize(above.union(lower), "trie-blocks")


def _graft(totals: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Add the totals of lower tries to the nodes of the upper tries they hang from.

    Lower tries begin below depths that are odd multiples of ``size``; the upper
    trie holds the ``size`` depths down to there.
    """
    cut = F.col("depth") - 1
    roots = totals.where((cut >= size) & (cut % size == 0) & (F.floor(cut / size) % 2 == 1))
    hanging = roots.groupBy(F.col("parent").alias("conv"), cut.alias("cut")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    above = hanging.withColumn("depth", F.explode(F.sequence(F.col("cut") - (size - 1), "cut")))
    more = (
        above.join(places.select("conv", "depth", "node"), ["conv", "depth"])
        .groupBy("node", "depth")
        .agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    )
    added = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
    return materialize(
        totals.join(more, ["node", "depth"], "left").select("node", "depth", "parent", added("leaves"), added("saved")),
        "trie-totals",
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256) from (node, depth, conv), the conversations that end at a node.

    A digest reads its ids in order, so one task streams those of a node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == last:
                    digest.update(b",%d" % conv)
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (node, depth), hashlib.sha256(b"%d" % conv)
            yield table(done)
        yield table([(*last, digest.hexdigest())] if last else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["node", "depth", "ends_sha256"]
        )

    order = ["node", "depth", "conv"]
    dealt = ends.select(*order).repartition("node", "depth").sortWithinPartitions(*order)
    return dealt.mapInArrow(run, "node long, depth int, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (depth 0) included.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are
    ignored.  Turns come in the order of ``turn``, null first; ties come in one
    order that depends on role and text alone.  A null role or text is empty, a
    repeated row is a repeated turn, and rows without conv_id are left out.
    ``conversations`` lists conv_ids that count even without turns.

    A node is named by conv_id, the smallest conversation that begins so, and depth.
    Further columns: parent_conv_id, n_convs, n_children, n_leaves (nodes below
    without children, or the node itself), saved_tokens (words of the last turn
    times the conversations that need not compute it again, summed over the node
    and all below) and ends_sha256 (over the sorted ids of the conversations that
    end there).  Without conversations there are no rows.
    """
    turns = materialize(_numbered(turns), "trie-turns")
    known = turns.select("conv")
    if conversations is not None:
        known = known.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    known = materialize(known.distinct(), "trie-conversations")
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    first, count = known.agg(F.min("conv"), F.count("*")).first()
    steps = max(deepest - 1, 0).bit_length()

    halves = _halves(turns, steps)
    root = F.lit(first).cast("long")
    blocks = turns.where("depth = 1").select("conv", "length", F.lit(0).alias("block"), root.alias("tree"))
    for i in reversed(range(steps)):
        blocks = _cut(blocks, halves[i], 2**i)

    placed = turns.join(blocks.select("conv", (F.col("block") + 1).alias("depth"), "tree"), ["conv", "depth"])
    names = placed.groupBy("tree", "depth", "turn").agg(F.min("conv").alias("node"))
    places = materialize(placed.join(names, ["tree", "depth", "turn"]).drop("turn"), "trie-places")
    nodes = places.groupBy("node", "depth").agg(
        F.min("tree").alias("parent"), F.count("*").alias("n_convs"), F.min("words").alias("words")
    )
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = materialize(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]), "trie-nodes")

    totals = nodes.select(
        "node", "depth", "parent", F.expr("bigint(n_children = 0)").alias("leaves"), F.expr("(n_convs - 1) * words").alias("saved")
    )
    for i in range(steps):
        totals = _graft(totals, places, 2**i)

    top = totals.where("depth = 1").agg(
        F.count("*").alias("n_children"),
        F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"),
    )
    whole = nodes.join(totals.select("node", "depth", "leaves", "saved"), ["node", "depth"]).select(
        "node", "depth", "parent", "n_convs", "n_children", "leaves", "saved"
    )
    whole = whole.unionByName(
        top.where(F.lit(count > 0)).withColumns(
            {"node": root, "depth": F.lit(0), "parent": F.lit(None).cast("long"), "n_convs": F.lit(count).cast("long")}
        )
    )
    silent = known.join(turns.where("depth = 1"), "conv", "left_anti").select(root.alias("node"), F.lit(0).alias("depth"), "conv")
    ends = places.where("depth = length").select("node", "depth", "conv").union(silent)
    return whole.join(_end_digests(ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
