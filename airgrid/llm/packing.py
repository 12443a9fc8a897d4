"""Packing documents into training sequences of one size with little padding.

A document longer than a sequence fills whole sequences first.  What remains
of each document is packed uncut: Spark counts the remainders by length, the
cutting-stock program of ``cutting`` finds which lengths go together and how
often, and the documents of each length, ranked, take the places in turn.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.cutting import cut
from airgrid.llm.ranking import PART_ROWS, number_rows
from airgrid.llm.tokens import encoder, vocabulary_path
from airgrid.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
# Closes every document.
END = (0).to_bytes(4, "little")


def measure(docs: DataFrame, size: int, vocabulary: str) -> DataFrame:
    """(doc_id, doc_tokens, checks): each document's length in tokens and its pieces' CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            lengths, checks = [], []
            for text in batch.column(1):
                ids = encode(text.as_py() or "") + END
                lengths.append(len(ids) // 4)
                checks.append([zlib.crc32(ids[i : i + 4 * size]) for i in range(0, len(ids), 4 * size)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(checks, pa.list_(pa.int64()))],
                names=["doc_id", "doc_tokens", "checks"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, doc_tokens long, checks array<long>")


def _places(patterns: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, ...]], int]:
    """Where the ranked remainders of each length go, and the number of sequences.

    A row (length, first_rank, end_rank, first_sequence, first_offset, each)
    says that these ranks fill ``each`` places in every sequence of a pattern.
    """
    rows, ranked, sequence = [], defaultdict(int), 0
    for copies, lengths in patterns:
        offset = 0
        for length, each in Counter(lengths).items():
            first = ranked[length]
            ranked[length] += copies * each
            rows.append((length, first, ranked[length], sequence, offset, each))
            offset += length * each
        sequence += copies
    return rows, sequence


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset (its first position there).
    Each document ends with id 0, so a null or empty text has one token.
    Repeated rows are packed as often as they occur.  An empty table gives no
    rows.
    """
    spark = docs.sparkSession
    path = vocabulary or vocabulary_path()
    cut_up = materialize(
        measure(docs, size, path)
        .withColumn("rest", F.col("doc_tokens") % size)
        .withColumn("whole", F.floor(F.col("doc_tokens") / size)),
        "packing",
    )
    total = cut_up.count()
    histogram = dict(cut_up.groupBy("rest").count().collect())
    rows, packed = _places(cut({k: n for k, n in histogram.items() if k}, size))
    places = spark.createDataFrame(
        rows, "length long, first_rank long, end_rank long, first_sequence long, first_offset long, each long"
    )
    # Whole sequences are numbered after the packed ones, part by part.
    parts = max(1, total // PART_ROWS)
    along = Window.partitionBy("part").orderBy("doc_id", "checks").rowsBetween(Window.unboundedPreceding, 0)
    ranked = number_rows(cut_up, "rest", ["doc_id", "checks"], "rank", total).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "checks"), F.lit(parts))
    )
    ranked = ranked.withColumn("filled", F.sum("whole").over(along) - F.col("whole"))
    # There are at most as many patterns as lengths, so the places fit any task.
    placed = ranked.join(
        F.broadcast(places),
        F.expr("rest = length AND rank >= first_rank AND rank < end_rank"),
        "left",
    ).withColumn("nth", F.col("rank") - F.col("first_rank"))
    last = F.col("i") == F.col("whole")
    return placed.select("*", F.posexplode("checks").alias("i", "ids_crc32")).select(
        "doc_id",
        (F.col("i") * F.lit(size).cast("long")).alias("start"),
        F.when(last, F.col("rest")).otherwise(size).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        F.when(last, F.col("first_sequence") + F.floor(F.col("nth") / F.col("each")))
        .otherwise(packed + (F.col("filled") + F.col("i")) * parts + F.col("part"))
        .alias("sequence_id"),
        F.when(last, F.col("first_offset") + F.col("nth") % F.col("each") * F.col("rest"))
        .otherwise(0)
        .cast("long")
        .alias("offset"),
    )
