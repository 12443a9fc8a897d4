"""Spelling variants: words one edit apart, led back to the form that is far more frequent.

One inserted, deleted or replaced letter moves the vector of a word's letter
counts by at most two (L1 distance).  So near words are found by range searches
in k-d trees over these vectors, one tree for each word length: a word searches
the tree of its own length within two, and that of words one letter shorter
within one.

The upper part of a tree is fitted to a bounded sample of the vocabulary and
deals all words into leaves.  A search goes to every leaf whose box it touches.
There it continues in that leaf's own tree, in one task, down to a few words
whose letter order is then checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.joins import lookup_join
from airgrid.sources.scratch import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
# How many times as frequent as a variant its proper form must be.
FORM_FACTOR = 10
# Words that the upper trees are fitted to, on average.
SAMPLE_WORDS = 100_000
LEAF_WORDS = 20_000
# Words compared one by one at the end of a search.
LAST_WORDS = 64
PAIRS_AT_ONCE = 1 << 20
HELD_WORDS = 300_000
LETTERS = 32

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
SAME, SHORTER = 2, 1  # search radius among words of the same length, and of those one letter shorter


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): how often each run of Latin letters of some length stands in the texts."""
    run_of_letters = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % min_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held.update(run_of_letters.findall((text.as_py() or b"").translate(LOWER)))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held.clear()
        yield table(held)

    def table(held: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(list(held), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """The code points of words, one row each, filled up with zeros."""
    width = max(map(len, words), default=0)
    raw = b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words)
    return np.frombuffer(raw, np.uint8).reshape(len(words), width)


def letter_counts(table: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of ``letters``, 100 times at most.

    Some accented letters share a place.  Both only bring vectors closer together.
    """
    counts = np.zeros((len(table), LETTERS), np.int32)
    rows = np.arange(len(table))
    for column in table.T:
        counts[rows, column % LETTERS] += column > 0
    return np.minimum(counts, 100).astype(np.int8)


def split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and limit that halve the vectors best; None if all are equal."""
    spread = counts.std(0)
    for letter in np.argsort(-spread, kind="stable"):
        if not spread[letter]:
            return None
        values, n = np.unique(counts[:, letter], return_counts=True)
        below = np.cumsum(n)[:-1]
        best = int(np.argmin(np.abs(below * 2 - len(counts))))
        return int(letter), int(values[best])
    return None


def grow(counts: np.ndarray, rows: np.ndarray, leaf_rows: float) -> tuple | np.ndarray:
    """A k-d tree: (letter, limit, up to the limit, above it) or the rows of a leaf."""
    cut = split(counts[rows]) if len(rows) > leaf_rows else None
    if cut is None:
        return rows
    low = counts[rows, cut[0]] <= cut[1]
    return (*cut, grow(counts, rows[low], leaf_rows), grow(counts, rows[~low], leaf_rows))


def number_leaves(tree: tuple | np.ndarray, first: int) -> tuple[tuple | int, int]:
    """The tree with numbers in place of its leaves, and the next free number."""
    if not isinstance(tree, tuple):
        return first, first + 1
    below, after = number_leaves(tree[2], first)
    above, after = number_leaves(tree[3], after)
    return (*tree[:2], below, above), after


def search(tree, counts: np.ndarray, radius: int) -> Iterator[tuple]:
    """Each leaf with the rows of ``counts`` whose range touches its box."""
    todo = [(tree, np.arange(len(counts)), np.zeros(len(counts), np.int16), {})]
    while todo:
        node, rows, far, box = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, limit, below, above = node
        low, high = box.get(letter, (0, 127))
        value = counts[rows, letter].astype(np.int16)
        outside = np.maximum(low - value, 0) + np.maximum(value - high, 0)
        for child, a, b in ((below, low, limit), (above, limit + 1, high)):
            now = far - outside + np.maximum(a - value, 0) + np.maximum(value - b, 0)
            kept = now <= radius
            todo.append((child, rows[kept], now[kept], box | {letter: (a, b)}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def one_dropped(long: np.ndarray, short: np.ndarray, length: int) -> np.ndarray:
    """Whether ``long``, of ``length`` letters, becomes ``short`` without one of its letters."""
    short = short[:, : length - 1]
    before = np.logical_and.accumulate(long[:, : length - 1] == short, 1).sum(1)
    after = np.logical_and.accumulate((long[:, 1:length] == short)[:, ::-1], 1).sum(1)
    return before + after >= length - 1


def near_words(table: np.ndarray, lengths: np.ndarray, stored: np.ndarray, asking: np.ndarray) -> np.ndarray:
    """Pairs (asking row, stored row) that are one edit apart; stored words are of one length."""
    counts = letter_counts(table)
    # One bit for a letter that occurs and one for a letter that repeats: differing bits never exceed the L1 distance.
    bits = np.packbits(np.concatenate([counts > 0, counts > 1], 1), axis=1).view(np.uint64).ravel()
    tree = grow(counts, stored, LAST_WORDS)
    size, found = int(lengths[stored[0]]), [np.empty((0, 2), np.int64)]
    for radius, length in ((SAME, size), (SHORTER, size + 1)):
        group = asking[lengths[asking] == length]
        for leaf, rows in search(tree, counts[group], radius):
            for start in range(0, len(rows), max(1, PAIRS_AT_ONCE // len(leaf))):
                some = group[rows[start : start + max(1, PAIRS_AT_ONCE // len(leaf))]]
                a, b = np.nonzero(np.bitwise_count(bits[some][:, None] ^ bits[leaf]) <= radius)
                a, b = some[a], leaf[b]
                if radius == SAME:
                    right = one_replaced(table[a], table[b])
                else:
                    right = one_dropped(table[a], table[b], length)
                found.append(np.column_stack([a[right], b[right]]))
    return np.concatenate(found)


def _leaf_results(group: pa.Table) -> pa.Table:
    """For each word in one leaf: its near words there, counted, and the most frequent of them."""
    words, n = group.column("word").to_pylist(), group.column("n").to_numpy()
    own = group.column("stored").to_numpy()
    stored = np.flatnonzero(own)
    if not len(stored):
        return pa.table({"word": [], "n_near": [], "form_n": [], "form": []}, schema=RESULT)
    lengths = np.array([len(w) for w in words])
    pairs = near_words(letters(words), lengths, stored, np.arange(len(words)))
    longer = lengths[pairs[:, 0]] > lengths[pairs[:, 1]]
    pairs = np.concatenate([pairs, pairs[longer][:, ::-1]])  # a search among shorter words serves both
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words))
    pairs = pairs[np.lexsort([rank[pairs[:, 1]], pairs[:, 0]])]
    who, first, count = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    best = pairs[first, 1]
    columns = [[words[i] for i in who], count, n[best], [words[i] for i in best]]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, RESULT)], schema=RESULT)


RESULT = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _deal(words: DataFrame, total: int) -> DataFrame:
    """(leaf, word, n, stored): each word in its own leaf and wherever its searches lead."""
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-total // SAMPLE_WORDS))) == 0).select("word")
    by_length: dict[int, list[str]] = {}
    for (word,) in sample.collect():
        by_length.setdefault(len(word), []).append(word)
    trees, free = {}, 0
    for length, some in sorted(by_length.items()):
        counts = letter_counts(letters(some))
        leaf = max(16, LEAF_WORDS * sum(map(len, by_length.values())) / total)
        trees[length], free = number_leaves(grow(counts, np.arange(len(some)), leaf), free)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            lengths = np.array([len(w) for w in words])
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                counts, home = letter_counts(letters([words[i] for i in own])), np.empty(len(own), np.int64)
                # A length that the sample lacks is one leaf of its own, numbered from below.
                for leaf, rows in search(trees.get(length, -length), counts, 0):
                    home[rows] = leaf
                yield table_of(batch, own, home, True)
                for target, radius in ((length, SAME), (length - 1, SHORTER)):
                    for leaf, rows in search(trees.get(target, -target), counts, radius):
                        away = rows[home[rows] != leaf]
                        yield table_of(batch, own[away], np.full(len(away), leaf), False)

    def table_of(batch: pa.RecordBatch, rows: np.ndarray, leaf: np.ndarray, stored: bool) -> pa.RecordBatch:
        chosen = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(leaf, pa.int64()), *chosen.columns, pa.array(np.full(len(rows), stored))],
            names=["leaf", "word", "n", "stored"],
        )

    return words.select("word", "n").mapInArrow(run, "leaf long, word string, n long, stored boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last word when forms are followed from each.

    Forms grow tenfold in frequency at each step, and each pass doubles the
    steps taken, so a few passes suffice.
    """
    reach = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = lookup_join(reach, onward, "root")
        if joined.where("next IS NOT NULL").isEmpty():
            return reach
        reach = materialize(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of the texts with the words near it and the form it probably stands for.

    Words are runs of Latin letters (up to ``\\u00ff``), ASCII ones in lower case,
    of at least ``min_letters`` letters and ``min_count`` occurrences.  Returns
    word, form, root, n, n_near and form_n.  ``n_near`` counts the words that
    differ by one inserted, deleted or replaced letter.  ``form`` is the most
    frequent of these (ties: the first in code-point order) if it occurs at least
    ten times as often, else null; ``root`` is where forms lead in the end.

    Null and empty texts have no words, repeated rows count again, and other
    columns are ignored.
    """
    words = materialize(word_counts(docs, min_letters).where(F.col("n") >= min_count), "spelling-words")
    total = words.count()
    if total == 0:
        none = F.lit(None).cast("string")
        return words.select("word", none.alias("form"), none.alias("root"), "n", F.lit(0).cast("long").alias("n_near"), F.col("n").alias("form_n"))
    found = _deal(words, total).groupBy("leaf").applyInArrow(_leaf_results, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    far_more = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    known = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(far_more, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(far_more, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(known.where("form IS NOT NULL"))
    return lookup_join(known, roots, "word").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
