import random

import numpy as np
import pytest

from airgrid.llm import shingle_join


def plain_groups(rows, words=5, percent=80):
    """The definition: every pair of sets is compared."""
    sets = []
    for _, text in rows:
        tokens = [t.decode() for t in (text or "").encode().lower().split()]
        width = min(words, len(tokens))
        sets.append({" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)} if tokens else set())
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[find(i)] = min(doc, lowest.get(find(i), doc))
    return sorted((doc, len(s), lowest[find(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def made_up_texts(seed):
    """Random texts: near copies by edits of all sizes, a passage many share, copies and very short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 20, 60, 200]))
        if rng.random() < 0.5:
            base[3:3] = passage
        for _ in range(rng.randrange(1, 14)):
            copy = base[:]
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [rng.choice(vocabulary)]
            texts.append(" ".join(copy))
    return texts + texts[:9] + ["", None, " \n", "one", "One", "one two", "a b c d", "A  b c d", "é É"]


@pytest.mark.parametrize("block", [400_000, 900])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    """Small blocks force clusters to be dealt out."""
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(shingle_join, "LEADERS", 1)
    rows = [((i * 7919) % 1009, text) for i, text in enumerate(made_up_texts(block))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int")
    found = sorted(tuple(r) for r in shingle_join.similar_documents(docs).collect())
    assert found == plain_groups(rows)


def test_overlaps_sum_over_fragments():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 90, 40).astype(np.uint64)) for _ in range(9)]
    plain = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    found = shingle_join.overlaps(sets, fragment=7)
    np.fill_diagonal(found, np.diag(plain))
    assert found.tolist() == plain


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (4, None), (5, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in shingle_join.similar_documents(docs).collect()]
    expected = [(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 0, None), (4, 0, 4), (5, 1, 5)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
