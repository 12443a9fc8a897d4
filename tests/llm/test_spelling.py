import random
import re
from collections import Counter

import pytest

from airgrid.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(texts):
    """The definition: every pair of words is compared."""
    lower = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n)


@pytest.mark.parametrize("leaf, sample", [(20_000, 100_000), (8, 40)])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, leaf, sample):
    """Made-up words with typing errors; small leaves force searches across them."""
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    monkeypatch.setattr(spelling, "LAST_WORDS", 5)
    rng = random.Random(leaf)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randrange(7, 11)))
        words += [word] * rng.choice([2, 30, 400])
        for _ in range(8):
            at, word = rng.randrange(len(word)), list(word)
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "é"])
            word = "".join(word)
            words += [word.capitalize()] * rng.choice([1, 2, 3])
    words += ["zzabcabc"] * 600 + ["zzabcabb"] * 50 + ["zzabcaab"] * 4
    rng.shuffle(words)
    texts = [", ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "x" * 128, "x" * 127] * 2
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string").repartition(3)
    found = sorted(tuple(r) for r in spelling.group_spellings(docs).collect())
    assert found == plain_groups(texts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_no_words(spark):
    docs = spark.createDataFrame([("short words", 1), (None, 2)], "text string, word int")
    assert spelling.group_spellings(docs).count() == spelling.group_spellings(docs.limit(0)).count() == 0
