import hashlib
import random
from collections import defaultdict

from airgrid.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """The definition, with every beginning spelled out: {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


def found_trie(spark, rows, more=()):
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c, "x") for c in more], "conv_id long, tree string")
    return [tuple(r) for r in prefix_trie(turns, ids).collect()]


def test_trie_equals_all_beginnings_spelled_out(spark):
    """Made-up conversations over few words, so that beginnings of all depths are shared."""
    rng = random.Random(3)
    conversations = {}
    for conv in rng.sample(range(500), 60):
        old = rng.choice([*conversations.values(), []])
        turns = old[: rng.randrange(len(old) + 1)]
        conversations[conv] = turns + [(rng.choice("ua"), rng.choice(["yes", "no no", ""])) for _ in range(rng.randrange(6))]
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    assert max(map(len, conversations.values())) > 8
    assert sorted(found_trie(spark, rows, conversations), key=str) == sorted(plain_trie(conversations), key=str)


def test_odd_rows(spark):
    """Nulls, ties, repeated rows and conversations without turns."""
    rows = [(5, None, None, "a"), (5, 1, "u", None), (7, 0, "", "a"), (7, 2, "u", ""), (None, 1, "u", "lost")]
    rows += [(9, 1, "u", "b c"), (9, 1, "u", "b c"), (8, 4, "x", "1"), (8, 4, "y", "2"), (6, 4, "y", "2"), (6, 4, "x", "1")]
    found = {(r[0], r[1]): r for r in found_trie(spark, rows, [3, 5, None])}
    assert found[3, 0][3:7] == (6, 3, 3, 3) and found[5, 2][3] == 2 and found[9, 2][3:5] == (1, 0) and found[6, 2][3] == 2
    assert found[3, 0][7] == hashlib.sha256(b"3").hexdigest() and len(found) == 7
    assert found_trie(spark, []) == [] and [r[:7] for r in found_trie(spark, [], [4])] == [(4, 0, None, 1, 0, 1, 0)]
