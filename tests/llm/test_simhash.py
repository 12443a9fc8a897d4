import numpy as np
import xxhash

from airgrid.llm import simhash


def bitwise(text, words):
    """The fingerprint's definition, one bit after another."""
    tokens = [t.decode() for t in text.encode().split()]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ["", " \n", "one", "one two", "a b c d e f a b c", "é ü " * 50, "x y z"]:
        assert simhash.simhash(text.encode(), 3) & (2**64 - 1) == bitwise(text, 3)


def test_thresholds_cover_the_distance():
    cost = [[0, 5, 9, 30, 90], [0, 1, 2, 50, 90], [0, 7, 20, 70, 90]]
    assert simhash.allocate(cost, 3) == (14, [0, 1, 0]) or simhash.allocate(cost, 3)[0] == min(
        cost[0][a] + cost[1][b] + cost[2][c] for a in range(5) for b in range(5) for c in range(5) if a + b + c == 4
    )


def test_links_join_what_brute_force_joins(spark):
    """Random fingerprints with chains of near ones; small cells force splitting."""
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 2**63, 150)]
    for i in range(250):
        prints.append(prints[rng.integers(len(prints))] ^ sum(1 << int(b) for b in rng.integers(0, 63, 1 + i % 4)))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    edges = [tuple(r) for r in simhash.links(df, 3, cell_rows=8).collect()]
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]
    assert all((a ^ b).bit_count() <= 3 for a, b in edges)

    def groups(pairs):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(q for q in prints if find(q) == find(p)) for p in prints}

    assert groups(edges) == groups(near)


def test_odd_rows(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (5, None), (4, ""), (None, "z y x"), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, 1), (1, 1), (1, 1), (5, 4), (4, 4), (None, None), (None, 4)], key=str)
    kept = simhash.keep_one(docs).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept if r["text"]) == [("1", "a b c d"), ("None", "z y x")]
    assert len(kept) == 3 and kept[0].asDict().keys() == {"doc_id", "text", "component_id"}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
