"""The prefix trie against one that is built node by node, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(convs):
    nodes, below = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    for p in nodes:
        if p:
            below[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(nodes, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in below[p]) or 1
        saved[p] = sum(saved[k] for k in below[p]) + ((len(nodes[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    rows = []
    for p, members in nodes.items():
        ends = sorted(c for c in members if len(convs[c]) == len(p))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        parent = min(nodes[p[:-1]]) if p else None
        rows.append((min(members), len(p), parent, len(members), len(below[p]), leaves[p], saved[p], digest))
    return sorted(rows, key=repr)


def made(spark, convs):
    turns = [(c, t, r, x) for c, v in convs.items() for t, (r, x) in enumerate(v)]
    ids = spark.createDataFrame([(c,) for c in convs] or [(None,)], "conv_id long")
    return spark.createDataFrame(turns, SCHEMA).repartition(4).withColumn("depth", F.lit("own")), ids


def found(turns, ids, cells=prefixes.MOST_CELLS):
    nodes, ends = prefixes.trie(turns, ids, cells)
    rows = nodes.join(prefixes.member_digests(ends, 3), ["a", "b"], "left").drop("a", "b").collect()
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def convs():
    rng = random.Random(4)

    def turn():
        return rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "so?", "naïve ✓"]) * rng.randrange(1, 3)

    out = {c: [turn() for _ in range(rng.randrange(0, 5))] for c in range(-20, 200)}
    out |= {500 + i: out[7] + [("user", "more")] * 3 for i in range(60)}  # one large group of copies
    out |= {900: [("user", "x")] * 3000, 901: [("user", "x")] * 2999 + [("bot", "end")]}  # longer than a piece
    return out


@pytest.mark.parametrize("cells", [prefixes.MOST_CELLS, 64])
def test_nodes_match_a_plain_trie(spark, convs, cells):
    assert found(*made(spark, convs), cells) == plain_trie(convs)


def test_one_conversation_and_none(spark):
    assert found(*made(spark, {3: [("user", "a"), ("bot", "b")]})) == plain_trie({3: [("user", "a"), ("bot", "b")]})
    assert found(*made(spark, {3: []})) == plain_trie({3: []})
    assert found(*made(spark, {})) == []


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 2, "b", "y"), (2, 5, "", ""), (2, 7, "b", "y"), (2, 7, "b", "y"), (None, 1, "a", "z")]
    got = found(spark.createDataFrame(rows, SCHEMA), None)
    same = [("", ""), ("b", "y"), ("b", "y")]
    assert got == plain_trie({1: same, 2: same})
    ties = [(c, 1, "user", x) for c, texts in ((1, "pq"), (2, "qp")) for x in texts]
    assert {r[3] for r in found(spark.createDataFrame(ties, SCHEMA), None)} == {2}
