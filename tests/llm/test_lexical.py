"""Ranked search against scores of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, queries, k):
    """Every document scored for every query."""
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, ws in wanted.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in ws if w in c)
            if s > 0:
                scores.append((-s, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeÉß") for _ in range(rng.randrange(1, 4))) for _ in range(150)]

    def text(n):
        return " ".join(rng.choice(words[: rng.choice([5, 40, 150])]) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(200)]
    docs += [(300 + i, docs[0][1]) for i in range(40)] + [docs[3], docs[3]]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, text(30_000)), (None, text(9)), (404, "A\x00b İ K")]
    queries = [(i, text(rng.randrange(1, 25))) for i in range(30)]
    queries += [(50, None), (51, "unheardof"), (52, "a"), (52, "b"), (None, words[7]), (53, docs[0][1])]
    return docs, queries


@pytest.mark.parametrize("block_bytes", [lexical.BLOCK_BYTES, 300])
def test_ranks_equal_those_of_all_scores(spark, tables, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical, "CELLS", 1 << 14)
    docs, queries = tables
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("own"))
    q = spark.createDataFrame(queries, "item_id int, text string").withColumn("rank", F.lit("own"))
    got = lexical.search(d, q, 7, block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set((r[0], r[1]) for r in rows))
    assert set(rows) == plain_search(docs, queries, 7)


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "red fox"), ("a", "red fox"), ("c", "fox")], "doc_id string, text string")
    query = spark.createDataFrame([("q", "Red")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in lexical.search(docs, query).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    assert lexical.search(docs.limit(0), query).count() == 0
    assert lexical.search(docs, query.limit(0)).count() == 0
