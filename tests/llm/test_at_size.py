"""Corpus operators with many slabs, pieces and languages, and with long disguises; all rows are
made up for the tests."""

import random

import numpy as np

from sluice.llm import language, sharding, topk, toxicity


def test_top_k_over_a_thousand_slabs(spark):
    rng = np.random.default_rng(7)
    m = rng.normal(size=(3000, 6)) * rng.exponential(size=(3000, 1))
    m[100] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    got = topk.top_k(table, every=100, k=5, slab=3, query_block=4).toPandas()
    q = np.floor(m * 64).astype(np.int64)
    for i in range(0, 3000, 100):
        s = q @ q[i]
        best = sorted((j for j in range(3000) if j != i), key=lambda j: (-s[j], j))[:5]
        assert list(got[got.query_id == i].sort_values("rank").vec_id) == best


def test_top_k_sends_no_query_block_to_every_task(spark):
    # each block of queries is copied for every slab, so a broadcast would hold all copies in the driver
    m = np.random.default_rng(8).normal(size=(400, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    plan = topk.top_k(table, every=10, k=5, slab=20, query_block=8)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shards_of_many_pieces(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(200)) for i in range(20_000)], "doc_id long, text string")
    got = sharding.shard(docs, piece_bytes=50).toPandas()
    assert len(got) == 20_000
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.01 * sizes.sum()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_rare_languages_are_learned(spark):
    rng = random.Random(3)

    def word(letters):
        return "".join(rng.choice(letters) for _ in range(6))

    rows = [(i, " ".join(word("abcdefghij") for _ in range(40)), "big") for i in range(400)]
    rows += [(1000 + i, " ".join(word("qrstuvwxyz") for _ in range(3)), "rare") for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100, max_words=50)
    asked = spark.createDataFrame([(1, "qrst uvwx zyxw"), (2, "abcd efgh jihg")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(asked, model).collect()} == {1: "rare", 2: "big"}


def test_long_disguises_are_read(spark):
    plain = spark.createDataFrame([(i, "the quiet river runs past a zorgle and a stone lamp " * 5) for i in range(40)], "doc_id long, text string")
    model = toxicity.character_model(plain)
    assert toxicity.restore(("-" * 40).join("zorgle"), model) == "zorgle"
    assert toxicity.restore("z0rg" + "l" * 200 + "3", model) == "zorgle"
    spaced = toxicity.tokens_of(" ".join("thequietriverrunspastazorgleandastonelamp" * 5))[-1]
    assert "zorgle" in toxicity.restore(spaced, model).replace(" ", "")
    # a very long token takes time in proportion to its length
    assert len(toxicity.restore("ab1" * 20_000, model)) > 20_000
