"""The corpus operators against plain Python statements of what they return, on small made-up
documents that include nulls, empty and long texts, repeated rows and clashing columns."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import decontaminate, language, licenses, lines, mixing, perplexity, sharding, simhash, topk, toxicity

SCHEMA = "doc_id long, text string, source string"
WORDS = ["the", "of", "and", "river", "stone", "quiet", "lamp", "Éclair", "über", "42", "moss", "train", "field", "cloud"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(i, sentence(rng, rng.randrange(1, 60)), f"s{i % 3}") for i in range(60)]
    base = sentence(rng, 200)
    out += [(100 + i, base + f" tail{i}", "s0") for i in range(12)] + [(120 + i, base, "s0") for i in range(12)]
    long = sentence(rng, 20_000)
    return [*out, (200, None, "s1"), (201, "", None), (202, " \t\n ", "s1"), (203, long, "s2"), (7, *out[7][1:]), (None, "no id", "s1"), (205, "İ K ", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def clashing(docs):
    """Columns named like those that the operators make."""
    names = ["size", "shard", "score", "_key", "_text", "bucket", "target", "toxicity", "_scan", "copies", "n_words", "_words", "_lines", "fp"]
    return docs.withColumns({n: F.lit("own") for n in names})


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, distance):
    """Fingerprint to the smallest one reachable, by comparing all pairs."""
    group = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (a ^ b).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_match_all_pairs(docs, rows):
    fp = {(i, t): plain_fingerprint(t) for i, t, _ in rows}
    group = plain_groups(set(fp.values()), 4)
    first = {}
    for (i, _), f in fp.items():
        if i is not None:
            first[group[f]] = min(i, first.get(group[f], i))
    want = Counter((i, fp[i, t], first.get(group[fp[i, t]])) for i, t, _ in rows)
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in got) == want


@pytest.mark.parametrize("block", [3, 50_000])
def test_fingerprint_links_connect_every_close_pair(spark, block):
    rng = random.Random(5)
    fps = {0, 2**64 - 1}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(8):
            fps.add(x)
            for _ in range(rng.randrange(1, 6)):
                x ^= 1 << rng.randrange(64)
    signed = [(f - 2**64 if f >= 2**63 else f,) for f in fps]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fp long"), 4, block).collect()
    parent = {f: f for f in fps}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        a, b = r["src"] % 2**64, r["dst"] % 2**64
        assert (a ^ b).bit_count() <= 4
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    assert {f: root(f) for f in fps} == plain_groups(fps, 4)


def test_one_document_of_each_group_stays(clashing):
    kept = simhash.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len([i for i in ids if i is not None and 100 <= i < 140]) == 1 and ids.count(7) == 1
    assert {r["size"] for r in kept.collect()} == {"own"}


def test_decontamination_marks_every_word_of_a_window(spark, clashing):
    passage = "a quick brown fox jumps over the lazy dog near the old mill"
    items = spark.createDataFrame([(1, passage), (2, "short item here"), (3, None), (None, "nameless words only"), (10, passage)], "item_id long, text string")
    texts = [("x. A QUICK brown fox jumps, over the lazy dog near the old mill! y"), "a quick brown fox jumps over the lazy dog", "so short item here short item", "nameless words only", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_bytes in (150, 1 << 20):  # several passes, and all at once
        got = {r["doc_id"]: r["_scan"] for r in decontaminate.match_benchmark(docs, items, block_bytes=block_bytes).collect()}
        assert [len(got[i]["hits"]) for i in range(5)] == [13, 0, 3, 3, 0]
        assert got[0]["items"] == ["1", "10"] and got[2]["items"] == ["2"] and got[3]["items"] == []
        assert got[0]["longest"] == 13 and got[4]["n_words"] == 0
    kept = decontaminate.drop_contaminated(clashing, items)
    assert kept.columns == clashing.columns and kept.count() == clashing.count()


def test_license_names_and_texts(spark, clashing):
    texts = [
        "The MIT License. See the MIT-license, mit licenses.",
        "GNU General Public License and Apache License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and so on",
        "general public", None, "", "license mit license",
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0]["base_starts"] == [1, 5] and found[0]["labels"] == ["mit"]
    assert found[1]["base_labels"] == ["apache", "gpl"] and found[1]["base_starts"] == [1, 5]
    assert found[2]["base_labels"] == [] and found[2]["labels"] == ["mit"] and found[2]["score"] > found[0]["score"]
    assert [found[i]["n_words"] for i in (3, 4, 5)] == [2, 0, 0] and found[3]["labels"] == [] and found[6]["base_starts"] == [1]
    assert licenses.scan_licenses(clashing).count() == clashing.count()


def test_mix_meets_targets(spark, clashing):
    rng = random.Random(9)
    many = [(i, sentence(rng, rng.randrange(1, 80)), f"s{i % 4 if i % 3 else 0}") for i in range(1500)]
    mixed = mixing.mix(spark.createDataFrame(many, SCHEMA)).toPandas()
    per = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (per["size"] == per["source_size"]).all() and (per["target"] <= 2 * per["size"] + 1e-6).all()
    assert per["target"].sum() == pytest.approx(1.5 * per["size"].sum())
    assert ((per["taken"] - per["target"]).abs() <= 0.01 * per["target"]).all() and mixed["copies"].max() <= 2
    again = mixing.mix(spark.createDataFrame(many[::-1], SCHEMA).repartition(7)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert mixing.take_mix(clashing).columns == clashing.columns


def test_shards_are_near_equal_and_gapless(spark, clashing):
    rng = random.Random(2)
    hot = sentence(rng, 40)
    many = [(i, hot if i % 3 == 0 else sentence(rng, 30), "s") for i in range(4000)]
    got = sharding.shard(spark.createDataFrame(many, SCHEMA)).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert list(size.index) == list(range(8)) and size.max() - size.min() < 0.01 * size.mean() + 500
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    odd = sharding.shard(clashing)
    assert odd.count() == clashing.count() and odd.columns.count("size") == 1


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(4)
    m = rng.normal(size=(700, 12)) * rng.exponential(size=(700, 1))
    m[50:90] = m[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(m)]
    odd = [(1000, None), (1020, [1.0, None] * 6), (1040, [float("nan")] * 12), (1060, [float("inf")] * 12)]
    got = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), slab=100, query_block=9).toPandas()
    q = np.floor(m * 64).astype(np.int64)
    for i in range(0, 700, 20):
        s = q @ q[i]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-s[j], j))[:20]
        mine = got[got.query_id == i].sort_values("rank")
        assert list(mine.vec_id) == best and list(mine.score) == [s[j] for j in best]
    assert set(got.query_id) == set(range(0, 700, 20))


def test_repeated_lines_go_from_later_places(spark, clashing):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "\n\n\n\n", "q\na\nb\nc"]
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i]["text"] for i in range(6)] == [texts[0], "x\ny", texts[2], None, texts[4], "q"]
    assert [got[i]["n_removed"] for i in range(6)] == [0, 4, 0, 0, 0, 3]
    assert lines.drop_repeated_lines(clashing).count() == clashing.count()


def test_a_passage_that_overlaps_itself_keeps_its_first_place(spark):
    texts = ["a\n" * 4 + "a", "x\ny\nx\ny\nx\ny", "b\na\na\na"]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: "a\na\na", 1: "x\ny\nx\ny", 2: "b"}


def test_sources_without_letters_meet_their_targets(spark):
    rng = random.Random(12)
    many = [(i, " ".join(str(rng.randrange(9999)) for _ in range(rng.randrange(5, 60))), f"s{i % 12:02}") for i in range(1800)]
    per = mixing.mix(spark.createDataFrame(many, SCHEMA)).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in per.collect())


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    speech = {"aa": ["mora", "tilu", "senka", "pado"], "bb": ["grutz", "schwif", "krent", "blorg"]}  # two made-up languages
    rows = [(i, " ".join(rng.choice(speech[x]) for _ in range(9)), x) for i in range(80) for x in [rng.choice(["aa", "bb"])]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, "Mora tilu"), (1, "schwifz krentz"), (2, None), (3, "12 ² !"), (4, "")]
    got = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert 0.5 < got[1]["score"] <= 1
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.predict(spark.createDataFrame(asked, "doc_id long, text string"), nothing).filter("lang_pred <> 'und'").count() == 0


def test_document_scores_match_direct_counts(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], perplexity.VOCABULARY_FILE)
    got = perplexity.score_documents(docs, F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)), path).collect()
    assert len(got) == len(rows)
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t, _ in rows]
    seen = Counter(w for i, ws in tokens if i is None or i % 4 != 1 for w in ws)
    n, v = sum(seen.values()), len(seen)
    want = {i: (len(ws), sum(seen[w] > 0 for w in ws), sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in tokens}
    for r in got:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (*want[r["doc_id"]][:2], n)
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][2]) and r["score"] < 0


def test_lattice_sums_all_segmentations():
    model = perplexity.Lattice(["▁", "a", "b", "ab", "▁a"], np.log([0.2, 0.2, 0.1, 0.2, 0.1, 0.001, 0.1]))
    ways = 0.2 * 0.2 * 0.1 + 0.2 * 0.2 + 0.1 * 0.1  # ▁|a|b, ▁|ab, ▁a|b
    assert math.exp(model.log_probability("ab")) == pytest.approx(ways)
    counts = [0.0] * 7
    model.expected("ab", 2, counts)
    assert counts[3] == pytest.approx(2 * 0.04 / ways) and counts[2] == pytest.approx(2 * (0.004 + 0.01) / ways)


def test_toxic_words_are_found_in_disguise(spark, clashing):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(300):
        bad = i % 5 == 0
        rows.append((i, sentence(rng, 30) + (" you zorgle and blenk " * 2 if bad else ""), "s"))  # made-up insults
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"))
    asked = ["river z0rgl3 stone b-l-e-n-k", "river Zooorgle b l e n k", sentence(rng, 50), None, ""]
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    assert min(got[0], got[1]) >= 0.7 and max(got[2], got[3], got[4]) < 0.2
    assert toxicity.drop_toxic(clashing, model).columns == clashing.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], perplexity.VOCABULARY_FILE)
    for result in (
        simhash.near_duplicates(none), simhash.drop_near_duplicates(none), decontaminate.match_benchmark(none, items), licenses.scan_licenses(none),
        mixing.take_mix(none), sharding.shard(none), lines.drop_repeated_lines(none), toxicity.score(none, toxicity.train(none, labels)),
        topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")), perplexity.score_documents(none, F.lit(True), path),
    ):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_deals_shards(spark, small):
    out = corpus_pipeline.run(spark, small)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"] and out.count() > 0
