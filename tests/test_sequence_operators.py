"""The bucketed order operators agree with a plain per-key scan on random rows, for bucket
widths that cut keys into many pieces and for widths that hold everything in one piece."""

import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.sequence import bucket_of, dense_index, gap_sessions, previous_row, running_max


def _rows(seed, n=300):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [rnd.choice(["a", "b", "c", None]) for _ in range(n - n // 3)]
    rnd.shuffle(keys)
    # order column o is unique; t is a value that may repeat and run backwards
    return [(k, o, rnd.randint(0, 60)) for o, k in enumerate(keys)]


def _by_key(rows):
    out = {}
    for k, o, t in sorted(rows, key=lambda r: r[1]):
        out.setdefault(k, []).append((o, t))
    return out


@pytest.mark.parametrize("seed,width", [(1, 7), (2, 50), (3, 1000)])
def test_running_max(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, o long, t long")
    got = {r.o: r.m for r in running_max(df, "t", ["o"], bucket_of(F.col("o"), width), keys=["k"], out="m").collect()}
    want = {}
    for k, seq in _by_key(rows).items():
        best = None
        for o, t in seq:
            want[o] = best
            best = t if best is None else max(best, t)
    assert got == want
    glob = {r.o: r.m for r in running_max(df, "t", ["o"], bucket_of(F.col("o"), width), out="m", inclusive=True).collect()}
    best, want_glob = None, {}
    for k, o, t in sorted(rows, key=lambda r: r[1]):
        best = t if best is None else max(best, t)
        want_glob[o] = best
    assert glob == want_glob


@pytest.mark.parametrize("seed,width", [(4, 5), (5, 1000)])
def test_previous_row(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, o long, t long")
    got = {r.o: (r.prev_exists, r.prev_t) for r in previous_row(df, ["k"], ["o"], ["t"], bucket_of(F.col("o"), width)).collect()}
    want = {}
    for k, seq in _by_key(rows).items():
        prev = None
        for o, t in seq:
            want[o] = (prev is not None, prev[1] if prev else None)
            prev = (o, t)
    assert got == want


@pytest.mark.parametrize("seed,width", [(6, 3), (7, 1000)])
def test_gap_sessions(spark, seed, width):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["hot", "hot", "x", "y"]), i, rnd.randint(0, 200)) for i in range(250)]
    df = spark.createDataFrame(rows, "k string, o long, t long")
    got = {r.o: r.session_start for r in gap_sessions(df, ["k"], "t", 5, bucket_of(F.col("t"), width), tiebreak=["o"]).collect()}
    want = {}
    per = {}
    for k, o, t in rows:
        per.setdefault(k, []).append((t, o))
    for k, seq in per.items():
        seq.sort()
        start, prev = None, None
        for t, o in seq:
            if prev is None or t - prev > 5:
                start = t
            want[o] = start
            prev = t
    assert got == want


def test_dense_index(spark):
    ids = random.Random(8).sample(range(10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r["index"] for r in dense_index(df, "id", bucket_of(F.col("id"), 300)).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_keyed_dense_index(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), i) for i in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = {r.o: r["index"] for r in dense_index(df, "o", bucket_of(F.col("o"), 97), keys=["k"]).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        for i, o in enumerate(sorted(o for kk, o in rows if kk == k)):
            want[o] = i
    assert got == want


@pytest.mark.parametrize("seed", [10, 11])
def test_running_max_with_sub_buckets(spark, seed):
    rnd = random.Random(seed)
    # one coarse bucket holds most rows; sub-buckets cut it
    rows = [(o, rnd.randint(0, 1000), 0 if o < 250 else o // 50) for o in range(300)]
    df = spark.createDataFrame(rows, "o long, t long, b long")
    got = {r.o: r.m for r in running_max(df, "t", ["o"], F.col("b"), out="m", sub_bucket=F.floor(F.col("o") / 7)).collect()}
    best, want = None, {}
    for o, t, _ in rows:
        want[o] = best
        best = t if best is None else max(best, t)
    assert got == want


@pytest.mark.parametrize("seed", [12, 13])
def test_previous_row_with_sub_buckets(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, o long, t long")
    out = previous_row(df, ["k"], ["o"], ["t"], bucket_of(F.col("o"), 100), sub_bucket=F.floor(F.col("o") / 9))
    got = {r.o: (r.prev_exists, r.prev_t) for r in out.collect()}
    want = {}
    for k, seq in _by_key(rows).items():
        prev = None
        for o, t in seq:
            want[o] = (prev is not None, prev[1] if prev else None)
            prev = (o, t)
    assert got == want


@pytest.mark.parametrize("seed", [14, 15])
def test_ranged_nearest_rank_quantiles(spark, seed):
    from sluice.operators.quantiles import nearest_rank_quantiles

    rnd = random.Random(seed)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice("abc"), rnd.randint(-300_000, 300_000)) for _ in range(2000)]
    rows += [("d", None), ("e", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = nearest_rank_quantiles(df, "k", "v", [50, 99], ["p50", "p99"], value_range=F.shiftright(F.col("v"), 10))
    got = {r.k: (r.readings, r.p50, r.p99) for r in out.collect()}
    want = {}
    for k in {k for k, v in rows if v is not None}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        n = len(vals)
        want[k] = (n, *[next(x for i, x in enumerate(vals, 1) if i * 100 >= q * n) for q in (50, 99)])
    assert got == want


def test_hot_keys_get_finer_buckets(spark):
    from sluice.operators.sequence import WIDTH, with_hot_key_widths

    rnd = random.Random(16)
    rows = [("hot", rnd.randint(0, 10_000)) for _ in range(600)] + [(rnd.choice(["a", "b", None]), rnd.randint(0, 10_000)) for _ in range(60)]
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, t long, o long")
    widths = {r.k: r[WIDTH] for r in with_hot_key_widths(df, ["k"], "t", 5000, rows_per_bucket=100).select("k", WIDTH).distinct().collect()}
    assert widths["a"] == widths["b"] == widths[None] == 5000
    assert widths["hot"] < 5000
    staged = with_hot_key_widths(df, ["k"], "t", 5000, rows_per_bucket=100)
    got = {r.o: r.s for r in gap_sessions(staged, ["k"], "t", 30, bucket_of(F.col("t"), F.col(WIDTH)), tiebreak=["o"], out="s").collect()}
    want = {}
    per = {}
    for i, (k, t) in enumerate(rows):
        per.setdefault(k, []).append((t, i))
    for k, seq in per.items():
        seq.sort()
        start, prev = None, None
        for t, o in seq:
            if prev is None or t - prev > 30:
                start = t
            want[o] = start
            prev = t
    assert got == want


def test_hot_key_widths_with_extreme_order_values(spark):
    from sluice.operators.sequence import WIDTH, with_hot_key_widths

    rows = [("hot", v) for v in (-(2**63), 2**63 - 1, 0, 1, 2)] + [("a", 5)]
    df = spark.createDataFrame(rows, "k string, t long")
    widths = {r.k: r[WIDTH] for r in with_hot_key_widths(df, ["k"], "t", 60, rows_per_bucket=2).collect()}
    assert widths == {"hot": 60, "a": 60}
