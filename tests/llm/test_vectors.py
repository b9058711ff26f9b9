"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import vectors

SCHEMA = "vec_id long, embedding array<float>"


def plain_links(rows, cosine):
    """Per row: links, smallest ID reachable, kept; by comparing all pairs."""
    ok = [i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for i, v in rows]
    dim = max(len(v) for (_, v), good in zip(rows, ok, strict=True) if good)
    x = np.zeros((len(rows), dim))
    for r, ((_, v), good) in enumerate(zip(rows, ok, strict=True)):
        if good:
            x[r, : len(v)] = np.array(v, np.float32)
            x[r] /= np.linalg.norm(x[r])
    close = x @ x.T >= cosine
    np.fill_diagonal(close, False)
    root = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(close), strict=True):
            if root[b] < root[a]:
                root[a], changed = root[b], True
    return sorted(((i, int(close[r].sum()), root[r], i is not None and i == root[r]) for r, (i, _) in enumerate(rows)), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 12))
    out = [(c * 20 + i, (centres[c] + 0.12 * rng.standard_normal(12)).tolist()) for c in range(30) for i in range(int(rng.integers(1, 12)))]
    out += [(1000 + i, out[0][1]) for i in range(50)] + [(2000 + i, rng.standard_normal(12).tolist()) for i in range(100)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] * 12, [1e30, 1e30], [2e30, 2e30, 0.0], [-1.0]]
    out += [(3000 + i, v) for i, v in enumerate(odd)] + [(None, out[0][1]), (5, out[0][1]), (5, out[0][1])]
    return out


@pytest.mark.parametrize("block", [vectors.BLOCK, 16])
def test_links_and_groups_match_all_pairs(spark, rows, block):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("node", F.lit("own"))
    got = vectors.near_duplicates(df, recall=1.0, block=block)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_links(rows, 0.9)


@pytest.mark.parametrize(("dim", "hashes"), [(64, 1), (64, 2), (48, 1), (3, 1)])
def test_pairs_at_the_threshold_meet(dim, hashes):
    tables = vectors.tables_for(dim, hashes, 3, 0.9, 0.99)
    rng = np.random.default_rng(99)
    a, b = rng.standard_normal((2, 3000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(0.19) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = (vectors.bucket_keys(v, tables, hashes, 3) for v in (a, b))
    assert (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean() > 0.97


def test_rotation_keeps_lengths():
    x = np.random.default_rng(2).standard_normal((5, 32))
    assert np.allclose(np.linalg.norm(vectors.hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None), (None, [1.0])], SCHEMA)
    assert sorted((tuple(r) for r in vectors.near_duplicates(df).collect()), key=repr) == [(1, 0, 1, True), (None, 0, None, False)]
    assert vectors.near_duplicates(df.limit(0)).count() == 0
