"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A vector is turned by three rounds of random signs and a Hadamard transform, and its hash is
the axis that it then lies closest to, with its sign. Several such hashes make a table's key.
Multiprobe: a vector stands not only in the bucket of its best key but also in those of the
next best. Two vectors that share a bucket are a candidate pair, and each pair's cosine is
checked in double precision, so no link is false. The number of tables is found by hashing
random pairs that are exactly as similar as the threshold asks: tables are added until nearly
all of these meet.

Equal vectors are hashed once, as one class with a size. Pairs are compared where they meet,
as a matrix product; only counts and the edges of a spanning forest leave the task. A large
bucket is cut into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import component_roots
from sluice.session import stored
from sluice.sources.tables import read_table

COSINE = 0.9
#: Share of the pairs right at the threshold that must meet in a bucket.
RECALL = 0.99
PROBES = 3
#: Vectors that a bucket should hold on average, and the most that are compared at once.
BUCKET = 2048
BLOCK = 8192
MOST_TABLES = 64
SIMULATED = 4096
SEED = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; their length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / math.sqrt(n)


@cache
def signs(table: int, position: int, size: int) -> np.ndarray:
    return np.random.default_rng([SEED, table, position]).choice([-1.0, 1.0], (3, size))


def table_keys(unit: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` best keys of each unit vector in one table, best first."""
    size = 1 << max(unit.shape[1] - 1, 1).bit_length()
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    keys, losses = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
    for h in range(hashes):
        x = padded
        for s in signs(table, h, size):
            x = hadamard(x * s)
        axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
        height = np.take_along_axis(x, axes, axis=1)
        codes, loss = 2 * axes + (height < 0), (np.abs(height[:, :1]) - np.abs(height)) ** 2
        keys = (keys[:, :, None] * (2 * size) + codes[:, None, :]).reshape(len(unit), -1)
        losses = (losses[:, :, None] + loss[:, None, :]).reshape(len(unit), -1)
        best = np.argsort(losses, axis=1, kind="stable")[:, :probes]
        keys, losses = np.take_along_axis(keys, best, axis=1), np.take_along_axis(losses, best, axis=1)
    return keys


def bucket_keys(unit: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """All buckets of each unit vector over all tables."""
    return np.concatenate([table_keys(unit, t, hashes, probes) * MOST_TABLES + t for t in range(tables)], axis=1)


def hashes_for(n: int, dim: int, probes: int, bucket: int) -> int:
    """Hashes per key, so that ``n`` spread-out vectors give buckets of ``bucket`` on average."""
    axes = 2 << max(dim - 1, 1).bit_length()
    return min(max(math.ceil(math.log(max(n * probes / bucket, 1), axes)), 1), int(56 // math.log2(axes)) or 1)


def tables_for(dim: int, hashes: int, probes: int, cosine: float, recall: float) -> int:
    """The fewest tables in which the share ``recall`` of random pairs with just this cosine meet."""
    rng = np.random.default_rng(SEED)
    a, b = rng.standard_normal((2, SIMULATED, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = cosine * a + math.sqrt(max(1 - cosine * cosine, 0)) * b
    met = np.zeros(SIMULATED, bool)
    for t in range(MOST_TABLES):
        x, y = table_keys(a, t, hashes, probes), table_keys(b, t, hashes, probes)
        met |= (x[:, :, None] == y[:, None, :]).any(axis=(1, 2))
        if met.mean() >= recall:
            return t + 1
    return MOST_TABLES


def units(column: pa.Array, dim: int) -> np.ndarray:
    """Rows of double precision and length 1; a shorter vector counts as followed by zeros."""
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), dim))
    sizes = np.diff(offsets)
    at = np.arange(dim)[None, :] < sizes[:, None]
    out[at] = flat[offsets[0] : offsets[-1]]
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _hashed(classes: DataFrame, dim: int, tables: int, hashes: int, probes: int) -> DataFrame:
    """(node, size, keys, unit) with the vector of length 1 as bytes."""

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                b = batch.slice(a, 4096)
                unit = units(b.column("embedding"), dim)
                keys = bucket_keys(unit, tables, hashes, probes)
                packed = pa.array([row.tobytes() for row in unit], pa.binary())
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([b.column("node"), b.column("size"), lists, packed], ["node", "size", "keys", "unit"])

    return classes.select("node", "size", "embedding").mapInArrow(run, "node long, size long, keys array<long>, unit binary")


def _first_common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest key that two rows share, for each pair of rows."""
    shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
    return np.where(shared, x, np.iinfo(np.int64).max).min(axis=1)


def links(key: int, left: tuple, right: tuple | None, cosine: float, step: int = 1024):
    """Links between two blocks of one bucket, or within one (``right`` is None): the linked
    sizes of each row of both, and spanning edges (node, node). A pair counts only in the
    smallest of the buckets that it shares."""
    inside = right is None
    right = left if inside else right
    (a_nodes, a_sizes, a_keys, a), (b_nodes, b_sizes, b_keys, b) = left, right
    a_linked, b_linked = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    edges = []
    for i in range(0, len(a), step):
        for j in range(i if inside else 0, len(b), step):
            close = a[i : i + step] @ b[j : j + step].T >= cosine
            if inside and i == j:
                close = np.triu(close, 1)
            rows, cols = np.nonzero(close)
            rows, cols = rows + i, cols + j
            for s in range(0, len(rows), 1 << 16):
                r, c = rows[s : s + (1 << 16)], cols[s : s + (1 << 16)]
                first = _first_common(a_keys[r], b_keys[c]) == key
                r, c = r[first], c[first]
                np.add.at(a_linked, r, b_sizes[c])
                np.add.at(b_linked, c, a_sizes[r])
                edges.append(forest(a_nodes[r], b_nodes[c]))
    if inside:
        a_linked = a_linked + b_linked
    return a_linked, b_linked, np.concatenate(edges) if edges else np.empty((0, 2), np.int64)


def forest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Edges that join the same nodes as the edges (x, y), one per node at most: each node and
    the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    x, y = ends[: len(x)], ends[len(x) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[other], nodes[root[other]]], axis=1)


def _compared(hashed: DataFrame, dim: int, cosine: float, block: int) -> DataFrame:
    """(node, linked) and (node, other) rows of all buckets."""
    rows = hashed.select("*", F.explode("keys").alias("key"))
    held = hashed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    # every block of a bucket meets each other block once, and itself
    blocks = F.ceil(F.col("n") / block).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    placed = (
        rows.join(held.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    met = placed.groupBy("key", "low", "high").agg(F.collect_list(F.struct("own", "node", "size", "keys", "unit")).alias("v"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                key, low, high = (batch.column(c)[i].as_py() for c in ("key", "low", "high"))
                v = batch.column("v").slice(i, 1).flatten()
                nodes, sizes = v.field("node").to_numpy(), v.field("size").to_numpy()
                keys = v.field("keys").flatten().to_numpy().reshape(len(nodes), -1)
                unit = np.frombuffer(b"".join(v.field("unit").to_pylist())).reshape(len(nodes), dim)
                left = v.field("own").to_numpy() == low
                sides = [tuple(x[side] for x in (nodes, sizes, keys, unit)) for side in (left, ~left)]
                a_linked, b_linked, edges = links(key, sides[0], None if low == high else sides[1], cosine)
                for ends, linked in ((sides[0][0], a_linked), (sides[1][0], b_linked)):
                    some = np.flatnonzero(linked) if len(ends) else []
                    yield _rows(ends[some], linked[some] if len(ends) else ends, None)
                yield _rows(edges[:, 0], None, edges[:, 1])

    return met.mapInArrow(run, "node long, linked long, other long")


def _rows(node: np.ndarray, linked: np.ndarray | None, other: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.nulls(len(node), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (node, linked, other)]
    return pa.RecordBatch.from_arrays(columns, ["node", "linked", "other"])


def near_duplicates(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, probes: int = PROBES, bucket: int = BUCKET, block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding): how many
    other vectors have a cosine of ``cosine`` or more with it, the smallest ``vec_id``
    reachable over such links, and whether that is its own.

    Vectors that are null, zero or hold a null or non-finite component link with nothing, and
    neither do rows without a ``vec_id``, whose ``component_id`` is null and which are not
    kept. Each repeated row is a vector of its own. A shorter vector counts as followed by
    zeros. Other columns are not read.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, x).alias("embedding"))
    classes = rows.filter("embedding is not null").groupBy("embedding").agg(F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("first_id"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()))
    n, dim = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    hashes = hashes_for(n, dim, probes, bucket)
    tables = tables_for(dim, hashes, probes, cosine, recall)
    met = stored(_compared(stored(_hashed(classes, dim, tables, hashes, probes)), dim, cosine, block))
    linked = met.filter("linked is not null").groupBy("node").agg(F.sum("linked").alias("linked"))
    roots = component_roots(met.filter("other is not null").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    found = (
        classes.join(linked, "node", "left")
        .join(roots, "node", "left")
        .select("embedding", "size", "first_id", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("component", "node").alias("root"))
    )
    smallest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = found.join(smallest, "root").select("embedding", (F.col("linked") + F.col("size") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark, root: str) -> DataFrame:
    """Links and groups of all stored vectors."""
    return near_duplicates(read_table(spark, root, "embeddings"))
