"""Exact top-k inner-product search over norm-sorted vectors.

Vectors are rotated by the singular vectors of the whole table, so that the first few
coordinates hold most of their length. Candidates are cut into slabs by descending length.
The longest slab is searched first and gives every query a threshold: its k-th best score so
far. The Cauchy-Schwarz bound ``|q| |c|`` says how many further slabs a query can need, and only
these meet it. There, the partial inner product over the leading coordinates plus ``|q_rest| |c_rest|`` drops single
candidates. Scores of what is left are exact integers, so nothing is lost.

Queries and slabs are packed into blocks of bounded size, and each query block meets each
slab by an equality join on the slab's number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored
from sluice.sources.tables import read_table

SCALE = 64
SLAB = 16384
QUERY_BLOCK = 4096
#: A query block's number holds, above these bits, the end of the slabs that it is compared with.
BLOCK_BITS = 24
EVERY = 20
K = 20


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, q): each component times ``scale``, rounded down. Vectors that are null or
    hold a null or non-finite component are left out, as are rows without an ID."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("q")
    )


def rotation(vectors: DataFrame, dim: int) -> np.ndarray:
    """Right singular vectors of all vectors, by descending singular value. Only the
    ``dim * dim`` products are gathered."""

    def run(batches):
        gram = np.zeros((dim, dim))
        for b in batches:
            m = matrix(b.column(0), dim).astype(np.float64)
            gram += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(gram.ravel())], ["cell", "x"])

    cells = vectors.select("q").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros(dim * dim)
    gram[cells["cell"]] = cells["x"]
    return np.linalg.eigh(gram.reshape(dim, dim))[1][:, ::-1]


def matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Rows of integers; a shorter vector counts as followed by zeros."""
    flat, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes == dim).all():
        return flat.reshape(-1, dim)
    out = np.zeros((len(sizes), dim), np.int64)
    for i, (a, b) in enumerate(zip(column.offsets.to_numpy()[:-1], column.offsets.to_numpy()[1:], strict=True)):
        out[i, : b - a] = column.values.to_numpy()[a:b]
    return out


def exact_scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Integer inner products. Doubles are exact while no sum can pass 2**53."""
    if len(q) and len(c) and float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2**53:
        return np.rint(q.astype(np.float64) @ c.astype(np.float64).T).astype(np.int64)
    return q @ c.T


def best(qi: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The k best (query index, id, score) per query: higher score, then smaller ID."""
    order = np.lexsort((ids, -scores, qi))
    qi, ids, scores = qi[order], ids[order], scores[order]
    first = np.searchsorted(qi, qi, "left")
    keep = np.arange(len(qi)) - first < k
    return qi[keep], ids[keep], scores[keep]


def search(q_ids, q, floor, c_ids, c, axes, k: int):
    """One query block against one slab. ``floor`` is a score that each query's k-th best
    reaches at least (or the lowest long)."""
    qn, cn = np.linalg.norm(q.astype(np.float64), axis=1), np.linalg.norm(c.astype(np.float64), axis=1)
    live = np.flatnonzero(qn * cn.max(initial=0) * (1 + 1e-9) + 1e-6 >= floor)
    head = max(axes.shape[1] // 4, 1)
    qr, cr = q[live] @ axes, c @ axes
    q_rest, c_rest = np.linalg.norm(qr[:, head:], axis=1), np.linalg.norm(cr[:, head:], axis=1)
    out = []
    for a in range(0, len(live), 512):
        rows = live[a : a + 512]
        bound = qr[a : a + 512, :head] @ cr[:, :head].T + np.outer(q_rest[a : a + 512], c_rest)
        possible = bound * (1 + 1e-9) + 1e-3 >= floor[rows][:, None]
        some = np.flatnonzero(possible.any(axis=0))
        scores = exact_scores(q[rows], c[some])
        keep = possible[:, some] & (scores >= floor[rows][:, None]) & (q_ids[rows][:, None] != c_ids[some][None, :])
        if len(some) > k:
            kth = np.partition(np.where(keep, scores, np.iinfo(np.int64).min), len(some) - k, axis=1)[:, len(some) - k]
            keep &= scores >= kth[:, None]
        i, j = np.nonzero(keep)
        out.append(best(rows[i], c_ids[some[j]], scores[i, j], k))
    return [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3


def packed(rows: DataFrame, number: str, dim: int) -> DataFrame:
    """One row per ``number``: IDs, floors and vectors as bytes. The blocks are of bounded
    size by construction."""
    arrays = rows.groupBy(number).agg(F.collect_list(F.struct("vec_id", "floor", "q")).alias("v"))

    def run(batches):
        for b in batches:
            for i in range(b.num_rows):
                v = b.column(1).slice(i, 1).flatten()
                ids, floor, q = v.field(0).to_numpy(), v.field(1).to_numpy(), matrix(v.field(2), dim)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, 1), *(pa.array([np.ascontiguousarray(x, np.int64).tobytes()]) for x in (ids, floor, q))],
                    [number, "ids", "floor", "q"],
                )

    return arrays.mapInArrow(run, f"{number} long, ids binary, floor binary, q binary")


def _search_pairs(pairs: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    dim = axes.shape[0]
    shared = pairs.sparkSession.sparkContext.broadcast(axes)

    def run(batches):
        for b in batches:
            for i in range(b.num_rows):
                q_ids, floor, q, c_ids, c = (np.frombuffer(b.column(n)[i].as_buffer(), np.int64) for n in ("q_ids", "q_floor", "q_q", "ids", "q"))
                qi, ids, scores = search(q_ids, q.reshape(-1, dim), floor, c_ids, c.reshape(-1, dim), shared.value, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[qi]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return pairs.select("q_ids", "q_floor", "q_q", "ids", "q").mapInArrow(run, "query_id long, vec_id long, score long")


def level_udf(cuts: np.ndarray):
    """Level of a norm between the sorted ``cuts``, 0 for the largest."""

    @F.pandas_udf("long")
    def level(norm: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, norm.to_numpy(), "left"))

    return level


def deal_udf(upto: np.ndarray, first: np.ndarray, width: np.ndarray):
    """Deals rows with a value up to ``upto[i]``, and above the one before, by their hash to the
    ``width[i]`` numbers from ``first[i]``."""

    @F.pandas_udf("long")
    def number(value: pd.Series, hashed: pd.Series) -> pd.Series:
        i = np.searchsorted(upto, value.to_numpy(), "left")
        return pd.Series(first[i] + hashed.to_numpy() % width[i])

    return number


def reach_udf(tops: np.ndarray, ends: np.ndarray):
    """How many slabs, longest vectors first, can hold a score of at least ``floor`` for a query
    of that squared ``norm``, by the Cauchy-Schwarz bound with each level's longest vector."""

    @F.pandas_udf("long")
    def reach(norm: pd.Series, floor: pd.Series) -> pd.Series:
        length = np.sqrt(norm.to_numpy())
        least = np.where(length > 0, (floor.to_numpy() - 1e-6) / np.maximum(length, 1e-300) * (1 - 1e-9), -np.inf)
        levels = np.searchsorted(-tops, np.where(least > 0, -least, np.inf), "right")
        return pd.Series(np.concatenate(([0], ends))[levels])

    return reach


def top_k(vectors: DataFrame, every: int = EVERY, k: int = K, scale: int = SCALE, slab: int = SLAB, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for every vector whose ID is divisible by ``every``,
    the ``k`` others with the highest inner product, ties to the smaller ID.

    Rows with a query's own ID are never its candidates. Of repeated rows, equal in ID and
    vector, one takes part. Scores must fit a long.
    """
    v = stored(quantized(vectors, scale).distinct().withColumn("norm", F.aggregate("q", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))
    n, dim = v.agg(F.count(F.lit(1)), F.max(F.size("q"))).first()
    if not n or not dim:
        return v.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    axes = rotation(v, dim)
    # levels by descending length, from quantiles of the norm; a level too full for one slab has several
    n_slabs = -(-n // slab)
    cuts = np.array(sorted(set(v.approxQuantile("norm", [i / n_slabs for i in range(1, n_slabs)], 0.1 / n_slabs))) if n_slabs > 1 else [])
    level = level_udf(cuts)
    held = v.groupBy(level("norm").alias("level")).agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("top")).orderBy("level").toPandas()
    widths = -(-held["n"].to_numpy() // slab)
    ends = np.cumsum(widths)
    lowest = F.lit(np.iinfo(np.int64).min)
    hashed = F.xxhash64("vec_id", "q")
    slabs = stored(packed(v.withColumn("slab", deal_udf(held["level"].to_numpy(), ends - widths, widths)(level("norm"), hashed)).withColumn("floor", lowest), "slab", dim))
    queries = v.filter(F.col("vec_id") % every == 0)

    def against(q: DataFrame, start: int) -> DataFrame:
        """Each block of queries against the slabs from ``start`` to the end in its number."""
        q = packed(q, "block", dim).select(
            F.explode(F.sequence(F.lit(start).cast("long"), F.shiftright("block", BLOCK_BITS) - 1)).alias("slab"),
            F.col("ids").alias("q_ids"), F.col("floor").alias("q_floor"), F.col("q").alias("q_q"),
        )
        # every slab gets its own copy of a query block: far more data than the stored blocks, so never a broadcast
        return _search_pairs(q.join(slabs.hint("merge"), "slab"), axes, k)

    n_blocks = -(-queries.count() // query_block) or 1
    first = queries.withColumn("floor", lowest).withColumn("block", (1 << BLOCK_BITS) + F.pmod(hashed, F.lit(n_blocks)))
    found = stored(against(first, 0))
    if ends[-1] > 1:
        kth = found.groupBy("query_id").agg(F.min("score").alias("s"), F.count(F.lit(1)).alias("c"))
        floor = F.when(F.col("c") >= k, F.col("s")).otherwise(lowest)
        queries = queries.join(kth, queries["vec_id"] == kth["query_id"], "left").withColumn("floor", F.coalesce(floor, lowest))
        queries = stored(queries.select("vec_id", "q", "floor", reach_udf(np.sqrt(held["top"].to_numpy()), ends)("norm", "floor").alias("reach")))
        # blocks of queries that reach about equally far, each dealt with up to the farthest reach in it
        reached = queries.filter(F.col("reach") > 1).groupBy("reach").count().orderBy("reach").toPandas()
        if len(reached):
            group = np.cumsum(reached["count"].to_numpy()) // query_block
            last = reached.groupby(group).agg(reach=("reach", "max"), n=("count", "sum"))
            blocks = deal_udf(last["reach"].to_numpy(), last["reach"].to_numpy() << BLOCK_BITS, -(-last["n"].to_numpy() // query_block))
            far = queries.filter(F.col("reach") > 1).withColumn("block", blocks("reach", hashed))
            found = found.unionByName(against(far, 1))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranks = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return top_k(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
