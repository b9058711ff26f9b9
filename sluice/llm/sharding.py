"""Shards of near-equal bytes by histogram sort.

Every document gets a 64-bit key: 40 bits from its text and 24 from its ID, so equal texts
are neighbours and even a text that fills many shards can be cut. Splitters divide the keys
into pieces of equal bytes. Candidate boundaries are probed by counting, on every partition,
the exact bytes and rows below each of them; the sums close in on each splitter, and new
probes are spread between the nearest two, until all splitters meet their tolerance. Only
then are the documents exchanged, once, each to its piece. A shard is a run of pieces, so
its documents are numbered piece by piece without sorting a shard in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text import documents, keeps_columns
from sluice.session import stored

ID_BITS = 24
TOLERANCE = 0.002
PIECE_TOLERANCE = 0.25
PIECE_BYTES = 128 << 20
PROBES = 16


def shard_key() -> Column:
    """Text hash above ID hash. The ID part mixes in the text's, so that it is spread evenly
    within every text."""
    text = F.shiftrightunsigned(F.xxhash64("text"), ID_BITS)
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - ID_BITS)
    return F.shiftleft(text, ID_BITS - 1).bitwiseOR(F.shiftrightunsigned(own, 1))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted ``probes``."""
    shared = keys.sparkSession.sparkContext.broadcast(probes)

    def run(batches):
        size, rows = np.zeros(len(shared.value) + 1, np.int64), np.zeros(len(shared.value) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(shared.value, b.column(0).to_numpy(), "right")
            np.add.at(size, at, b.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(size))), pa.array(size), pa.array(rows)], ["i", "size", "n"])

    counted = keys.select("key", "size").mapInArrow(run, "i long, size long, n long")
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for r in counted.groupBy("i").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        size[r["i"]], rows[r["i"]] = r["size"], r["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keys: DataFrame, total: int, goals: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each goal the key with about that many bytes below it, and the rows below that key.

    Probes stand between texts as long as a boundary there can meet the slack; only a text
    too large for that is cut by ID. Where one document alone exceeds the slack, the nearer
    of its two sides is taken.
    """
    n = len(goals)
    low, high = np.zeros(n, np.int64), np.full(n, np.int64(2**63 - 1))
    low_size, high_size = np.zeros(n, np.int64), np.full(n, total, np.int64)
    best, error, rows_below = low.copy(), np.abs(goals - low_size), np.zeros(n, np.int64)
    while True:
        open_ = (error > slack) & (high - low > 1)
        if not open_.any():
            return best, rows_below
        step = 1 << (ID_BITS - 1)
        wanted = []
        for a, b in set(zip(low[open_].tolist(), high[open_].tolist(), strict=True)):
            inner = {a + (b - a) * i // (PROBES + 1) for i in range(1, PROBES + 1)}
            if b - a > 2 * step:
                inner = {x // step * step for x in inner}
            elif a // step != b // step:
                inner = {b // step * step} | inner
            wanted.extend(x for x in inner if a < x < b)
        probes = np.unique(np.array(wanted, np.int64))
        if not len(probes):
            return best, rows_below
        size, rows = count_below(keys, probes)
        for g in np.flatnonzero(open_):
            i = int(np.searchsorted(size, goals[g], "right"))
            for j in (i - 1, i):
                if 0 <= j < len(probes) and abs(size[j] - goals[g]) < error[g]:
                    best[g], error[g], rows_below[g] = probes[j], abs(size[j] - goals[g]), rows[j]
            if i > 0 and probes[i - 1] > low[g]:
                low[g], low_size[g] = probes[i - 1], size[i - 1]
            if i < len(probes) and probes[i] < high[g]:
                high[g], high_size[g] = probes[i], size[i]


@keeps_columns("doc_id", "text")
def shard(docs: DataFrame, shards: int = 8, tolerance: float = TOLERANCE, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus 1), ``shard`` (from 0) and ``slot``, the
    row's gapless number in its shard, from 0.

    Shards differ from equal bytes by ``tolerance`` of a shard, or by half the largest
    document at a boundary if that is more. Equal texts are neighbours. Null texts have size
    1. Fully repeated rows share a key and stay together. An empty table gives no rows.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).withColumn("_key", shard_key())
    keys = stored(keyed.select(F.col("_key").alias("key"), "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per = max(-(-total // (shards * piece_bytes)), -(-4 * tasks // shards), 1)
    ends = np.arange(1, shards * per)
    goals = np.round(ends * (total / (shards * per))).astype(np.int64)
    slack = np.where(ends % per == 0, total / shards * tolerance, total / (shards * per) * PIECE_TOLERANCE)
    cuts, rows = find_splitters(keys, total, goals, slack)
    cuts = np.maximum.accumulate(cuts)
    rows = np.maximum.accumulate(rows)
    first = np.concatenate(([0], rows))
    shared = spark.sparkContext.broadcast((cuts, first - first[np.arange(shards * per) // per * per]))

    @F.pandas_udf("piece int, start long")
    def place_of(key: pd.Series) -> pd.DataFrame:
        ends, starts = shared.value
        piece = np.searchsorted(ends, key.to_numpy(), "right")
        return pd.DataFrame({"piece": piece.astype(np.int32), "start": starts[piece]})

    placed = keyed.withColumn("_place", place_of(F.col("_key"))).withColumn("_piece", F.col("_place.piece"))
    number = F.row_number().over(Window.partitionBy("_piece").orderBy("_key", "doc_id")) - 1
    return placed.withColumn("_row", number).select(
        *docs.columns, "size", F.floor(F.col("_piece") / per).cast("int").alias("shard"), (F.col("_place.start") + F.col("_row")).alias("slot")
    )


def document_shards(spark, root: str) -> DataFrame:
    """Every document's shard and place in it, eight shards of near-equal bytes."""
    docs = documents(spark, root).select("doc_id", "text", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
