"""Benchmark decontamination with suffix arrays over the training documents.

Each batch of documents is a shard. Its words become numbers (words that no benchmark item
holds become 0 and end every match), and the positions where a match could start are sorted
by the words that follow: the shard's suffix array. Every suffix of every benchmark item is
then looked up by binary search, which gives all places where its next ``window`` words
stand verbatim. Matches that continue from one suffix to the next are one longer match.

Documents never leave their task: nothing is shuffled. The benchmark is sent to the tasks in
blocks of bounded size, and each further block is one more pass over the same rows, so a
benchmark of any size works.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.text import WORD_BYTES, documents, keeps_columns, slices, utf8
from sluice.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 32 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Suffixes:
    """The suffixes of one block of benchmark items that begin a window, as fixed-width keys
    per window length: ``window`` for most items, the whole item for shorter ones."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.ids: dict[bytes, int] = {}
        by_length: dict[int, list] = {}
        for item, text in items:
            ws = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            n = min(window, len(ws))
            if n:
                by_length.setdefault(n, []).extend((ws[i : i + n], item, i) for i in range(len(ws) - n + 1))
        self.tests = []
        for n, rows in sorted(by_length.items()):
            keys = as_keys(np.array([r[0] for r in rows], ">u4"))
            first = np.zeros(len(self.ids) + 1, bool)
            first[[r[0][0] for r in rows]] = True
            self.tests.append((n, keys, [r[1] for r in rows], np.array([r[2] for r in rows]), first))

    def number(self, words: list[bytes]) -> np.ndarray:
        get = self.ids.get
        return np.fromiter((get(w, 0) for w in words), np.uint32, len(words))


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the rows' order. No row ends
    in a zero number, and trailing zero bytes do not change which rows are equal."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def find(numbers: np.ndarray, suffixes: Suffixes):
    """(window length, starts, item, position in the item) of every suffix that occurs in one
    shard's numbered words; documents are separated by a 0."""
    known = np.concatenate(([0], np.cumsum(numbers > 0)))
    for n, keys, items, offsets, first in suffixes.tests:
        if len(numbers) < n:
            continue
        starts = np.flatnonzero((known[n:] - known[:-n] == n) & first[numbers[: len(numbers) - n + 1]])
        if not len(starts):
            continue
        array = as_keys(np.stack([numbers[starts + i] for i in range(n)], axis=1).astype(">u4"))
        order = np.argsort(array, kind="stable")
        array = array[order]
        low, high = np.searchsorted(array, keys, "left"), np.searchsorted(array, keys, "right")
        for t in np.flatnonzero(high > low).tolist():
            yield n, starts[order[low[t] : high[t]]], items[t], int(offsets[t])


SCAN = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.IntegerType()),
    ]
)


def _scan_batch(texts, earlier, suffixes: Suffixes) -> list[dict]:
    """One shard: per document its word count, the sorted word positions inside a match, the
    IDs of the matching items, and the longest verbatim match in words."""
    lists = [words_of(t.as_py()) for t in texts]
    sizes = np.array([len(w) for w in lists], np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    numbers = np.zeros(int(begins[-1]), np.uint32)
    for b, ws in zip(begins.tolist(), lists, strict=False):
        numbers[b : b + len(ws)] = suffixes.number(ws)
    covered = np.zeros(len(numbers) + 1, np.int64)
    items: dict[int, set] = {}
    runs: dict[tuple, dict] = {}
    for n, at, item, offset in find(numbers, suffixes):
        np.add.at(covered, at, 1)
        np.add.at(covered, at + n, -1)
        owners = np.searchsorted(begins, at, "right") - 1
        for d, p in zip(owners.tolist(), at.tolist(), strict=True):
            items.setdefault(d, set()).add(item)
            runs.setdefault((d, item, p - offset), {})[p] = n
    longest: dict[int, int] = {}
    for (d, _, _), places in runs.items():
        begin = end = None
        for p in sorted(places):
            begin = p if end is None or p != last + 1 else begin
            last, end = p, p + places[p]
            longest[d] = max(longest.get(d, 0), end - begin)
    inside = np.cumsum(covered)[:-1] > 0
    out = []
    for d, (b, n) in enumerate(zip(begins.tolist(), sizes.tolist(), strict=False)):
        hits, found, best = (np.flatnonzero(inside[b : b + n]), items.get(d, set()), longest.get(d, 0)) if d in items else ([], set(), 0)
        if earlier is not None:
            e = earlier[d].as_py()
            hits, found, best = sorted({*e["hits"], *map(int, hits)}), found | set(e["items"]), max(best, e["longest"])
        out.append({"n_words": n, "hits": [int(h) for h in hits], "items": sorted(i for i in found if i is not None), "longest": best})
    return out


def _pass(rows: DataFrame, suffixes: Suffixes) -> DataFrame:
    names = [f.name for f in rows.schema.fields if f.name != "_scan"]
    shared = rows.sparkSession.sparkContext.broadcast(suffixes)
    scan_type = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("longest", pa.int32())])

    def run(batches):
        for b in (part for batch in batches for part in slices(batch, "_text")):
            earlier = b.column("_scan") if "_scan" in b.schema.names else None
            found = _scan_batch(b.column("_text"), earlier, shared.value)
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in names), pa.array(found, scan_type)], [*names, "_scan"])

    schema = T.StructType([*(f for f in rows.schema.fields if f.name != "_scan"), T.StructField("_scan", SCAN)])
    return rows.mapInArrow(run, schema)


@keeps_columns("text")
def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``_scan``: ``n_words``; ``hits``, the positions of words inside
    any verbatim occurrence of ``window`` consecutive item words; ``items``, the sorted
    distinct IDs (as text) of the items found; ``longest``, the longest match in words.

    A shorter item counts as one window; items without words match nothing. Null texts have
    no words. An item with a null ID marks words but is not listed. An empty benchmark
    leaves every document clean.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), utf8(F.col("text")).alias("text"))
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = docs.withColumn("_text", utf8(F.col("text")))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for block in range(blocks):
        part = [(r["item"], bytes(r["text"])) for r in numbered.filter(F.col("block") == block).select("item", "text").collect()]
        rows = _pass(rows, Suffixes(part, window))
    return rows.drop("_text")


@keeps_columns("text")
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold ``window`` consecutive words of an item."""
    return match_benchmark(docs, benchmark, window).filter(F.size("_scan.hits") == 0).select(*docs.columns)


def benchmark_contamination(spark, root: str) -> DataFrame:
    """Per document: how many of its words repeat a benchmark item, and which items."""
    found = match_benchmark(documents(spark, root).select("doc_id", "text"), read_table(spark, root, "benchmark"))
    n_hit = F.size("_scan.hits").cast("long")
    return found.select(
        "doc_id",
        F.col("_scan.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("_scan.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_scan.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("_scan.longest").alias("longest_match"),
    )
