"""Ranked lexical search with hashed max-sketches.

A document's sketch is a row of slots. Each of its terms falls on one slot by its hash, and
a slot keeps the largest number of occurrences of any of its terms. A term's impact on the
score grows with its occurrences, so the slot of a query term gives at least the term's own
impact. The weighted sum over a query's terms is therefore an upper bound of its score. One
matrix product looks up a whole block of queries for a block of documents.

Every task visits its documents by descending bound, scores them exactly, and stops at the
first one that cannot enter the query's best ``k`` any more. Documents never leave their task:
only ``k`` rows per query and task are shuffled. Queries are sent to the tasks in blocks of
bounded size, and each further block is one more pass over the documents.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import WORD_BYTES, documents, slices, utf8
from sluice.operators.topk import top_k_per_group
from sluice.session import stored
from sluice.sources.tables import read_table

K = 10
#: Slots per distinct term of a sketched document, at least.
SPREAD = 16
#: Cells of one matrix: sketches of a block of documents, or weights of a group of queries.
CELLS = 4 << 20
#: Text bytes of the queries that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def impact(tf, m):
    """A term's share of the score before its weight: grows with ``tf``, from 0 to 1,000,000."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Queries:
    """A block of queries: their IDs, terms and, once the documents are counted, term weights.
    Rows with equal IDs are one query with the terms of all."""

    def __init__(self, ids: pa.Array, texts: list[bytes]):
        first: dict = {}
        terms: list[set] = []
        self.numbers: dict[bytes, int] = {}
        rows = []
        for row, (key, text) in enumerate(zip(ids.to_pylist(), texts, strict=True)):
            if key not in first:
                first[key] = len(rows)
                rows.append(row)
                terms.append(set())
            terms[first[key]].update(self.numbers.setdefault(t, len(self.numbers)) for t in terms_of(text))
        self.ids = ids.take(pa.array(rows, pa.int64()))
        self.terms = [sorted(t) for t in terms]
        self.weights = [0] * len(self.numbers)
        self.n_docs = self.n_terms = 0

    def weigh(self, n_docs: int, n_terms: int, holding: dict[int, int]) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(self.numbers))
        ]

    def groups(self):
        """(query numbers, slots' hashes of their terms, weights as a matrix of terms by queries)."""
        hashes = np.fromiter(map(crc32, self.numbers), np.int64, len(self.numbers))
        held, group = set(), []
        for q, terms in enumerate(self.terms):
            if group and len(held | set(terms)) * (len(group) + 1) > CELLS:
                yield self._group(group, held, hashes)
                held, group = set(), []
            held.update(terms)
            group.append(q)
        if held:
            yield self._group(group, held, hashes)

    def _group(self, group: list[int], held: set[int], hashes: np.ndarray):
        numbers = np.array(sorted(held))
        weights = np.zeros((len(numbers), len(group)))
        for j, q in enumerate(group):
            weights[np.searchsorted(numbers, self.terms[q]), j] = [self.weights[t] for t in self.terms[q]]
        return group, hashes[numbers], weights


def _count(texts: DataFrame, queries: Queries) -> None:
    """Count documents with a term, all terms, and the documents that hold each query term."""
    shared = texts.sparkSession.sparkContext.broadcast(queries.numbers)

    def run(batches):
        numbers = shared.value
        holding = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                holding[-2] += bool(terms)
                holding[-1] += len(terms)
                holding[[numbers[t] for t in numbers.keys() & set(terms)]] += 1
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "n"])

    counts = texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = {r["term"]: r["n"] for r in counts.collect()}
    n = len(queries.numbers)
    queries.weigh(holding.get(n, 0), holding.get(n + 1, 0), holding)


class Best:
    """The ``k`` best documents of each query so far, as sorted (-score, doc_id)."""

    def __init__(self, queries: Queries, k: int):
        self.k, self.queries, self.rows = k, queries, [[] for _ in queries.terms]
        words = list(queries.numbers)
        self.words = [[(words[t], queries.weights[t]) for t in terms] for terms in queries.terms]
        self.groups = list(queries.groups())

    def add(self, ids: list, counts: list[Counter], lengths: np.ndarray) -> None:
        """Search a block of documents, in the order of their IDs."""
        width = 1 << (SPREAD * max(map(len, counts)) - 1).bit_length()
        sketch = np.zeros(len(ids) * width, np.int64)
        for d, c in enumerate(counts):
            slots = np.fromiter(map(crc32, c), np.int64, len(c)) & (width - 1)
            np.maximum.at(sketch, d * width + slots, np.fromiter(c.values(), np.int64, len(c)))
        sketch = sketch.reshape(len(ids), width)
        m = 10 + 90 * lengths * self.queries.n_docs // self.queries.n_terms
        for group, hashes, weights in self.groups:
            step = max(CELLS // len(hashes), 1)
            for a in range(0, len(ids), step):
                tf = sketch[a : a + step, hashes & (width - 1)]
                d, t = np.nonzero(tf)
                most = np.zeros(tf.shape)
                most[d, t] = impact(tf[d, t], m[a + d])
                for q, bounds in zip(group, (most @ weights).T, strict=True):
                    self._rescore(q, bounds, a, ids, counts, m)

    def _rescore(self, q: int, bounds: np.ndarray, a: int, ids: list, counts: list[Counter], m: np.ndarray) -> None:
        rows, k = self.rows[q], self.k
        floor = -rows[-1][0] if len(rows) == k else 1
        possible = np.flatnonzero(bounds >= floor)
        for d in possible[np.argsort(-bounds[possible], kind="stable")].tolist():
            if len(rows) == k and (-bounds[d], ids[a + d]) > rows[-1]:
                break
            held, length = counts[a + d], int(m[a + d])
            score = sum(w * impact(held[t], length) for t, w in self.words[q] if t in held)
            if score > 0:
                insort(rows, (-score, ids[a + d]))
                del rows[k:]


def _blocks(ids: list, counts: list[Counter]):
    """Positions of documents with terms, in blocks whose sketches fit ``CELLS``; a richer
    document is a block of its own. Documents of like size share a block, so that short ones
    get short sketches."""
    block, by_size = [], sorted((d for d, c in enumerate(counts) if c), key=lambda d: len(counts[d]))
    for d in by_size:
        if block and (len(block) + 1) * 2 * SPREAD * len(counts[d]) > CELLS:
            yield sorted(block, key=ids.__getitem__)
            block = []
        block.append(d)
    if block:
        yield sorted(block, key=ids.__getitem__)


def _search(texts: DataFrame, queries: Queries, id_types: tuple[str, str], k: int) -> DataFrame:
    """Each task's ``k`` best documents of each query."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        best = Best(shared.value, k)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                terms = [terms_of(t.as_py()) for t in part.column("text")]
                counts, lengths = [Counter(t) for t in terms], np.array([len(t) for t in terms], np.int64)
                del terms
                for block in _blocks(ids, counts):
                    best.add([ids[d] for d in block], [counts[d] for d in block], lengths[block])
        found = [(q, -score, i) for q, rows in enumerate(best.rows) for score, i in rows]
        if found:
            numbers, scores, ids = zip(*found, strict=True)
            columns = [shared.value.ids.take(pa.array(numbers)), pa.array(ids, id_type), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return texts.mapInArrow(run, f"item_id {id_types[0]}, doc_id {id_types[1]}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = K, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents (doc_id, text) with the highest
    score above 0 for each query (item_id, text), ties to the smaller ``doc_id``.

    A null text has no terms, and a query without terms finds nothing. Rows without a
    ``doc_id`` take no part. Each repeated row is a document of its own; queries with equal
    ``item_id``, null included, are one query with the terms of all. Other columns are not read.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", utf8(F.col("text")).alias("text"))
    wanted = queries.select("item_id", utf8(F.col("text")).alias("text"))
    id_types = tuple(f.dataType.simpleString() for f in (wanted.schema["item_id"], texts.schema["doc_id"]))
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    found = []
    for b in range(n_blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b).toArrow().combine_chunks()
        ids = rows.column("item_id").combine_chunks()
        block = Queries(ids, rows.column("text").to_pylist())
        _count(texts, block)
        best = _search(texts, block, id_types, k)
        found.append(stored(best) if n_blocks > 1 else best)
    # many tasks each bring k rows per query: they are thinned out in parallel first
    every = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    order = [F.desc("score"), F.col("doc_id")]
    thinned = top_k_per_group(every, ["item_id", "part"], k, order).select("item_id", "doc_id", "score")
    return top_k_per_group(thinned, ["item_id"], k, order).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search(documents(spark, root), read_table(spark, root, "benchmark"))
