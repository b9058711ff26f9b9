"""Near-duplicate documents by SimHash fingerprints, linked within a Hamming distance.

**Index.** Fingerprints that differ in at most ``d`` bits are cut into ``d // 2 + 1``
segments, so one segment differs in at most one bit. Each fingerprint is indexed under
every variant of every segment with one bit left out: two fingerprints with a segment at
most one bit apart share such a variant, so an equality grouping on (segment, left-out bit,
remaining bits) finds every link, and the full distance is verified inside the group.

**Groups.** Only distinct fingerprints are indexed, so exact copies cost nothing. A group
never emits its pairs: a search from each unvisited fingerprint removes everything it
reaches, which gives at most one edge per member and soon leaves nothing to compare in a
dense cluster. A segment value shared by more than ``block`` fingerprints is cut into
blocks, and each pair of blocks is searched on its own, so no task holds a whole hot group
and no link is lost. Connected components then join the edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import documents, keeps_columns, utf8
from sluice.operators.components import component_roots
from sluice.session import stored

SHINGLE = 4
SEED = 42
MAX_DISTANCE = 4
BLOCK = 50_000
HOT_KEYS_BROADCAST = 100_000


def fingerprint(text: bytes, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit fingerprint of one text: A-Z lower-cased, white-space words, every run of
    ``shingle`` words hashed; a bit is set when it is set in over half the hashes. Fewer
    words make one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    tails = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[: last + 1].tolist(), tails.tolist(), strict=True)), np.uint64, last + 1
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document and its fingerprint as a signed long ``fp``."""

    def run(batches):
        for b in batches:
            text = b.column(b.num_columns - 1)
            fp = np.array([fingerprint(t.as_py(), shingle) for t in text], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(fp)], [*keep, "fp"])

    rows = docs.select(*keep, utf8(F.col("text")).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]) + ", fp long"
    return rows.mapInArrow(run, schema)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    n = max_distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(first: int, width: int) -> int:
    m = ((1 << width) - 1) << first
    return m - (1 << 64) if m >= 1 << 63 else m


def _variants(fp: Column, max_distance: int) -> Column:
    """Array of (left-out bit, remaining segment bits), one entry per bit: the bit's number
    also names its segment."""
    out = []
    for first, width in _segments(max_distance):
        for bit in range(first, first + width):
            keep = _mask(first, width) & ~_mask(bit, 1)
            out.append(F.struct(F.lit(bit).alias("bit"), fp.bitwiseAND(F.lit(keep).cast("long")).alias("rest")))
    return F.array(*out)


def search_links(fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect everything linked within ``fps`` (distinct, unsigned): at most one
    per member. Each reached fingerprint leaves the unvisited rest, so dense clusters are
    scanned about once."""
    a, b = [], []
    rest = fps
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = np.bitwise_count(rest ^ x) <= max_distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                a.append(np.full(len(found), x))
                b.append(found)
                queue.extend(found)
        if len(rest) < 2:
            break
    empty = np.empty(0, np.uint64)
    return (np.concatenate(a), np.concatenate(b)) if a else (empty, empty)


def _group_links(max_distance: int):
    def run(batches):
        """Batches sorted by (bit, rest, pair); a group may span batches."""
        held = None
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if held is not None:
                cols = [np.concatenate(x) for x in zip(held, cols, strict=True)]
            yield from emit(cols, last=False)
            held = tail(cols)
        if held is not None:
            yield from emit(held, last=True)

    def starts_of(cols):
        new = np.ones(len(cols[0]), bool)
        new[1:] = (cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1]) | (cols[2][1:] != cols[2][:-1])
        return np.flatnonzero(new)

    def tail(cols):
        s = starts_of(cols)
        return [c[s[-1] :] for c in cols] if len(s) else None

    def emit(cols, last):
        s = starts_of(cols)
        ends = np.append(s[1:], len(cols[0]))
        if not last:
            s, ends = s[:-1], ends[:-1]
        fps = cols[3].view(np.uint64)
        sizes = ends - s
        two = s[sizes == 2]
        x, y = fps[two], fps[two + 1]
        near = np.bitwise_count(x ^ y) <= max_distance
        a, b = [x[near]], [y[near]]
        for i, j in zip(s[sizes > 2].tolist(), ends[sizes > 2].tolist(), strict=True):
            p, q = search_links(fps[i:j], max_distance)
            a.append(p)
            b.append(q)
        a, b = np.concatenate(a), np.concatenate(b)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    return run


def link_fingerprints(fps: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints ``fp`` at most ``max_distance``
    bits apart, directly or through others."""
    keys = fps.select("fp", F.explode(_variants(F.col("fp"), max_distance)).alias("k")).select("k.bit", "k.rest", "fp")
    segment = F.array(
        *[
            F.struct(F.lit(first).alias("first"), F.lit(first + width).alias("last"), F.col("fp").bitwiseAND(F.lit(_mask(first, width)).cast("long")).alias("value"))
            for first, width in _segments(max_distance)
        ]
    )
    # a variant's group holds at most two segment values, so a large group has a frequent value
    frequent = (
        fps.select(F.explode(segment).alias("s"))
        .groupBy("s.first", "s.last", "s.value")
        .count()
        .filter(F.col("count") > block // 2)
    )
    hot = stored(
        frequent.select(F.explode(F.sequence("first", F.col("last") - 1)).alias("bit"), "value", "count")
        .select("bit", F.col("value").bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)"))).alias("rest"), "count")
        .groupBy("bit", "rest")
        .agg(F.ceil(2 * F.max("count") / block).cast("int").alias("blocks"))
    )
    n_hot = hot.count()
    if n_hot:
        side = F.broadcast(hot) if n_hot <= HOT_KEYS_BROADCAST else hot
        mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
        # a pair of blocks (i, j) is numbered i * blocks + j, i <= j; a member joins every pair with its block
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, F.col("b")) * F.col("blocks") + F.greatest(o, F.col("b"))
        )
        keys = (
            keys.join(side, ["bit", "rest"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("b", mine)
            .select("bit", "rest", F.explode(pairs).alias("pair"), "fp")
        )
    else:
        keys = keys.select("bit", "rest", F.lit(0).alias("pair"), "fp")
    grouped = keys.repartition("bit", "rest", "pair").sortWithinPartitions("bit", "rest", "pair")
    return grouped.mapInArrow(_group_links(max_distance), "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and group: the ``keep`` columns (``doc_id``
    among them), ``fp``, ``component`` (the group's smallest fingerprint) and ``component_id``,
    the smallest doc_id of all documents reachable over links of at most ``max_distance`` bits.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows each
    stay. Null IDs take part but never name a group, unless it has no other ID (then null).
    """
    rows = stored(with_fingerprints(docs, shingle, keep))
    nodes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(link_fingerprints(nodes.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    nodes = nodes.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = nodes.join(first, "component").select("fp", "component", "component_id")
    return rows.join(groups, "fp").select(*keep, "fp", "component", "component_id")


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    doc_id, ties by a hash of the text; of fully repeated rows one stays."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    groups = near_duplicates(keyed, shingle, max_distance, keep=("doc_id", "_key"))
    order = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "_key")
    kept = groups.groupBy("component").agg(F.min(order).alias("k"))
    kept = stored(kept.select(F.col("k.doc_id").alias("_id"), F.col("k._key").alias("_key")))
    chosen = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_key"] == kept["_key"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def document_near_duplicates(spark, root: str) -> DataFrame:
    """Every document's fingerprint (hex) and near-duplicate group."""
    found = near_duplicates(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
