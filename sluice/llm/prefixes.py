"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every prefix of a conversation gets a 128-bit digest: the exclusive-or of one hash per turn,
taken of the turn's position, role and text. Texts never leave their task, and the digests of a
very long conversation are built in pieces, in parallel.

A count-min sketch counts all digests in two rows of cells. Where either cell holds a single
prefix, no other conversation shares it, and neither does anything that follows: that tail
becomes nodes on the spot. Only prefixes that may be shared are shuffled and grouped exactly.
The sketch has a largest size. With many more prefixes than cells it proves less, more
prefixes are grouped exactly, and the result stays the same.

Sums over a subtree need no walk down the tree. A node's members pass through all nodes above
it, so each conversation brings its own part to every prefix of its own: one leaf, if it is the
smallest member of a node without children, and the bytes of its turns up to the first node
where it is the smallest member, since these bytes are stored by another one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored

#: Turn numbers that one piece of a conversation spans.
PIECE = 1024
#: The most cells in each of the sketch's two rows; one bit a cell is sent to the tasks.
MOST_CELLS = 1 << 27
#: Conversation IDs that are joined to one text at once.
IDS = 1 << 16
#: A node with more than this share of all prefixes is frequent; there are at most 10,000.
FREQUENT = 10_000
NODE = ["a", "b"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, the empty prefix included: digest (a, b), digest of
    the prefix before (pa, pb), bytes of the last text and of all texts before it, and the
    conversation's turns and bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("c1"), F.xxhash64(F.lit(1), role, text).alias("c2"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(np.iinfo(np.int64).min)).cast("long").alias("piece"),
    )
    rows = stored(rows)
    piece = ["conv_id", "piece"]
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    sizes = rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size")).select(
        *piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size_before"),
        F.sum("n").over(whole).alias("n_turns"), F.sum("size").over(whole).alias("n_bytes"),
    )
    order = Window.partitionBy(*piece).orderBy("turn", "c1", "c2")
    placed = rows.withColumn("at", F.row_number().over(order)).join(sizes, piece).withColumn("depth", F.col("at") + F.col("n_before"))
    placed = stored(
        placed.select(
            *piece, "depth", "bytes", "size_before", "n_turns", "n_bytes",
            F.xxhash64("depth", "c1", "c2").alias("ha"), F.xxhash64(F.lit(1), "depth", "c1", "c2").alias("hb"),
        )
    )
    codes = placed.groupBy(*piece).agg(F.bit_xor("ha").alias("xa"), F.bit_xor("hb").alias("xb")).select(
        *piece, *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(x) for x in ("xa", "xb")]
    )
    so_far = Window.partitionBy(*piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("*", *[F.bit_xor(h).over(so_far).alias(f"{h}_all") for h in ("ha", "hb")], F.sum("bytes").over(so_far).alias("size"))
    a, b = F.col("ha_all").bitwiseXOR(F.col("xa")), F.col("hb_all").bitwiseXOR(F.col("xb"))
    deep = running.join(codes, piece).select(
        "conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("ha")).alias("pa"), b.bitwiseXOR(F.col("hb")).alias("pb"),
        "bytes", (F.col("size_before") + F.col("size") - F.col("bytes")).alias("bytes_before"), "n_turns", "n_bytes",
    )
    ids = placed.select("conv_id", "n_turns", "n_bytes").distinct()
    if conversations is not None:
        listed = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ids = ids.join(listed, "conv_id", "full")
    zero = F.lit(0).cast("long")
    tops = ids.select(
        "conv_id", zero.alias("depth"), *[zero.alias(c) for c in ("a", "b", "pa", "pb", "bytes", "bytes_before")],
        *[F.coalesce(c, zero).alias(c) for c in ("n_turns", "n_bytes")],
    )
    return deep.unionByName(tops)


def shared_cells(rows: DataFrame, cells: int) -> np.ndarray:
    """The sketch's cells that hold more than one prefix, one bit each, lowest bit first."""
    both = F.array(F.col("a").bitwiseAND(F.lit(cells - 1)), F.col("b").bitwiseAND(F.lit(cells - 1)) + cells)
    many = rows.select(F.explode(both).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    at = F.col("cell") + 1
    maps = many.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(2 * cells // 8, np.uint8)
    for r in maps.toLocalIterator():
        part = np.frombuffer(r["bits"], np.uint8)
        start = (r["part"] - 1) * len(part)
        out[start : start + len(part)] = part[: len(out) - start]
    return out


def screened(rows: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """``rows`` with ``alone`` and ``parent_alone``: the sketch proves that no other conversation
    shares the prefix, or the one before it."""
    cells = min(1 << (8 * max(rows.count(), 1 << 12) - 1).bit_length(), most_cells)
    shared = rows.sparkSession.sparkContext.broadcast(shared_cells(rows, cells))

    def alone(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = a.to_numpy() & (cells - 1), (b.to_numpy() & (cells - 1)) + cells
        held = [shared.value[c >> 3] >> (c & 7) & 1 for c in (x, y)]
        return pa.array((held[0] & held[1]) == 0)

    def run(batches):
        for batch in batches:
            flags = [alone(batch.column(p), batch.column(q)) for p, q in (("a", "b"), ("pa", "pb"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], [*batch.schema.names, "alone", "parent_alone"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, alone boolean, parent_alone boolean")


def _with_parents(nodes: DataFrame, parents: DataFrame, n_rows: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Parents that many nodes may share are broadcast; there
    are at most ``FREQUENT`` of them."""
    p = parents.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    often = F.broadcast(p.filter(F.col("n_convs") * FREQUENT > n_rows).drop("n_convs"))
    rest = nodes.join(often, ["pa", "pb"], "left_anti").join(p.filter(F.col("n_convs") * FREQUENT <= n_rows).drop("n_convs"), ["pa", "pb"], "left")
    return nodes.join(often, ["pa", "pb"]).unionByName(rest)


def trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over (conv_id, turn, role, text), and the ends of conversations.

    Nodes: a and b (the prefix's digest), conv_id (smallest member), depth, parent_conv_id (null
    at the top), n_convs (members), n_children, n_leaves (nodes without children in the subtree),
    saved_bytes (over the subtree, each node's members less one times the bytes of its last
    text). Ends: a, b and conv_id of each conversation that ends in node (a, b).

    ``conversations`` lists IDs that count even without a turn. Turns are ordered by ``turn``,
    null first, and by a hash of their content where equal; a repeated row is a turn of its own.
    A null role or text is empty. Rows without a ``conv_id`` take no part, other columns are not
    read, and without conversations there is no node.
    """
    rows = stored(prefixes(turns, conversations))
    rows = stored(screened(rows, most_cells))
    n_rows = rows.count()
    ends_here = (F.col("depth") == F.col("n_turns")).cast("long")
    tails = rows.filter("alone").withColumn("leaf", ends_here)
    maybe = rows.filter("not alone")
    same = [F.max(c).alias(c) for c in ("depth", "pa", "pb", "bytes", "bytes_before", "parent_alone")]
    grouped = stored(
        maybe.groupBy(*NODE)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(ends_here).alias("n_ends"), *same)
        .withColumn("leaf", (F.col("n_ends") == F.col("n_convs")).cast("long"))
    )
    firsts = ["conv_id", "bytes_before", "leaf"]
    own = tails.select(*firsts).unionByName(grouped.select(*firsts)).groupBy("conv_id").agg(F.min("bytes_before").alias("own_from"), F.max("leaf").alias("leaf"))
    others = F.coalesce("own_from", "n_bytes") - F.col("bytes_before")
    sums = maybe.join(own, "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.greatest(others, F.lit(0))).alias("saved_bytes")
    )
    below = ["pa", "pb"]
    heads = tails.filter("not parent_alone and depth > 0")
    children = (
        heads.select(*below).unionByName(grouped.filter("depth > 0").select(*below))
        .groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    )
    counted = grouped.drop("leaf").join(sums, NODE).join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    single = [F.lit(1).cast("long").alias(c) for c in ("n_convs", "n_leaves")]
    local = tails.select(
        *NODE, *below, "conv_id", "depth", "parent_alone", *single, (1 - F.col("leaf")).alias("n_children"), F.lit(0).cast("long").alias("saved_bytes")
    )
    nodes = local.unionByName(counted.select(*local.columns))
    joined = (F.col("depth") > 0) & ~F.col("parent_alone")
    parent = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    nodes = _with_parents(nodes.filter(joined), grouped, n_rows).unionByName(nodes.filter(~joined).select("*", parent))
    columns = [*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return nodes.select(*columns), rows.filter(ends_here == 1).select(*NODE, "conv_id")


def member_digests(ends: DataFrame, ids: int = IDS) -> DataFrame:
    """(a, b, sha256): for each node of ``ends``, the SHA-256 of its conversation IDs as text, in
    ascending order and joined by commas.

    IDs are joined to texts in ranges, in parallel. A node's ranges then pass through the hash
    one after the other, so that no task holds all members of a node."""
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ids).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches):
        node = digest = None
        for batch in batches:
            out = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != node:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield _digests(out)
        if node:
            yield _digests([(*node, digest.hexdigest())])

    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(run, "a long, b long, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "sha256": pa.string()}
    return pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(kinds.items())})
