"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Each source gets a share of the word budget by its weight, but never more than ``max_epochs``
times its own words; what a full source leaves over goes to the others by weight. A source
whose target is above its size is first taken whole, once per complete epoch. The rest of the
target is a weighted sample without replacement: every document draws the exponential key
``-ln(u) / quality`` from a hash of its ID and text, and documents are taken in key order
until their words fill the rest. One last document that fits the gap best is added.

A source is never sorted whole. Its keys fall into equal buckets, the bucket sums tell in
which bucket the budget ends, and only that bucket is sorted. What remains per source is a
threshold key, so the decision for a document needs nothing but its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text import count_words, documents, keeps_columns
from sluice.session import stored

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0
#: Buckets for each factor of e in the sampling keys.
BUCKETS = 1024
SOURCES_BROADCAST = 100_000
SEED = 17


def quality(text: Column) -> Column:
    """Weight of a document: the share of its characters that are letters or white space,
    between 0.1 and 1."""
    noise = F.regexp_count(text, F.lit(r"[^\p{L}\s]"))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(noise / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def draw(seed: int = SEED) -> Column:
    """A number in (0, 1) from the document's ID and text: the same on every run."""
    h = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return (F.shiftrightunsigned(h, 12).cast("double") + 0.5) / float(1 << 52)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``sizes`` (source, source_size), one row per source, with ``target`` words added.

    The sources in code-point order (null last) take the ``weights`` in turn and share
    ``budget`` times all words. Sources are filled in order of how soon they are full: with
    the sources before it full, one is full if its even share exceeds its cap.
    """
    w = F.element_at(F.array(*[F.lit(x) for x in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    s = sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = s.withColumn("_w", w).withColumn("_cap", F.col("source_size") * max_epochs)
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), "_n")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    s = s.withColumn("_used", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    s = s.withColumn("_left", F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    s = s.withColumn("_level", (F.sum("source_size").over(whole) * budget - F.col("_used")) / F.col("_left"))
    # the level of the first source that is not full holds for all after it
    open_level = F.min(F.when(F.col("_level") * F.col("_w") < F.col("_cap"), F.struct(F.col("_cap") / F.col("_w"), "_n", "_level"))).over(whole)
    level = F.coalesce(open_level["_level"], F.lit(float("inf")))
    return s.withColumn("_open", level).select(
        "source", "source_size", F.least(F.col("_cap"), F.when(F.col("_open") == float("inf"), F.col("_cap")).otherwise(F.col("_open") * F.col("_w"))).alias("target")
    )


def _sources(df: DataFrame, count: int) -> DataFrame:
    return F.broadcast(df) if count <= SOURCES_BROADCAST else df


@keeps_columns("doc_id", "source", "text")
def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (both of the source) and
    ``copies``, how often the mix takes the document.

    Null and empty texts have size 0 and are taken with the complete epochs only. A null
    source is a source of its own. Repeated rows draw the same key and are taken alike. The
    result depends on the rows alone, not on their order or partitions.
    """
    # buckets are steps of the key's logarithm: a quality only shifts it, so whatever the
    # qualities are, no bucket holds more than 0.04% of a source's documents on average
    key = -F.log(draw()) / quality(F.col("text"))
    sized = docs.withColumn("size", count_words(F.col("text"))).withColumn("_key", key)
    rows = stored(sized.select("source", "size", "_key", F.floor(F.log("_key") * BUCKETS).cast("int").alias("bucket")))

    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = stored(
        source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    n = targets.count()

    def same(a: DataFrame, b: DataFrame, *more: str) -> Column:
        c = a["source"].eqNullSafe(b["source"])
        for m in more:
            c = c & (a[m] == b[m])
        return c

    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = buckets.withColumn("below", F.sum("words").over(upto) - F.col("words"))
    plan = _sources(targets.select("source", "rest"), n)
    last = (
        running.join(plan, same(running, plan))
        .filter((F.col("below") <= F.col("rest")) & (F.col("below") + F.col("words") > F.col("rest")))
        .select(running["source"], "bucket", "below", "rest")
    )
    last = stored(last)
    edge = _sources(last, n)
    inside = rows.join(edge, same(rows, edge, "bucket")).select(rows["source"], rows["bucket"], "size", "_key", "below", "rest")
    in_order = Window.partitionBy("source", "bucket").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = inside.withColumn("upto", F.col("below") + F.sum("size").over(in_order)).filter(F.col("upto") <= F.col("rest"))
    reached = taken.groupBy("source").agg(F.max("_key").alias("cut"), F.max("upto").alias("upto"))
    cuts = stored(
        last.join(reached, same(last, reached), "left").select(
            last["source"],
            # nothing taken inside the bucket: everything below the bucket's lower end is
            F.coalesce(F.col("cut"), F.exp(F.col("bucket") / BUCKETS)).alias("cut"),
            F.col("cut").isNull().alias("open_cut"),
            (F.col("rest") - F.coalesce("upto", "below")).alias("gap"),
        )
    )
    side = _sources(cuts, n)
    filler = (
        rows.join(side, same(rows, side))
        .filter((F.col("_key") > F.col("cut")) & (F.col("size") > 0) & (F.col("size") <= 2 * F.col("gap")))
        .groupBy(rows["source"])
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("d"), F.col("_key").alias("k")))["k"].alias("filler"))
    )
    filler = stored(filler)
    decided = targets.join(_sources(cuts, n), same(targets, cuts), "left").select(targets["*"], "cut")
    decided = decided.join(_sources(filler, n), same(decided, filler), "left").select(decided["*"], "filler")
    decided = _sources(stored(decided).withColumnRenamed("source", "_source"), n)
    sampled = (F.col("size") > 0) & (F.col("rest") > 0) & (
        F.coalesce(F.col("_key") <= F.col("cut"), F.lit(False)) | F.coalesce(F.col("_key") == F.col("filler"), F.lit(False))
    )
    return sized.join(decided, sized["source"].eqNullSafe(decided["_source"])).select(
        *[sized[c] for c in docs.columns],
        "size",
        "source_size",
        F.col("target").cast("double").alias("target"),
        (F.col("epochs") + sampled.cast("int")).alias("copies"),
    )


@keeps_columns("doc_id", "source", "text")
def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it."""
    mixed = mix(docs, **settings)
    return mixed.filter(F.col("copies") > 0).withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def document_mix(spark, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    mixed = mix(documents(spark, root).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
