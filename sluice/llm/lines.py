"""Removing repeated passages: overlapping windows of three lines.

Every three consecutive lines are hashed. Where the same window stands in several places of
the corpus, its first place (by document, then by line) keeps its lines and every later one
loses them; windows that overlap merge into one longer cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import documents, keeps_columns
from sluice.session import stored

LINES = 3
REPEATED_BROADCAST = 300_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _windows(docs: DataFrame, lines: int) -> DataFrame:
    """(doc_id, key, line, window): 128 bits of hash for each run of lines that are not all
    blank."""
    n = F.size("_lines")
    window = F.transform(
        F.when(n >= lines, F.sequence(F.lit(1), n - lines + 1)),
        lambda i: F.struct((i - 1).alias("line"), F.slice("_lines", i, lines).alias("w")),
    )
    rows = docs.select("doc_id", "_key", _lines(F.col("text")).alias("_lines")).select("doc_id", "_key", F.inline(window))
    rows = rows.filter(F.exists("w", lambda x: F.trim(x) != ""))
    return rows.select("doc_id", "_key", "line", F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"))


@keeps_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """``docs`` with ``text`` rewritten, and ``n_lines`` and ``n_removed`` added.

    A line is cut when any window of ``lines`` lines around it stood in an earlier document, or
    earlier in its own; in the latter case the lines of the first place stay, also where a
    passage overlaps its own repetition.
    Windows of blank lines only do not count, and documents of fewer lines stay as they are.
    Null texts stay null, with no lines. Rows that repeat both ID and text are one document:
    all copies get the same text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    windows = _windows(keyed.filter(F.col("text").isNotNull()), lines)
    place = F.struct("doc_id", "_key", "line")
    repeated = stored(
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(F.col("first") != F.col("last")).drop("last")
    )
    side = F.broadcast(repeated) if repeated.count() <= REPEATED_BROADCAST else repeated
    found = windows.join(side, ["h1", "h2"])
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_key") == F.col("first._key"))
    first = own & (F.col("line") == F.col("first.line"))
    kinds = {"_cuts": ~own, "_again": own & ~first, "_first": first}
    cuts = found.groupBy("doc_id", "_key").agg(*[F.collect_set(F.when(c, F.col("line"))).alias(n) for n, c in kinds.items()])
    cuts = cuts.filter(F.size("_cuts") + F.size("_again") > 0).select(F.col("doc_id").alias("_id"), F.col("_key").alias("_k"), *kinds)
    joined = keyed.join(cuts, keyed["doc_id"].eqNullSafe(cuts["_id"]) & (keyed["_key"] == cuts["_k"]), "left")
    text = _lines(F.col("text"))

    def around(starts: str) -> Column:
        return F.flatten(F.transform(starts, lambda i: F.sequence(i, i + lines - 1)))

    covered = F.concat(around("_cuts"), F.array_except(around("_again"), around("_first")))
    # a set difference, so that long documents with many cuts stay linear
    kept = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), covered)
    joined = joined.withColumn("_kept", F.when(F.col("_cuts").isNotNull(), kept))
    n = F.coalesce(F.when(F.col("text").isNotNull(), F.size(text)), F.lit(0))
    rewritten = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join(F.transform("_kept", lambda i: F.get(text, i)), "\n"))
    return joined.select(
        *[rewritten.alias(c) if c == "text" else keyed[c] for c in docs.columns],
        n.cast("long").alias("n_lines"),
        F.coalesce(n - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_repeated_lines(spark, root: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    return drop_repeated_lines(documents(spark, root).select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
