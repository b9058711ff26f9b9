"""Word counts over the landing text lines: tokens, batch counts, per-file counts, top
words and the final state of the running count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import explode_tokens, explode_words
from sluice.operators.sequence import bucket_of, dense_index
from sluice.operators.topk import top_k
from sluice.plans import common


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token with its line and position."""
    t = explode_tokens(common.text_lines(spark, root), keep=("line_id",), with_pos=True)
    return t.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token, the empty token included."""
    t = explode_tokens(common.text_lines(spark, root), keep=())
    return t.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every non-empty token of a line table (column ``line``)."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the running count: every non-empty token over all lines."""
    return word_counts(common.text_lines(spark, root))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every non-empty token per landing file."""
    w = explode_words(common.text_lines(spark, root), keep=("file_name",))
    return w.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by token in binary order."""
    out = top_k(word_counts(common.text_lines(spark, root)), k, [F.col("count").desc(), F.col("word").asc()])
    return out.select("rank", "word", "count")


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` heaviest non-empty tokens with their counts.

    The counts come from the partial-then-final hash aggregate, so they are exact, which
    meets any error bound; the top-k step keeps k rows per partition."""
    out = top_k(word_counts(common.text_lines(spark, root)), k, [F.col("count").desc(), F.col("word").asc()])
    return out.select("word", F.col("count").alias("count_approx"))


#: Lines per bucket when numbering a word's occurrences in line order.
HISTORY_BUCKET_LINES = 1 << 16


def numbered_words(lines: DataFrame) -> DataFrame:
    """Every non-empty token with its place and the count of its word so far, in line order. A
    word's occurrences are numbered per bucket of lines with a per-bucket count table carrying
    the earlier buckets, so the most frequent words are split over many tasks."""
    t = explode_tokens(lines, keep=("line_id",), with_pos=True).filter(F.col("token") != "")
    t = t.select("line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"))
    numbered = dense_index(t, ["line_id", "pos"], bucket_of(F.col("line_id"), HISTORY_BUCKET_LINES), out="_i", keys=["word"])
    return numbered.select("line_id", "pos", "word", (F.col("_i") + 1).alias("count"))


def word_count_history(spark: SparkSession, root: str) -> DataFrame:
    """What the running count emits, one row per non-empty token occurrence in line order: the
    word and its count so far."""
    return numbered_words(common.text_lines(spark, root))
