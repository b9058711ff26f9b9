"""The running word count: a count per non-empty token, never expired, emitted for every
token whose count changed in a micro-batch (update mode) and kept in a keyed table.

:func:`start_word_history` emits a count for every single token instead. A micro-batch numbers its
own tokens in parallel and adds what each word had before, so a frequent word is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import explode_words
from sluice.plans.words import numbered_words
from sluice.sinks.keyed import BATCH, compact, read_all, read_latest, read_versions, write_batch, write_batch_once
from sluice.sources.landing import stream_lines
from sluice.streaming.common import LANDING_LINE_SCHEMA, landing_stream


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming counts per non-empty token of a stream of lines (column ``line``)."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_running_word_count(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    text_files: bool = False,
) -> StreamingQuery:
    """Count tokens of new landing files under ``landing`` into the keyed table ``table``.

    The landing files are Parquet line tables, or plain text files (one line per line)
    with ``text_files``. The counts live in the query's state store (RocksDB is the
    provider to choose for large vocabularies); each micro-batch upserts the changed
    counts."""
    if text_files:
        lines = stream_lines(spark, landing, max_files_per_trigger).withColumnRenamed("value", "line")
    else:
        lines = landing_stream(spark, landing, LANDING_LINE_SCHEMA, max_files_per_trigger)
    writer = (
        running_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["word"])


def compact_counts(spark: SparkSession, table: str) -> None:
    """Merge the counts of all batches so far into one row per word, between two runs of the stream."""
    compact(spark, table, lambda: current_counts(spark, table))


def count_every_token(lines: DataFrame, batch_id: int, base: str) -> None:
    """Append the tokens of one micro-batch with their counts so far to ``<base>/history``, and keep the
    new counts of its words in ``<base>/counts``. A batch that comes again changes nothing."""
    spark, base = lines.sparkSession, base.rstrip("/")
    rows = numbered_words(lines)
    counts = read_versions(spark, f"{base}/counts")
    if counts is not None:
        # counts only grow, so the largest is the newest
        before = counts.filter(F.col(BATCH) < batch_id).groupBy("word").agg(F.max("count").alias("before"))
        rows = rows.join(before, "word", "left").withColumn("count", F.col("count") + F.coalesce("before", F.lit(0)))
    write_batch_once(rows.select("line_id", "pos", "word", "count"), f"{base}/history", batch_id)
    written = spark.read.schema("word string, count bigint").parquet(f"{base}/history/{BATCH}={batch_id}")
    write_batch(written.groupBy("word").agg(F.max("count").alias("count")), f"{base}/counts", batch_id)


def start_word_history(spark: SparkSession, landing: str, base: str, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Count every token of new landing line tables under ``landing``, which arrive in line order."""
    lines = landing_stream(spark, landing, LANDING_LINE_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", f"{base.rstrip('/')}/checkpoint")
    return writer.foreachBatch(lambda df, batch_id: count_every_token(df, batch_id, base)).trigger(availableNow=True).start()


def word_history(spark: SparkSession, base: str) -> DataFrame:
    return read_all(spark, f"{base.rstrip('/')}/history")


def compact_history_counts(spark: SparkSession, base: str) -> None:
    """Merge the counts of all batches so far into one row per word, between two runs of the stream."""
    compact_counts(spark, f"{base.rstrip('/')}/counts")
