"""Reports over every stored topic log: offsets per partition and producer retries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sequence import bucket_of, previous_row
from sluice.sources.tables import TOPIC_TABLES, read_table

#: Offsets per bucket for offset-ordered work.
OFFSET_BUCKET = 1 << 16


def all_messages(spark: SparkSession, root: str, columns=("key", "value", "topic", "partition", "offset", "timestamp")) -> DataFrame:
    frames = [read_table(spark, root, t).select(*columns) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, frames)


def partition_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: offset range, count, missing offsets, time range and
    messages stamped earlier than the message at the next lower offset."""
    m = all_messages(spark, root, ("topic", "partition", "offset", "timestamp"))
    with_prev = previous_row(m, ["topic", "partition"], ["offset"], ["timestamp"], bucket_of(F.col("offset"), OFFSET_BUCKET))
    out = with_prev.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("timestamp") < F.col("prev_timestamp"), 1)).alias("out_of_order"),
    )
    return out.select(
        "topic", "partition", "first_offset", "last_offset", "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_time", "last_time", "out_of_order",
    )


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, distinct (key, value) pairs, extra copies and pairs seen in
    more than one partition."""
    m = all_messages(spark, root, ("key", "value", "topic", "partition"))
    pairs = m.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("_n"), (F.min("partition") != F.max("partition")).alias("_spread")
    )
    out = pairs.groupBy("topic").agg(
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count_if("_spread").alias("cross_partition"),
    )
    return out.select(
        "topic", "messages", "distinct_messages", (F.col("messages") - F.col("distinct_messages")).alias("extra_copies"), "cross_partition"
    )
