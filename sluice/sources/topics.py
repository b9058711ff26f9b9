"""Topic logs in the broker's schema (key, value, topic, partition, offset, timestamp,
timestampType), read in batch from a stored log or as a stream.

A stored log and a live subscription share one shape, so every downstream job takes a
DataFrame of messages and never cares where it came from. Starting positions (earliest,
per-partition offsets, a start time, committed positions) are expressed as a small table
of (topic, partition, start offset) joined to the log, which is what a subscription with
``startingOffsets`` does on a live broker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import read_table

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITION_SCHEMA = "topic string, partition int, offset bigint"


def arrival_order() -> Column:
    """Broker arrival order used by last-wins jobs: message time, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def arrival_text() -> Column:
    """:func:`arrival_order` as text that sorts the same way, for stores that compare text:
    microseconds, partition and offset with leading zeros. Times before 1970 count as 1970."""
    micros = F.greatest(F.unix_micros("timestamp"), F.lit(0))
    return F.format_string("%018d-%010d-%019d", micros, F.col("partition"), F.col("offset"))


def text_value(col: str = "value") -> Column:
    """A message body decoded as UTF-8 text, unchanged (null stays null)."""
    return F.col(col).cast("string")


def read_topics(spark: SparkSession, root: str, table: str, topics: Iterable[str] | None = None) -> DataFrame:
    """All stored messages of one topic table, optionally restricted to some topics.

    The topic filter is a plain predicate, so it is pushed into the Parquet scan."""
    df = read_table(spark, root, table)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def subscribe(spark: SparkSession, servers: str, topics: Iterable[str], starting_offsets: str = "earliest", **options) -> DataFrame:
    """A live subscription to several topics as one streaming source (needs the Kafka
    connector on the classpath). ``starting_offsets`` is ``earliest``, ``latest`` or the
    per-partition JSON that :func:`offsets_json` builds."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def start_from(messages: DataFrame, starts: DataFrame, default_earliest: bool = True) -> DataFrame:
    """Keep messages at or after their partition's start offset.

    ``starts`` holds (topic, partition, offset): one row per partition, so its size is the
    partition count, never the data. Partitions without a row start at their earliest
    offset when ``default_earliest``, else they contribute nothing.
    """
    s = starts.select(
        F.col("topic").alias("_s_topic"), F.col("partition").alias("_s_partition"), F.col("offset").alias("_s_offset")
    )
    how = "left" if default_earliest else "inner"
    joined = messages.join(
        F.broadcast(s),
        (messages["topic"] == s["_s_topic"]) & (messages["partition"] == s["_s_partition"]),
        how,
    )
    keep = F.col("_s_offset").isNull() | (F.col("offset") >= F.col("_s_offset"))
    return joined.filter(keep).drop("_s_topic", "_s_partition", "_s_offset")


def offsets_at_time(messages: DataFrame, at: Column) -> DataFrame:
    """Per topic and partition, the smallest offset whose message time is at or after ``at``.

    This is what a broker's offsets-for-times lookup answers; partitions with no such
    message have no row. The aggregate has partial (map-side) combining, and its output
    has one row per partition."""
    return (
        messages.filter(F.col("timestamp") >= at)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("offset"))
    )


def offsets_json(positions: Iterable[tuple[str, int, int]]) -> str:
    """The ``startingOffsets`` JSON for a live subscription from (topic, partition, offset)."""
    import json

    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out, sort_keys=True)


def next_positions(delivered: DataFrame) -> DataFrame:
    """Committed positions after a run: per partition, one past the largest delivered offset."""
    return delivered.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
