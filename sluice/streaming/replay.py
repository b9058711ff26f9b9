"""Replay of a seed table as a generated stream.

A rate source emits a counter at a configurable speed; each counter value c is joined to
the seed row numbered ``c mod k``. The seed is numbered once in line order and the join
is a stream-static equi-join on that number, so the seed is never collected to the driver
and rows come out in counter order: whatever the rate, the rows emitted before the query
stops are those with the smallest counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sequence import bucket_of, dense_index


def numbered_seed(seed: DataFrame, order: str, bucket_width: int = 1 << 20) -> DataFrame:
    return dense_index(seed, order, bucket_of(F.col(order), bucket_width), out="seed_index")


def replay_stream(spark: SparkSession, seed: DataFrame, order: str, rows_per_batch: int = 1000) -> DataFrame:
    """An endless stream of seed rows in cyclic order, ``rows_per_batch`` per micro-batch."""
    numbered = numbered_seed(seed, order).persist()
    k = numbered.count()
    counters = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
        .select(F.col("value").alias("counter"))
        .withColumn("seed_index", F.pmod(F.col("counter"), F.lit(k)))
    )
    return counters.join(numbered, "seed_index").drop("seed_index")
