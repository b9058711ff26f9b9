"""Publishing rows to a topic without a key.

With the Kafka connector on the classpath this is the ``kafka`` sink. A stored log in the
broker's schema can stand in for a topic: rows are appended with a partition and the next
offsets of that partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def publish(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def append_to_log(df: DataFrame, log_path: str, topic: str, partitions: int = 4, value_col: str = "value") -> None:
    """Append ``value_col`` to a stored topic log at ``log_path`` with null keys, spread over
    ``partitions`` partitions, each row getting the next offset of its partition."""
    spark = df.sparkSession
    rows = df.select(F.col(value_col).cast("binary").alias("value")).withColumn(
        "partition", F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), F.lit(partitions)).cast("int")
    )
    try:
        start = spark.read.parquet(log_path).filter(F.col("topic") == topic).groupBy("partition").agg(
            (F.max("offset") + 1).alias("_start")
        )
    except AnalysisException:  # no log yet: offsets start at 0
        start = None
    w = Window.partitionBy("partition").orderBy("value")
    numbered = rows.withColumn("_n", F.row_number().over(w) - 1)
    if start is not None:
        numbered = numbered.join(F.broadcast(start), "partition", "left")
    else:
        numbered = numbered.withColumn("_start", F.lit(None).cast("long"))
    out = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_n")).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(log_path)
