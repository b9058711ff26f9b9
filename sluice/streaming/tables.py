"""Declared JSON tables over a topic stream.

A topic is declared as a named streaming view with an explicit schema; SQL over that view
is itself a stream, written in append mode. Bodies that are not JSON objects go to a
quarantine. The query's checkpoint holds the committed read positions, so a restarted
query continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.jsontext import evaluate_once, is_object, parse_object
from sluice.sinks.keyed import write_batch
from sluice.streaming.common import topic_stream


def declare_json_stream(messages: DataFrame, ddl: str, name: str) -> DataFrame:
    """Register the typed rows of a message stream as view ``name``; returns the view plus
    a ``_reject`` flag for bodies that are not JSON objects."""
    body = F.col("value").cast("string")
    staged = messages.select("topic", "partition", "offset", body.alias("_b"), parse_object(body, ddl).alias("_j"))
    fields = [f.strip().split(" ")[0].strip("`") for f in ddl.split(",")]
    typed = evaluate_once(staged).select(
        "topic", "partition", "offset", "_b", (~is_object(F.col("_b"), F.col("_j"))).alias("_reject"),
        *[F.col("_j").getField(f).alias(f) for f in fields],
    )
    typed.filter(~F.col("_reject")).drop("_b", "_reject").createOrReplaceTempView(name)
    return typed


def start_declared_table_query(
    spark: SparkSession, log: str, ddl: str, name: str, sql: str, output: str, rejects: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Run ``sql`` over the declared stream ``name`` and append its rows to ``output``;
    quarantine non-object bodies into ``rejects``."""
    typed = declare_json_stream(topic_stream(spark, log, max_files_per_trigger), ddl, name)
    result = spark.sql(sql)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    q = result.writeStream.option("checkpointLocation", checkpoint + "/rows").foreachBatch(deliver).trigger(availableNow=True).start()
    r = (
        typed.filter(F.col("_reject"))
        .select("topic", "partition", "offset", F.col("_b").alias("value"), F.lit("not_json").alias("reason"))
        .writeStream.option("checkpointLocation", checkpoint + "/rejects")
        .foreachBatch(lambda df, batch_id: write_batch(df, rejects, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    r.awaitTermination()
    return q
