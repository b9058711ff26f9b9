"""Results that stay open until a clock passes them, kept by micro-batches.

Each batch merges its rows with the results still open, emits those that have closed, and keeps
the rest for the next batch. :func:`finish` emits what is still open when the input ends. All
tables are written per batch ID: a batch that comes again rewrites its own rows, and a stream
that goes on after :func:`finish` replaces what that emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks.keyed import last_batch, write_batch

CLOSED = "_closed"


def start_closing(
    stream: DataFrame, results: str, checkpoint: str, merge: Callable[[DataFrame, DataFrame | None, int], DataFrame]
) -> StreamingQuery:
    """``merge(batch, open results, batch ID)`` returns all results that the batch touches or
    that were open, with a boolean ``_closed``."""
    spark = stream.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        carried = spark.read.parquet(f"{results}_open/batch_id={batch_id - 1}") if batch_id else None
        merged = merge(batch, carried, batch_id).persist()
        try:
            write_batch(merged.filter(CLOSED).drop(CLOSED), results, batch_id)
            write_batch(merged.filter(~F.col(CLOSED)).drop(CLOSED), f"{results}_open", batch_id)
        finally:
            merged.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver).trigger(availableNow=True).start()


def finish(spark: SparkSession, results: str) -> None:
    """Emit the results that are still open, as the last batch."""
    last = last_batch(spark, f"{results}_open")
    if last is not None:
        write_batch(spark.read.parquet(f"{results}_open/batch_id={last}"), results, last + 1)
