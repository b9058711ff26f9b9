"""Keyed state tables kept up to date from a stream: last wins by an explicit order.

Each micro-batch is reduced to its last row per key (a partial aggregate) and written as
that batch's version; reading the table takes, per key, the row that is last in the order
over all versions. Replaying a batch rewrites the same version, and a batch that carries
an older row for a key cannot overwrite a newer one, so the table does not depend on how
rows fall into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.latest import last_by
from sluice.sinks.keyed import compact, read_versions, write_batch


def reduce_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], count_col: str | None = None) -> DataFrame:
    cols = list(dict.fromkeys([*order, *values]))
    extra = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    return last_by(batch, keys, F.struct(*[F.col(c) for c in order]), cols, extra=extra)


def start_last_wins_table(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    count_col: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` up to date: per key the values of its last row in ``order``, and with
    ``count_col`` the number of rows seen for the key."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_batch(reduce_batch(df, keys, order, values, count_col), table, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_last_wins(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[str], count_col: str | None = None) -> DataFrame | None:
    """The current table; per-batch counts are added up over the batches."""
    versions = read_versions(spark, table)
    if versions is None:
        return None
    versions = versions.drop("batch_id")
    values = [c for c in versions.columns if c not in keys and c != count_col]
    extra = [F.sum(count_col).alias(count_col)] if count_col else []
    return last_by(versions, keys, F.struct(*[F.col(c) for c in order]), values, extra=extra)


def compact_last_wins(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[str], count_col: str | None = None) -> None:
    """Merge all batches so far into one row per key, between two runs of the stream."""
    compact(spark, table, lambda: read_last_wins(spark, table, keys, order, count_col))
