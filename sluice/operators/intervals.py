"""Merging intervals that lie close together, safe for keys that hold many of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import running_max


def merged_start(df: DataFrame, keys: Sequence[str], start: str, end: str, gap: int, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the start of the merged interval that each row belongs to. Per key, an
    interval joins the ones before it unless it begins more than ``gap`` after all their ends.
    ``bucket`` must not decrease with ``start``."""
    order = [start, end]
    reached = running_max(df, end, order, bucket, keys, out="_reached")
    apart = F.col("_reached").isNull() | (F.try_subtract(F.col(start), F.col("_reached")) > gap)
    begun = reached.withColumn("_begins", F.when(apart, F.col(start))).drop("_reached")
    return running_max(begun, "_begins", order, bucket, keys, out=out, inclusive=True).drop("_begins")
