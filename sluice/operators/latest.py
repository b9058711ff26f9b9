"""Last-wins state per key: the row that is last in a given order.

``max_by`` over a struct is a declarative aggregate with partial aggregation, so each task
keeps one candidate per key before the shuffle; a hot key costs one row per task, not its
share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_by(df: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key with ``values`` taken from the row with the largest ``order``.

    ``extra`` adds further aggregate columns (counts, first-seen times)."""
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    out = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_last"), *extra)
    return out.select(*keys, *[F.col("_last").getField(v).alias(v) for v in values], *[c for c in out.columns if c not in (*keys, "_last")])


def first_by(df: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str]) -> DataFrame:
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    out = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_first"))
    return out.select(*keys, *[F.col("_first").getField(v).alias(v) for v in values])
