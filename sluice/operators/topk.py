"""Top-k reports.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k and
a merge of k rows per partition, never a full sort. A top-k per group uses ``row_number``
over the group; Spark pushes the limit into a partial window-group limit before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered from 1."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
