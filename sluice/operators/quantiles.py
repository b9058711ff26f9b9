"""Per-group quantiles, exact (nearest rank) and approximate.

The exact form counts rows per (group, value) first, a partial aggregate that collapses
repeated values on each task, and then runs a cumulative count over the distinct values
of each group, optionally in value ranges. Memory and task size follow the number of
distinct values of a group (or of one range), not its rows, so a hot sensor or a busy
hour costs little more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(
    df: DataFrame, key: str, value: str, percents: Sequence[int], names: Sequence[str], value_range: Column | None = None
) -> DataFrame:
    """Per ``key``: ``readings`` (n) and, for each percent q, the smallest value v with at
    least q% of the group's values at or below v. Rows with a null value are ignored.

    Rows are first counted per (key, value). Without ``value_range`` a cumulative count
    then runs over each group's distinct values. ``value_range`` (for example
    ``shiftright(value, 16)`` for integers) cuts a group's values into ordered ranges: the
    cumulative count runs inside each (key, range), and a prefix over the ranges of the
    key, a small table, is added; no task then holds more than one range of one group."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    if value_range is None:
        cum_w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.select(
            key, value, F.sum("_c").over(cum_w).alias("_cum"), F.sum("_c").over(Window.partitionBy(key)).alias("_n")
        )
    else:
        counts = counts.withColumn("_range", value_range)
        local_w = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = counts.withColumn("_lcum", F.sum("_c").over(local_w))
        by_range = Window.partitionBy(key).orderBy("_range")
        ranges = (
            local.groupBy(key, "_range")
            .agg(F.sum("_c").alias("_rc"))
            .select(
                key,
                "_range",
                F.coalesce(F.sum("_rc").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_prior"),
                F.sum("_rc").over(Window.partitionBy(key)).alias("_n"),
            )
        )
        ranked = local.join(ranges, [key, "_range"]).select(key, value, (F.col("_prior") + F.col("_lcum")).alias("_cum"), "_n")
    aggs = [F.max("_n").alias("readings")]
    for q, name in zip(percents, names):
        hit = F.col("_cum") * F.lit(100) >= F.col("_n") * F.lit(q)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(key).agg(*aggs)


def approx_quantiles(df: DataFrame, key: str, value: str, fractions: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per ``key``: exact ``readings`` and approximate quantiles from a mergeable sketch
    (``percentile_approx``); each answer is a value of the group with rank error at most
    about 1/accuracy of the group."""
    arr = F.percentile_approx(value, list(fractions), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("readings"), arr.alias("_q"))
    return out.select(key, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
