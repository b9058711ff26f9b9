"""Window assignment and the windowed reduce of the sensor jobs.

The reduce keeps, per key and window, the minimum temperature and the event time of the
row that arrived last (the largest ``seq``), which need not be the largest event time.
Both are declarative aggregates with partial (map-side) aggregation, so a hot sensor is
combined on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_and_last(temperature: str = "temperature", time_col: str = "timestamp_s", seq: str = "seq") -> list[Column]:
    """The reduce: minimum temperature (NaN ranks above every number) and the time of the
    last-arrived row."""
    return [
        F.min(temperature).alias("min_temperature"),
        F.max_by(F.col(time_col), F.col(seq)).alias("last_timestamp"),
    ]


def tumbling_start(time_s: Column, size_s: int) -> Column:
    """Start of the epoch-aligned half-open window of ``size_s`` seconds holding ``time_s``,
    in whole numbers, so that large times stay exact."""
    return F.try_subtract(time_s, F.pmod(time_s, F.lit(size_s).cast("long")))


def tumbling_window_reduce(readings: DataFrame, size_s: int = 3, key: str = "sensor_id", with_rows: bool = False) -> DataFrame:
    """Per key and tumbling event-time window: bounds in epoch seconds and the reduce."""
    aggs = min_and_last()
    if with_rows:
        aggs = [F.count(F.lit(1)).alias("rows"), *aggs]
    out = (
        readings.withColumn("window_start", tumbling_start(F.col("timestamp_s"), size_s))
        .groupBy(key, "window_start")
        .agg(*aggs)
    )
    cols = ["rows"] if with_rows else []
    return out.select(
        key, "window_start", F.try_add(F.col("window_start"), F.lit(size_s).cast("long")).alias("window_end"), *cols, "min_temperature", "last_timestamp"
    )


def gapped_sliding_start(clock_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Window start for windows ``[k*slide, k*slide + size)`` when slide > size: the clock
    falls in at most one window, or in a gap (null)."""
    start = F.floor(clock_ms / F.lit(slide_ms)).cast("long") * F.lit(slide_ms)
    return F.when(clock_ms - start < F.lit(size_ms), start)
