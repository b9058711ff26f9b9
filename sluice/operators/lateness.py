"""Late data for tumbling event-time windows, decided row by row in arrival order.

With ``M`` the largest event time among rows that arrived earlier (any key), ``D`` the
watermark delay and ``L`` the allowed lateness, a row whose window ends at ``E`` is
``on_time`` when there is no earlier row or ``M - D < E``, ``late`` when
``E <= M - D < E + L`` (its window has fired and is corrected), and ``too_late`` otherwise
(side output only).

``M`` is a running maximum over the whole table in arrival order. It is computed by
:func:`sluice.operators.sequence.running_max` over buckets of the arrival clock, so no
task ever holds more than one bucket of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import bucket_of, running_max
from sluice.operators.windows import tumbling_start

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def late_status(
    readings: DataFrame,
    size_s: int = 3,
    delay_s: int = 3,
    lateness_s: int = 60,
    arrival_bucket: Column | None = None,
    bucket_seconds: int = 10,
    prior_max: int | None = None,
    seq_chunk: int = 1 << 24,
) -> DataFrame:
    """Add window_start, watermark (``M - D``, null for the first row) and status.

    ``arrival_bucket`` must not decrease with ``seq``; by default it is ``arrived_at`` cut
    into ``bucket_seconds`` buckets. ``prior_max`` is the largest event time of rows that
    arrived before all of ``readings`` (the state carried between micro-batches). Inside an
    arrival bucket rows are cut further into ``seq_chunk`` ranges of ``seq``, so a burst of
    arrivals within one bucket is still spread over many tasks."""
    with_m = _largest_before(readings, arrival_bucket, bucket_seconds, prior_max, seq_chunk)
    start = tumbling_start(F.col("timestamp_s"), size_s)
    end = F.try_add(start, F.lit(size_s).cast("long"))
    wm = F.try_subtract(F.col("_m"), F.lit(delay_s).cast("long"))
    return with_m.select("*", start.alias("window_start"), wm.alias("watermark"), _status(wm, end, lateness_s).alias("status")).drop("_m")


def session_status(
    readings: DataFrame,
    gap_s: int = 5,
    delay_s: int = 3,
    lateness_s: int = 60,
    arrival_bucket: Column | None = None,
    bucket_seconds: int = 10,
    prior_max: int | None = None,
    seq_chunk: int = 1 << 24,
) -> DataFrame:
    """Add watermark and status for sessions: a row's own session would end ``gap_s`` after it.
    The other arguments are those of :func:`late_status`."""
    with_m = _largest_before(readings, arrival_bucket, bucket_seconds, prior_max, seq_chunk)
    end = F.try_add(F.col("timestamp_s"), F.lit(gap_s).cast("long"))
    wm = F.try_subtract(F.col("_m"), F.lit(delay_s).cast("long"))
    return with_m.select("*", wm.alias("watermark"), _status(wm, end, lateness_s).alias("status")).drop("_m")


def _largest_before(readings: DataFrame, arrival_bucket: Column | None, bucket_seconds: int, prior_max: int | None, seq_chunk: int) -> DataFrame:
    """Add ``_m``, the largest event time that arrived earlier."""
    if arrival_bucket is None:
        arrival_bucket = bucket_of(F.unix_micros(F.col("arrived_at")), bucket_seconds * 1_000_000)
    with_m = running_max(
        readings, "timestamp_s", ["seq"], arrival_bucket, keys=(), out="_m", sub_bucket=bucket_of(F.col("seq"), seq_chunk)
    )
    return with_m if prior_max is None else with_m.withColumn("_m", F.greatest(F.col("_m"), F.lit(prior_max).cast("long")))


def _status(watermark: Column, end: Column, lateness_s: int) -> Column:
    # a sum past the largest or smallest long is null: such an end lies after every watermark,
    # and such a watermark before every end
    closes = F.try_add(end, F.lit(lateness_s).cast("long"))
    return (
        F.when(watermark.isNull() | end.isNull() | (watermark < end), F.lit(ON_TIME))
        .when(closes.isNull() | (watermark < closes), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )
