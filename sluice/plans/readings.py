"""Sensor reading jobs: parse, per-sensor statistics, and the windowed reduce with late data.

Every job reads ``reading_lines`` (seq, arrived_at, line) and applies the reading rule.
``seq`` is the arrival order and ``arrived_at`` never decreases with it, so arrival-time
buckets split any order-dependent work into parallel pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import floor_to, seconds_to_timestamp
from sluice.operators.lateness import ON_TIME, TOO_LATE, late_status, session_status
from sluice.operators.quantiles import approx_quantiles, nearest_rank_quantiles
from sluice.operators.sequence import WIDTH, bucket_of, gap_sessions, previous_row, running_max, with_hot_key_widths
from sluice.operators.windows import gapped_sliding_start, min_and_last, tumbling_window_reduce
from sluice.plans import common

WINDOW_S = 3
DELAY_S = 3
LATENESS_S = 60
SESSION_GAP_S = 5
SLIDE_SIZE_MS = 3000
SLIDE_EVERY_MS = 5000

#: Width of arrival-time buckets (seconds) for order-dependent work.
ARRIVAL_BUCKET_S = 60
#: Width of event-time buckets (seconds) for per-sensor ordered work.
EVENT_BUCKET_S = 60


def _arrival_bucket():
    return bucket_of(F.unix_micros(F.col("arrived_at")), ARRIVAL_BUCKET_S * 1_000_000)


def reading_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every valid line."""
    return common.readings(spark, root).select("seq", "arrived_at", "sensor_id", "timestamp_s", "temperature")


def reading_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the reading parse: seq, line and reason."""
    return (
        common.parsed_reading_lines(spark, root)
        .filter(F.col("reject_reason").isNotNull())
        .select("seq", "line", F.col("reject_reason").alias("reason"))
    )


def reading_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and event hour: count, NaN count, and min, max and mean of the numbers."""
    r = common.readings(spark, root)
    num = F.when(~F.isnan("temperature"), F.col("temperature"))
    return r.groupBy("sensor_id", floor_to(seconds_to_timestamp(F.col("timestamp_s")), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.isnan("temperature"), 1)).alias("nan_readings"),
        F.min(num).alias("min_temperature"),
        F.max(num).alias("max_temperature"),
        F.avg(num).alias("avg_temperature"),
    )


def _numbers(spark: SparkSession, root: str) -> DataFrame:
    r = common.readings(spark, root)
    return r.filter(~F.isnan("temperature")).select("sensor_id", "temperature")


def reading_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 95th percentile per sensor."""
    return nearest_rank_quantiles(_numbers(spark, root), "sensor_id", "temperature", [50, 95], ["p50", "p95"])


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 95th percentile per sensor, exact reading counts."""
    return approx_quantiles(_numbers(spark, root), "sensor_id", "temperature", [0.5, 0.95], ["p50", "p95"])


def reading_sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: time span, distinct times, the longest silence and silences over 5 s."""
    times = common.readings(spark, root).select("sensor_id", "timestamp_s").distinct()
    times = with_hot_key_widths(times, ["sensor_id"], "timestamp_s", EVENT_BUCKET_S)
    with_prev = previous_row(times, ["sensor_id"], ["timestamp_s"], ["timestamp_s"], bucket_of(F.col("timestamp_s"), F.col(WIDTH)))
    gap = F.try_subtract(F.col("timestamp_s"), F.col("prev_timestamp_s"))
    return with_prev.groupBy("sensor_id").agg(
        F.min("timestamp_s").alias("first_t"),
        F.max("timestamp_s").alias("last_t"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("max_gap_s"),
        F.count(F.when(gap > SESSION_GAP_S, 1)).alias("gaps_over_5s"),
    )


def reading_out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, those behind the sensor's largest earlier time, and the
    largest such lag."""
    r = common.readings(spark, root).select("seq", "sensor_id", "timestamp_s", F.unix_micros("arrived_at").alias("_arr"))
    r = with_hot_key_widths(r, ["sensor_id"], "_arr", ARRIVAL_BUCKET_S * 1_000_000)
    with_max = running_max(
        r, "timestamp_s", ["seq"], bucket_of(F.col("_arr"), F.col(WIDTH)), keys=["sensor_id"], out="_prior",
        sub_bucket=bucket_of(F.col("seq"), 1 << 24),
    )
    lag = F.try_subtract(F.col("_prior"), F.col("timestamp_s"))
    late = lag > 0
    return with_max.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("long").alias("max_lag_s"),
    )


def reading_latest_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, its most recently arrived reading (largest seq)."""
    r = common.readings(spark, root)
    packed = F.struct("seq", "arrived_at", "timestamp_s", "temperature")
    return (
        r.groupBy("sensor_id")
        .agg(F.max_by(packed, F.col("seq")).alias("_l"))
        .select("sensor_id", "_l.seq", "_l.arrived_at", "_l.timestamp_s", "_l.temperature")
    )


def reading_window_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 3 s window over all rows: rows, minimum and last-arrived time."""
    return tumbling_window_reduce(common.readings(spark, root), WINDOW_S, with_rows=True)


def readings_with_status(spark: SparkSession, root: str) -> DataFrame:
    r = common.readings(spark, root)
    return late_status(r, WINDOW_S, DELAY_S, LATENESS_S, arrival_bucket=_arrival_bucket())


def reading_late_status(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged on_time, late or too_late for its window."""
    return readings_with_status(spark, root).select(
        "seq", "sensor_id", "timestamp_s", "temperature", "window_start", "watermark", "status"
    )


def reading_too_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The side output: readings that arrive after their window's lateness has run out."""
    return (
        readings_with_status(spark, root)
        .filter(F.col("status") == TOO_LATE)
        .select("seq", "sensor_id", "timestamp_s", "temperature")
    )


def reading_window_first_firing(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and window, the first firing: the reduce over on-time rows only."""
    r = readings_with_status(spark, root).filter(F.col("status") == ON_TIME)
    return tumbling_window_reduce(r, WINDOW_S)


def reading_window_min_last(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and window, the final corrected result: the reduce over on-time and
    late rows; too-late rows are set aside."""
    r = readings_with_status(spark, root).filter(F.col("status") != TOO_LATE)
    return tumbling_window_reduce(r, WINDOW_S)


def reading_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the reduce in 3 s processing-time windows starting every 5 s (arrival
    clock); rows in the gaps belong to no window."""
    r = common.readings(spark, root)
    start = gapped_sliding_start(F.unix_millis(F.col("arrived_at")), SLIDE_SIZE_MS, SLIDE_EVERY_MS)
    return (
        r.withColumn("_start_ms", start)
        .filter(F.col("_start_ms").isNotNull())
        .groupBy("sensor_id", "_start_ms")
        .agg(*min_and_last())
        .select(
            "sensor_id",
            F.timestamp_millis("_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("_start_ms") + SLIDE_SIZE_MS).alias("window_end"),
            "min_temperature",
            "last_timestamp",
        )
    )


def reading_session_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than 5 s."""
    r = common.readings(spark, root).select("seq", "sensor_id", "timestamp_s", "temperature")
    return _sessions(r)


JUMP_DEGREES = 5.0


def temperature_jumps(r: DataFrame, degrees: float = JUMP_DEGREES) -> DataFrame:
    """Readings that differ by more than ``degrees`` from the sensor's reading before, in
    arrival order. NaN readings are passed over."""
    r = r.filter(~F.isnan("temperature"))
    r = with_hot_key_widths(r.select("seq", "sensor_id", "timestamp_s", "temperature"), ["sensor_id"], "seq", 1 << 20)
    steps = previous_row(r, ["sensor_id"], ["seq"], ["temperature"], bucket_of(F.col("seq"), F.col(WIDTH)))
    jump = F.abs(F.col("temperature") - F.col("prev_temperature"))
    # the difference of two equal infinities is NaN, which Spark ranks above every number
    return steps.filter(F.col("prev_exists") & ~F.isnan(jump) & (jump > degrees)).select(
        "seq", "sensor_id", "timestamp_s", F.col("prev_temperature").alias("previous_temperature"), "temperature"
    )


def reading_jump_alerts(spark: SparkSession, root: str, degrees: float = JUMP_DEGREES) -> DataFrame:
    """Every jump of a sensor's temperature over all stored readings."""
    return temperature_jumps(common.readings(spark, root), degrees)


def _sessions(r: DataFrame) -> DataFrame:
    r = with_hot_key_widths(r, ["sensor_id"], "timestamp_s", EVENT_BUCKET_S)
    s = gap_sessions(r, ["sensor_id"], "timestamp_s", SESSION_GAP_S, bucket_of(F.col("timestamp_s"), F.col(WIDTH)), tiebreak=["seq"])
    return s.groupBy("sensor_id", "session_start").agg(
        F.try_add(F.max("timestamp_s"), F.lit(SESSION_GAP_S).cast("long")).alias("session_end"),
        F.count(F.lit(1)).alias("rows"),
        *min_and_last(),
    ).select("sensor_id", "session_start", "session_end", "rows", "min_temperature", "last_timestamp")


def reading_session_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final result of the session stream: sessions of the readings that arrived before their
    own session could have closed for good (gap, delay and allowed lateness)."""
    r = session_status(common.readings(spark, root), SESSION_GAP_S, DELAY_S, LATENESS_S, arrival_bucket=_arrival_bucket())
    return _sessions(r.filter(F.col("status") != TOO_LATE).select("seq", "sensor_id", "timestamp_s", "temperature"))


def reading_regular_series(spark: SparkSession, root: str, step_s: int = 10, hold_s: int = 60) -> DataFrame:
    """All sensors on one grid of times: at each multiple of ``step_s``, a sensor's latest
    reading at or before it, if that is less than ``hold_s`` old.

    Of the readings between two grid times only the latest can ever show, so each sensor is
    thinned out to one per step before these are spread over the times they hold for."""
    t, wait = F.col("timestamp_s"), F.pmod(step_s - F.pmod(F.col("timestamp_s"), F.lit(step_s)), F.lit(step_s))
    rows = common.readings(spark, root).filter(~F.isnan("temperature")).select("sensor_id", F.try_add(t, wait).alias("grid_s"), F.struct(t, "seq", "temperature").alias("r"))
    thinned = rows.filter("grid_s is not null").groupBy("sensor_id", "grid_s").agg(F.max("r").alias("r"))
    later = F.explode(F.sequence(F.lit(0), F.lit(hold_s), F.lit(step_s)))
    held = thinned.select("sensor_id", "r", "grid_s", later.alias("_later")).select("sensor_id", "r", F.try_add("grid_s", F.col("_later").cast("long")).alias("grid_s"))
    held = held.filter(F.col("grid_s") - F.col("r.timestamp_s") < hold_s)
    return held.groupBy("sensor_id", "grid_s").agg(F.max("r").alias("r")).select("sensor_id", "grid_s", "r.timestamp_s", "r.temperature")
