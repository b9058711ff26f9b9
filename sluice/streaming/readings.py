"""The windowed reading job as two streaming queries.

The tagging query reads new reading lines, sends unparseable lines to the quarantine, and
tags each reading on_time, late or too_late against the largest event time that arrived
before it. Within a micro-batch this uses the same running maximum as the batch job,
seeded with the maximum carried from earlier batches, so the tags do not depend on how
rows are split into batches. too_late rows go to the side output; the others go on.

The window query reads the accepted rows as a stream and keeps, per sensor and 3 s
window, the minimum temperature and the time of the last-arrived row. Its watermark is
the delay plus the allowed lateness, so a window stays open for corrections for exactly
the lateness after it fires and its state is dropped afterwards; update mode emits each
corrected result.

All outputs are written per batch ID, so a batch replayed after a failure rewrites the
same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.readings import parse_readings, valid_readings
from sluice.functions.timefmt import seconds_to_timestamp
from sluice.operators.intervals import merged_start
from sluice.operators.lateness import TOO_LATE, late_status, session_status
from sluice.operators.windows import gapped_sliding_start
from sluice.operators.latest import last_by
from sluice.operators.windows import min_and_last
from sluice.operators.sequence import bucket_of
from sluice.plans.readings import temperature_jumps
from sluice.sinks.keyed import read_all, read_latest, read_versions, write_batch, write_batch_once
from sluice.streaming.closing import CLOSED, finish, start_closing
from sluice.streaming.common import READING_LINE_SCHEMA, landing_stream

WINDOW = "3 seconds"
DELAY_S = 3
LATENESS_S = 60


def _prior_max(spark: SparkSession, state: str, batch_id: int) -> int | None:
    versions = read_versions(spark, state)
    if versions is None:
        return None
    row = versions.filter(F.col("batch_id") < batch_id).agg(F.max("m")).first()
    return None if row is None else row[0]


def tag_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: dict[str, str], status=late_status) -> None:
    """Quarantine, tag and split one micro-batch of reading lines. ``status`` decides what is
    too late: for windows, or :func:`session_status` for sessions."""
    parsed = parse_readings(batch, "line", keep=("seq", "arrived_at", "line")).persist()
    try:
        write_batch(
            parsed.filter(F.col("reject_reason").isNotNull()).select("seq", "line", F.col("reject_reason").alias("reason")),
            out["rejects"],
            batch_id,
        )
        valid = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line")
        prior = _prior_max(spark, out["state"], batch_id)
        tagged = status(valid, prior_max=prior).persist()
        write_batch(
            tagged.filter(F.col("status") == TOO_LATE).select("seq", "sensor_id", "timestamp_s", "temperature"),
            out["too_late"],
            batch_id,
        )
        write_batch_once(
            tagged.filter(F.col("status") != TOO_LATE).select(
                "seq", "sensor_id", "timestamp_s", "temperature", "status", seconds_to_timestamp(F.col("timestamp_s")).alias("event_time")
            ),
            out["accepted"],
            batch_id,
        )
        m = valid.agg(F.max("timestamp_s").alias("m")).select(F.greatest("m", F.lit(prior).cast("long")).alias("m"))
        write_batch(m, out["state"], batch_id)
        tagged.unpersist()
    finally:
        parsed.unpersist()


def outputs(base: str) -> dict[str, str]:
    names = ("rejects", "too_late", "accepted", "state", "windows", "ckpt_tag", "ckpt_windows")
    return {n: f"{base.rstrip('/')}/{n}" for n in names}


def start_tagging(spark: SparkSession, landing: str, base: str, max_files_per_trigger: int | None = 1, status=late_status) -> StreamingQuery:
    out = outputs(base)
    lines = landing_stream(spark, landing, READING_LINE_SCHEMA, max_files_per_trigger)
    return (
        lines.writeStream.option("checkpointLocation", out["ckpt_tag"])
        .foreachBatch(lambda df, batch_id: tag_batch(spark, df, batch_id, out, status))
        .trigger(availableNow=True)
        .start()
    )


def window_results(accepted: DataFrame) -> DataFrame:
    """The windowed reduce over accepted rows, with the lateness watermark."""
    return (
        accepted.withWatermark("event_time", f"{DELAY_S + LATENESS_S} seconds")
        .groupBy("sensor_id", F.window("event_time", WINDOW).alias("w"))
        .agg(*min_and_last())
        .select(
            "sensor_id",
            F.unix_seconds(F.col("w.start")).alias("window_start"),
            F.unix_seconds(F.col("w.end")).alias("window_end"),
            "min_temperature",
            "last_timestamp",
        )
    )


def start_windows(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    out = outputs(base)
    schema = "seq bigint, sensor_id string, timestamp_s bigint, temperature double, status string, event_time timestamp"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted = reader.parquet(out["accepted"])
    return (
        window_results(accepted)
        .writeStream.outputMode("update")
        .option("checkpointLocation", out["ckpt_windows"])
        .foreachBatch(lambda df, batch_id: write_batch(df, out["windows"], batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_windows(spark: SparkSession, base: str) -> DataFrame | None:
    return read_latest(spark, outputs(base)["windows"], ["sensor_id", "window_start"])


def side_output(spark: SparkSession, base: str) -> DataFrame | None:
    return read_all(spark, outputs(base)["too_late"])


def sliding_processing_windows(readings: DataFrame, size_ms: int = 3000, slide_ms: int = 5000) -> DataFrame:
    """Per sensor, the reduce in processing-time windows ``[k*slide, k*slide + size)`` of
    the arrival clock. Spark's sliding windows need slide <= size, so rows in the gaps are
    filtered out and the rest tumble by the slide; windows close as soon as the clock
    passes them (no lateness on a processing-time clock)."""

    start = gapped_sliding_start(F.unix_millis("arrived_at"), size_ms, slide_ms)
    return (
        readings.filter(start.isNotNull())
        .withWatermark("arrived_at", "0 seconds")
        .groupBy("sensor_id", F.window("arrived_at", f"{slide_ms // 1000} seconds").alias("w"))
        .agg(*min_and_last())
        .select(
            "sensor_id",
            F.col("w.start").alias("window_start"),
            (F.col("w.start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")).alias("window_end"),
            "min_temperature",
            "last_timestamp",
        )
    )


def session_windows(accepted: DataFrame, gap_s: int = 5, delay_s: int = DELAY_S) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than ``gap_s``; each session
    is emitted once, in append mode, when the watermark passes its end."""
    return (
        accepted.withWatermark("event_time", f"{delay_s} seconds")
        .groupBy("sensor_id", F.session_window("event_time", f"{gap_s} seconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("rows"), *min_and_last())
        .select(
            "sensor_id",
            F.unix_seconds(F.col("s.start")).alias("session_start"),
            F.unix_seconds(F.col("s.end")).alias("session_end"),
            "rows",
            "min_temperature",
            "last_timestamp",
        )
    )


def start_append(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(path)
    )


def start_session_tagging(spark: SparkSession, landing: str, base: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Like :func:`start_tagging`, with the lateness rule of sessions."""
    return start_tagging(spark, landing, base, max_files_per_trigger, session_status)


def start_sessions(spark: SparkSession, base: str, gap_s: int = 5, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sessions of the readings that :func:`start_session_tagging` accepted, each written to
    ``<base>/sessions`` once no acceptable reading can join it. An accepted reading can lie
    delay, gap and lateness behind the newest one. :func:`finish_sessions` closes the last ones."""
    schema = "seq bigint, sensor_id string, timestamp_s bigint, temperature double, status string, event_time timestamp"
    accepted = landing_stream(spark, outputs(base)["accepted"], schema, max_files_per_trigger)
    columns = ["sensor_id", "session_start", "session_end", "rows", "min_temperature", "last_timestamp", "last_seq", "newest"]

    def merge(batch: DataFrame, carried: DataFrame | None, batch_id: int) -> DataFrame:
        t = F.col("timestamp_s")
        rows = batch.select(
            "sensor_id", t.alias("session_start"), F.coalesce(F.try_add(t, F.lit(gap_s)), t).alias("session_end"), F.lit(1).cast("long").alias("rows"),
            F.col("temperature").alias("min_temperature"), t.alias("last_timestamp"), F.col("seq").alias("last_seq"), t.alias("newest"),
        )
        if carried is not None:
            rows = rows.unionByName(carried.select(*columns))
        newest = rows.agg(F.max("newest")).first()[0]
        # ends already hold the gap, so a session joins the next one if they touch
        placed = merged_start(rows, ["sensor_id"], "session_start", "session_end", 0, bucket_of(F.col("session_start"), 60), "start")
        latest = F.max(F.struct("last_seq", "last_timestamp"))
        merged = placed.groupBy("sensor_id", F.col("start").alias("session_start")).agg(
            F.max("session_end").alias("session_end"), F.sum("rows").alias("rows"), F.min("min_temperature").alias("min_temperature"), latest.alias("_last")
        )
        return merged.select(
            *columns[:5], "_last.last_timestamp", "_last.last_seq", F.lit(newest).cast("long").alias("newest"),
            (F.col("session_end") <= F.lit(newest).cast("long") - (DELAY_S + gap_s + LATENESS_S)).alias(CLOSED),
        )

    return start_closing(accepted, _sessions_table(base), f"{base.rstrip('/')}/ckpt_sessions", merge)


def _sessions_table(base: str) -> str:
    return f"{base.rstrip('/')}/sessions"


def finish_sessions(spark: SparkSession, base: str) -> None:
    """Write the sessions still open when the input ends. A stream that goes on merges them."""
    finish(spark, _sessions_table(base))


def emitted_sessions(spark: SparkSession, base: str) -> DataFrame | None:
    sessions = read_all(spark, _sessions_table(base))
    return None if sessions is None else sessions.drop("last_seq", "newest")


def start_jump_alerts(spark: SparkSession, landing: str, base: str, degrees: float = 5.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alerts for temperature jumps, in ``<base>/alerts``. Each micro-batch keeps every
    sensor's last reading in a table of its own, which is all that the next one reads."""
    alerts, last = f"{base.rstrip('/')}/alerts", f"{base.rstrip('/')}/last"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        columns = ["seq", "sensor_id", "timestamp_s", "temperature"]
        rows = valid_readings(batch).filter(~F.isnan("temperature")).select(*columns)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.parquet(f"{last}/batch_id={batch_id - 1}").select(*columns))
        write_batch(temperature_jumps(rows, degrees), alerts, batch_id)
        write_batch(last_by(rows, ["sensor_id"], F.col("seq"), ["seq", "timestamp_s", "temperature"]), last, batch_id)

    lines = landing_stream(spark, landing, READING_LINE_SCHEMA, max_files_per_trigger)
    return lines.writeStream.option("checkpointLocation", f"{base.rstrip('/')}/ckpt_alerts").foreachBatch(deliver).trigger(availableNow=True).start()


def start_sliding_windows(
    spark: SparkSession, landing: str, base: str, max_files_per_trigger: int | None = None, size_ms: int = 3000, slide_ms: int = 5000
) -> StreamingQuery:
    """Processing-time windows of the arrival clock, written to ``<base>/sliding`` when the clock
    passes their end. No row is late: where the clock runs backwards into a closed window, the
    corrected row replaces the earlier one. :func:`finish_sliding_windows` closes the last ones.
    Lines that do not parse go to ``<base>/sliding_rejects``."""
    table, keys = _sliding_table(base), ["sensor_id", "window_start"]
    columns = [*keys, "min_temperature", "last_timestamp", "last_seq", "clock_ms"]

    def merge(batch: DataFrame, carried: DataFrame | None, batch_id: int) -> DataFrame:
        parsed = parse_readings(batch, "line", keep=("seq", "arrived_at", "line"))
        rejects = parsed.filter(F.col("reject_reason").isNotNull())
        write_batch(rejects.select("seq", "line", F.col("reject_reason").alias("reason")), f"{table}_rejects", batch_id)
        clock = F.unix_millis("arrived_at")
        new = parsed.filter(F.col("reject_reason").isNull()).select(
            "sensor_id", gapped_sliding_start(clock, size_ms, slide_ms).alias("window_start"), F.col("temperature").alias("min_temperature"),
            F.col("timestamp_s").alias("last_timestamp"), F.col("seq").alias("last_seq"), clock.alias("clock_ms"),
        )
        times = new if carried is None else new.unionByName(carried.select(*columns))
        now = times.agg(F.max("clock_ms")).first()[0]
        rows = times.filter(F.col("window_start").isNotNull())
        written = read_versions(spark, table)
        if written is not None:
            before = written.filter(F.col("batch_id") < batch_id)
            rows = rows.unionByName(before.join(new.select(*keys).distinct(), keys, "left_semi").select(*columns))
        merged = rows.groupBy(*keys).agg(F.min("min_temperature").alias("min_temperature"), F.max(F.struct("last_seq", "last_timestamp")).alias("_last"))
        return merged.select(
            *keys, "min_temperature", "_last.last_timestamp", "_last.last_seq", F.lit(now).cast("long").alias("clock_ms"),
            (F.col("window_start") + size_ms <= F.lit(now).cast("long")).alias(CLOSED),
        )

    lines = landing_stream(spark, landing, READING_LINE_SCHEMA, max_files_per_trigger)
    return start_closing(lines, table, f"{base.rstrip('/')}/ckpt_sliding", merge)


def _sliding_table(base: str) -> str:
    return f"{base.rstrip('/')}/sliding"


def finish_sliding_windows(spark: SparkSession, base: str) -> None:
    """Write the windows still open when the input ends. A stream that goes on corrects them."""
    finish(spark, _sliding_table(base))


def emitted_sliding_windows(spark: SparkSession, base: str, size_ms: int = 3000) -> DataFrame | None:
    """The newest row of every closed window."""
    rows = read_latest(spark, _sliding_table(base), ["sensor_id", "window_start"])
    start = F.col("window_start")
    return rows if rows is None else rows.select(
        "sensor_id", F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + size_ms).alias("window_end"), "min_temperature", "last_timestamp"
    )
