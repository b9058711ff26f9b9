"""Streaming user action jobs: per-minute counts with a watermark, and retry removal with
bounded state.

The per-minute count runs as two queries. The first tags each accepted action against the
watermark on its arrival (the largest earlier event time minus 3 s, carried from batch to
batch) and drops the ones whose window has already closed, so the result does not depend
on how messages fall into micro-batches. The second counts the kept actions per window
with the same watermark in append mode, emitting each window once it closes. When the input
ends, :func:`finish_per_minute_counts` adds the windows still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.actions import accepted_actions
from sluice.operators.sequence import bucket_of, running_max
from sluice.sinks.keyed import last_batch, read_versions, write_batch, write_batch_once
from sluice.streaming.common import topic_stream

DEDUP_OUTPUT = "topic string, partition int, offset bigint, value string"
DEDUP_STATE = "last_ms long"


def _prior_max(spark: SparkSession, state: str, batch_id: int):
    versions = read_versions(spark, state)
    if versions is None:
        return None
    return versions.filter(F.col("batch_id") < batch_id).agg(F.max("m")).first()[0]


def tag_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: dict[str, str], delay_ms: int = 3000) -> None:
    """Keep the accepted actions of one micro-batch whose one-minute window ends after the
    watermark on their arrival: the largest earlier event time (carried across batches)
    minus ``delay_ms``. Arrival order is message time, partition, offset."""
    a = accepted_actions(batch, keep=("timestamp", "partition", "offset")).persist()
    try:
        prior = _prior_max(spark, out["state"], batch_id)
        bucket = bucket_of(F.unix_micros("timestamp"), 60 * 1_000_000)
        sub = bucket_of(F.unix_micros("timestamp"), 1_000_000)
        m = running_max(a, "ctime", ["timestamp", "partition", "offset"], bucket, out="_m", sub_bucket=sub)
        if prior is not None:
            m = m.withColumn("_m", F.greatest("_m", F.lit(prior).cast("long")))
        end = F.floor(F.col("ctime") / 60000) * 60000 + 60000
        kept = m.filter(F.col("_m").isNull() | (end > F.col("_m") - delay_ms))
        write_batch_once(kept.select("action", "event_time", "ctime"), out["kept"], batch_id)
        new_max = a.agg(F.max("ctime").alias("m")).select(F.greatest("m", F.lit(prior).cast("long")).alias("m"))
        write_batch(new_max, out["state"], batch_id)
    finally:
        a.unpersist()


def per_minute_counts(kept: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Kept actions per one-minute event-time window and action; in append mode each
    window is emitted once, when the watermark passes its end."""
    return (
        kept.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("actions"))
        .select(F.col("w.start").alias("window_start"), "action", "actions")
    )


def per_minute_outputs(base: str) -> dict[str, str]:
    return {n: f"{base.rstrip('/')}/{n}" for n in ("kept", "state", "counts", "ckpt_tag", "ckpt_counts")}


def start_per_minute_counts(spark: SparkSession, log: str, base: str, max_files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Run the tagging query, then the counting query, each to the end of its input."""
    out = per_minute_outputs(base)
    tag = (
        topic_stream(spark, log, max_files_per_trigger)
        .writeStream.option("checkpointLocation", out["ckpt_tag"])
        .foreachBatch(lambda df, batch_id: tag_batch(spark, df, batch_id, out))
        .trigger(availableNow=True)
        .start()
    )
    tag.awaitTermination()
    kept = spark.readStream.schema("action string, event_time timestamp, ctime bigint").parquet(out["kept"])
    counts = (
        per_minute_counts(kept)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", out["ckpt_counts"])
        .trigger(availableNow=True)
        .start(out["counts"])
    )
    counts.awaitTermination()
    return [tag, counts]


def finish_per_minute_counts(spark: SparkSession, base: str) -> None:
    """Count the windows still open when the input ends, from the actions kept for them. A stream
    that goes on emits them again, complete, and those counts win."""
    out = per_minute_outputs(base)
    newest = _prior_max(spark, out["state"], 2**31 - 1)
    if newest is None:
        return
    # every window that ended before the last watermark is out already
    first_open = (newest - 3000) // 60000 * 60000
    minute = F.timestamp_millis(F.floor(F.col("ctime") / 60000) * 60000)
    rows = read_versions(spark, out["kept"]).filter(F.col("ctime") >= first_open)
    counts = rows.groupBy(minute.alias("window_start"), "action").agg(F.count(F.lit(1)).alias("actions"))
    write_batch(counts, _open_counts(base), last_batch(spark, out["kept"]))


def _open_counts(base: str) -> str:
    return f"{base.rstrip('/')}/counts_open"


def emitted_per_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    """All counts so far: of closed windows and, after :func:`finish_per_minute_counts`, of the last ones."""
    closed = spark.read.schema("window_start timestamp, action string, actions bigint").parquet(per_minute_outputs(base)["counts"])
    last = last_batch(spark, _open_counts(base), complete=True)
    if last is None:
        return closed
    still_open = spark.read.schema(closed.schema).parquet(f"{_open_counts(base)}/batch_id={last}")
    return closed.unionByName(still_open.join(closed, ["window_start", "action"], "left_anti"))


def _dedup_group(horizon_ms: int, keep_ms: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ts_ms", "partition", "offset"], kind="stable")
        last = state.get[0] if state.exists else None
        keep = []
        for ts in pdf["ts_ms"].tolist():
            copy = last is not None and 0 <= ts - last <= horizon_ms
            keep.append(not copy)
            last = ts if last is None else max(last, ts)
        state.update((int(last),))
        state.setTimeoutTimestamp(state.getCurrentProcessingTimeMs() + keep_ms)
        out = pdf.loc[keep, ["topic", "partition", "offset", "value"]]
        if len(out):
            yield out

    return fn


def drop_retries(messages: DataFrame, horizon_s: int = 600, keep_s: int = 7200) -> DataFrame:
    """Messages that are not retries: per (key, value), a message within ``horizon_s``
    after the previous one is dropped. State per pair holds one time and expires ``keep_s``
    seconds of clock time after the pair was last seen. The watermark follows the clock of
    arrival, not the message time, so a partition that lags behind loses nothing; a retry
    that comes after the state expired is kept."""
    m = messages.select(
        F.coalesce(F.col("key"), F.lit(b"")).alias("k"),
        F.col("key").isNull().alias("k_null"),
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.unix_millis("timestamp").alias("ts_ms"),
        F.current_timestamp().alias("arrived"),
    ).withWatermark("arrived", "1 hour")
    return m.groupBy("k", "k_null", "value").applyInPandasWithState(
        _dedup_group(horizon_s * 1000, keep_s * 1000), DEDUP_OUTPUT, DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_dedup(spark: SparkSession, log: str, table: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    return (
        drop_retries(topic_stream(spark, log, max_files_per_trigger))
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def start_actions_to_store(
    spark: SparkSession,
    log: str,
    url: str,
    table: str,
    rejects: str,
    checkpoint: str,
    clock_epoch_s: int | None = None,
    properties: dict | None = None,
    max_files_per_trigger: int | None = None,
    job: str = "user_actions",
    dialect: str = "standard",
) -> StreamingQuery:
    """Flatten user actions from the topic and append them to the SQL table in its column
    order, each exactly once, quarantining rejected messages. ``job`` names the stream in the
    table's ledger of delivered batches; a new checkpoint needs a new name. Event time is ctime with a 3 s watermark; with
    several partitions the watermark follows the most advanced one, so an idle partition
    never holds it back."""
    from sluice.functions.actions import parse_actions, utime_text
    from sluice.plans.actions import STORE_COLUMNS, STORE_TYPES
    from sluice.sinks import jdbc

    clock = F.unix_seconds(F.current_timestamp()) if clock_epoch_s is None else F.lit(clock_epoch_s).cast("long")
    parsed = parse_actions(topic_stream(spark, log, max_files_per_trigger)).withColumn("utime", utime_text(clock))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(
                batch.filter(F.col("reject_reason").isNotNull()).select(
                    "topic", "partition", "offset", F.col("value").cast("string").alias("value"), F.col("reject_reason").alias("reason")
                ),
                rejects,
                batch_id,
            )
            rows = batch.filter(F.col("reject_reason").isNull())
            jdbc.append_once(rows, url, table, list(STORE_COLUMNS), job, batch_id, properties, STORE_TYPES, dialect)
        finally:
            batch.unpersist()

    watermarked = parsed.withColumn("event_time", F.coalesce(F.col("event_time"), F.col("timestamp"))).withWatermark("event_time", "3 seconds")
    return (
        watermarked.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(deliver)
        .trigger(availableNow=True)
        .start()
    )
