"""App events from both topics to hour-bucketed text files, as a stream.

One subscription covers both topics. Each micro-batch is parsed once and persisted;
accepted messages are rendered and written into hour-bucket folders of the processing
clock, rejected ones into the quarantine. Both writes go to folders named by the batch ID
and replace an earlier delivery of the same batch, so a restart neither loses nor
duplicates lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.app_events import parse_app_events, render_app_event
from sluice.functions.timefmt import utc_hour_bucket
from sluice.plans.app_events import of_project
from sluice.sinks.keyed import write_batch
from sluice.sinks.topics import publish
from sluice.sources.topics import subscribe
from sluice.streaming.common import topic_stream

APP_EVENT_TOPICS = ("app-events", "app-events-eu")


def deliver_batch(batch: DataFrame, batch_id: int, files: str, rejects: str, clock_epoch_s: int | None = None) -> None:
    clock = F.unix_seconds(F.current_timestamp()) if clock_epoch_s is None else F.lit(clock_epoch_s).cast("long")
    parsed = parse_app_events(batch, keep=("topic", "partition", "offset")).persist()
    try:
        lines = parsed.filter(F.col("reject_reason").isNull()).select(
            render_app_event().alias("line"), utc_hour_bucket(clock).alias("bucket")
        )
        lines.write.mode("overwrite").partitionBy("bucket").text(f"{files.rstrip('/')}/batch_id={int(batch_id)}")
        write_batch(
            parsed.filter(F.col("reject_reason").isNotNull()).select(
                "topic", "partition", "offset", F.col("value").cast("string").alias("value"), F.col("reject_reason").alias("reason")
            ),
            rejects,
            batch_id,
        )
    finally:
        parsed.unpersist()


def start_app_events_to_files(
    spark: SparkSession, log: str, files: str, rejects: str, checkpoint: str, clock_epoch_s: int | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    stream = topic_stream(spark, log, max_files_per_trigger).filter(F.col("topic").isin(*APP_EVENT_TOPICS))
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: deliver_batch(df, batch_id, files, rejects, clock_epoch_s))
        .trigger(availableNow=True)
        .start()
    )


def live_app_events(spark: SparkSession, servers: str, offsets: str | None = None, start_ms: int | None = None) -> DataFrame:
    """A live subscription to both topics from per-partition offsets (JSON text of
    :func:`sluice.sources.topics.offsets_json`), from a time in epoch milliseconds, or from the
    earliest message. The start counts for a query's first run only; its checkpoint decides
    afterwards."""
    if start_ms is None:
        return subscribe(spark, servers, APP_EVENT_TOPICS, offsets or "earliest")
    # partitions without a message at or after the time begin with what arrives next
    return subscribe(spark, servers, APP_EVENT_TOPICS, startingTimestamp=str(start_ms), startingOffsetsByTimestampStrategy="latest")


def start_production_relay(
    spark: SparkSession, source, checkpoint: str, deliver: Callable[[DataFrame], None], max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Relay the production events of ``source`` (a stored log or :func:`live_app_events`);
    ``deliver`` publishes one micro-batch, as :func:`to_topic` does."""
    stream = topic_stream(spark, source, max_files_per_trigger).filter(F.col("topic").isin(*APP_EVENT_TOPICS))
    return (
        of_project(stream)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: deliver(df))
        .trigger(availableNow=True)
        .start()
    )


def to_topic(servers: str, topic: str = "kafkasink") -> Callable[[DataFrame], None]:
    """Publishes rows without a key to a live topic."""
    return lambda df: publish(df, servers, topic)
