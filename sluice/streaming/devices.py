"""Streaming device jobs over the device topic: the append-only streaming table, the
rendered relay, files in hour buckets, the keyed SQL upsert, the hash and the index, and
the fan-out of one stream to several outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.devices import render_device, valid_devices
from sluice.functions.timefmt import utc_hour_bucket
from sluice.sinks import fan_out as fan
from sluice.sinks import jdbc, keyvalue
from sluice.sinks.files import stream_bucketed_text
from sluice.sinks.keyed import write_batch
from sluice.sinks.topics import append_to_log
from sluice.sources.topics import arrival_text
from sluice.streaming.common import topic_stream

STREAM_VIEW = "device_stream"

#: The query over the streaming device table: production rows.
PRODUCTION_STREAM_SQL = (
    "SELECT topic, partition, offset, device_id, project, is_first_day FROM device_stream WHERE project = 'production'"
)


def parsed_device_stream(messages: DataFrame) -> DataFrame:
    """Valid device rows of a message stream, with position and message time."""
    m = messages.withColumn("_text", F.col("value").cast("string"))
    return valid_devices(m, "_text", keep=("topic", "partition", "offset", "timestamp"))


def start_stream_table(spark: SparkSession, log: str, output: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Register the parsed stream as a view, query it with SQL, and append the result to
    Parquet files through the exactly-once file sink."""
    parsed_device_stream(topic_stream(spark, log, max_files_per_trigger)).createOrReplaceTempView(STREAM_VIEW)
    return (
        spark.sql(PRODUCTION_STREAM_SQL)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )


def start_foreach_batch(
    spark: SparkSession, log: str, checkpoint: str, handler: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = 1
) -> StreamingQuery:
    """Run ``handler(parsed_batch, batch_id)`` on every micro-batch of valid device rows."""
    return (
        parsed_device_stream(topic_stream(spark, log, max_files_per_trigger))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def hour_bucket_lines(devices: DataFrame, clock_epoch_s: int | None = None) -> DataFrame:
    clock = F.unix_seconds(F.current_timestamp()) if clock_epoch_s is None else F.lit(clock_epoch_s).cast("long")
    return devices.select(render_device().alias("line"), utc_hour_bucket(clock).alias("bucket"))


def start_bucketed_files(spark: SparkSession, log: str, path: str, checkpoint: str, clock_epoch_s: int | None = None) -> StreamingQuery:
    """Rendered rows appended to hour-bucket folders through the file sink."""

    rows = hour_bucket_lines(parsed_device_stream(topic_stream(spark, log, 1)), clock_epoch_s)
    return stream_bucketed_text(rows, path, checkpoint, trigger={"availableNow": True})


def jdbc_upsert_handler(url: str, table: str, properties: Mapping[str, str] | None = None, dialect: str = "merge") -> Callable[[DataFrame, int], None]:
    """Per batch: each app's last numeric platform value, merged into
    ``table(id, temp, arrived)``."""
    from sluice.plans.devices import FINITE_DECIMAL_RE

    def handle(batch: DataFrame, batch_id: int) -> None:
        trimmed = F.regexp_replace(F.col("platform_name"), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
        num = F.when(trimmed.rlike(FINITE_DECIMAL_RE), trimmed.try_cast("double"))
        rows = batch.withColumn("temp", num).filter(
            F.col("temp").isNotNull() & ~F.isnan("temp") & (F.abs("temp") != F.lit(float("inf")))
        ).withColumnRenamed("app_id", "id")
        jdbc.upsert(rows, url, table, "id", ["temp"], arrival_text(), properties, dialect, column_types="id VARCHAR(4000), arrived VARCHAR(64)")

    return handle


def hash_handler(client_factory, hash_name: str = "sensor_tmp") -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyvalue.write_hash(batch, hash_name, "platform_name", "app_id", arrival_text(), client_factory)

    return handle


def index_handler(client_factory, index: str = "sensor", doc_type: str = "test", with_ids: bool = False) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(
            F.concat_ws("-", "topic", "partition", "offset").alias("doc_id"),
            F.col("app_id").alias("id"),
            F.when(F.col("is_first_day"), F.lit("true")).otherwise(F.lit("false")).alias("temperature"),
            F.col("platform_name").alias("ts"),
        )
        keyvalue.index_documents(docs, index, ["id", "temperature", "ts"], client_factory, doc_type, "doc_id" if with_ids else None)

    return handle


def relay_handler(log_path: str, topic: str = "kafkasink") -> Callable[[DataFrame, int], None]:
    """Publish the rendered rows without a key to a stored topic log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch.select(render_device().alias("value")), log_path, topic)

    return handle


def fan_out_handler(outputs: Mapping[str, str]) -> Callable[[DataFrame, int], None]:
    """Deliver each batch's rendered rows to every labelled folder, reading the batch once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rendered = batch.select("topic", "partition", "offset", render_device().alias("line"))
        writers = {label: (lambda df, p=path: write_batch(df, p, batch_id)) for label, path in outputs.items()}
        fan.fan_out(rendered, writers)

    return handle
