"""Typed tables written once from the raw inputs, with their quarantines.

Parsing raw lines and JSON is the costly part of every report. A team that runs many
reports over the same inputs writes the typed rows once, partitioned by event day, and
points reports at them: filters on the day then prune whole folders, and only the columns
a report uses are read. Every writer here is a batch job over whole tables; rows that fail
their rule go to a quarantine table with the reason, never into the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.devices import DEVICE_FIELDS, parse_devices
from sluice.functions.timefmt import utc_day
from sluice.plans import actions, app_events, common, devices, orders, readings
from sluice.sources.landing import read_lines


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _out(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def ingest_device_lines(spark: SparkSession, root: str, out: str) -> None:
    """Typed device rows of the landing lines, and the line quarantine."""
    parsed = common.parsed_device_lines(spark, root).persist()
    try:
        write_table(parsed.filter(F.col("reject_reason").isNull()).select("line_id", *DEVICE_FIELDS), _out(out, "devices"))
        write_table(
            parsed.filter(F.col("reject_reason").isNotNull()).select("line_id", "line", F.col("reject_reason").alias("reason")),
            _out(out, "device_line_rejects"),
        )
    finally:
        parsed.unpersist()


def ingest_device_topic(spark: SparkSession, root: str, out: str) -> None:
    """Typed device rows of the device topic by message day, and the message quarantine."""
    rows = common.valid_device_messages(spark, root).withColumn("day", utc_day(F.unix_millis("timestamp")))
    write_table(rows.select(*common.MESSAGE_POSITION, "timestamp", *DEVICE_FIELDS, "day"), _out(out, "device_messages"), ("day",))
    write_table(devices.device_topic_rejects(spark, root), _out(out, "device_message_rejects"))


def ingest_readings(spark: SparkSession, root: str, out: str) -> None:
    """Typed readings by arrival day, and the reading quarantine."""
    r = readings.reading_line_parse(spark, root).withColumn("day", utc_day(F.unix_millis("arrived_at")))
    write_table(r, _out(out, "readings"), ("day",))
    write_table(readings.reading_line_rejects(spark, root), _out(out, "reading_rejects"))


def ingest_actions(spark: SparkSession, root: str, out: str) -> None:
    """Typed user actions (retries included, with position) by event day, and the
    action quarantine."""
    a = common.actions(spark, root).withColumn("day", utc_day(F.col("ctime")))
    write_table(
        a.select(*common.MESSAGE_POSITION, "timestamp", "userid", "name", "age", "gender", "items", "item_list", "item_is_array", "action", "ctime", "day"),
        _out(out, "actions"),
        ("day",),
    )
    write_table(actions.user_action_rejects(spark, root), _out(out, "action_rejects"))


def ingest_app_events(spark: SparkSession, root: str, out: str) -> None:
    write_table(app_events.app_event_fields(spark, root), _out(out, "app_events"))
    write_table(app_events.app_event_rejects(spark, root), _out(out, "app_event_rejects"))


def ingest_orders(spark: SparkSession, root: str, out: str) -> None:
    write_table(orders.order_table_typed(spark, root), _out(out, "orders"))
    write_table(orders.order_table_rejects(spark, root), _out(out, "order_rejects"))


def ingest_all(spark: SparkSession, root: str, out: str) -> None:
    """Every typed table and quarantine under ``out``."""
    for job in (ingest_device_lines, ingest_device_topic, ingest_readings, ingest_actions, ingest_app_events, ingest_orders):
        job(spark, root, out)


def ingest_device_text_files(spark: SparkSession, landing: str, out: str) -> None:
    """Typed device rows straight from landing text files, one record per line, with the
    file each line came from; lines that fail the device rule go to the quarantine."""
    lines = read_lines(spark, landing).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    parsed = parse_devices(lines, "line", keep=("file_name", "line")).persist()
    try:
        write_table(parsed.filter(F.col("reject_reason").isNull()).select("file_name", *DEVICE_FIELDS), _out(out, "devices_from_files"))
        write_table(
            parsed.filter(F.col("reject_reason").isNotNull()).select("file_name", "line", F.col("reject_reason").alias("reason")),
            _out(out, "device_file_rejects"),
        )
    finally:
        parsed.unpersist()
