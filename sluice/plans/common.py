"""Shared inputs of the jobs: each stored table read once and parsed by its rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.actions import accepted_actions, distinct_accepted_actions, parse_actions
from sluice.functions.devices import parse_devices, valid_devices
from sluice.functions.readings import parse_readings, valid_readings
from sluice.sources import tables as T
from sluice.sources.tables import read_table

MESSAGE_POSITION = ("topic", "partition", "offset")


def device_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.DEVICE_LINES)


def parsed_device_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_devices(device_lines(spark, root), "line", keep=("line_id", "line"))


def valid_device_lines(spark: SparkSession, root: str) -> DataFrame:
    return valid_devices(device_lines(spark, root), "line", keep=("line_id",))


def device_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.DEVICE_MESSAGES)


def valid_device_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = device_messages(spark, root).withColumn("_text", F.col("value").cast("string"))
    return valid_devices(msgs, "_text", keep=(*MESSAGE_POSITION, "timestamp"))


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.READING_LINES)


def parsed_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_readings(reading_lines(spark, root), "line", keep=("seq", "arrived_at", "line"))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return valid_readings(reading_lines(spark, root), "line", keep=("seq", "arrived_at"))


def action_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.ACTION_MESSAGES)


def parsed_actions(spark: SparkSession, root: str) -> DataFrame:
    return parse_actions(action_messages(spark, root))


def actions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted actions, producer retries included."""
    return accepted_actions(action_messages(spark, root))


def distinct_actions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted actions with byte-equal bodies counted once."""
    return distinct_accepted_actions(action_messages(spark, root))


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.TEXT_LINES)
