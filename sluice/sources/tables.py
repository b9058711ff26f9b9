"""Reading the stored input tables: landing-file lines and topic logs, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEVICE_LINES = "device_lines"
READING_LINES = "reading_lines"
TEXT_LINES = "text_lines"
DEVICE_MESSAGES = "device_messages"
APP_EVENT_MESSAGES = "app_event_messages"
ACTION_MESSAGES = "action_messages"
ORDER_MESSAGES = "order_messages"

TOPIC_TABLES = (DEVICE_MESSAGES, APP_EVENT_MESSAGES, ACTION_MESSAGES, ORDER_MESSAGES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table. Parquet keeps the scan columnar, so later projections and
    filters reach the reader as pruned columns and pushed predicates."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema
