"""Committed read positions of topic consumers, stored durably as a table.

A run reads each partition from its committed position (the next offset to read; the
earliest offset when none is stored), delivers what it read, and then commits one past
the largest delivered offset per partition. The commit is a new version of the positions
table, written only after delivery, so a run that stops early is continued by the next
run without loss, and a replayed commit writes the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.keyed import last_batch, read_latest, write_batch
from sluice.sources.topics import POSITION_SCHEMA, next_positions, start_from


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The stored positions (topic, partition, offset); empty before the first commit."""
    latest = read_latest(spark, path, ["topic", "partition"])
    if latest is None:
        return spark.createDataFrame([], POSITION_SCHEMA)
    return latest.select("topic", "partition", "offset")


def read_from_committed(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    return start_from(messages, committed(spark, path))


def commit(spark: SparkSession, delivered: DataFrame, path: str) -> None:
    """Store, per partition of ``delivered``, one past its largest delivered offset."""
    positions = next_positions(delivered)
    if positions.isEmpty():
        return
    last = last_batch(spark, path)
    write_batch(positions, path, 0 if last is None else last + 1)
