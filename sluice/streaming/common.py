"""Stream sources shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.sources.topics import MESSAGE_SCHEMA

READING_LINE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampType()), T.StructField("line", T.StringType())]
)
LANDING_LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())]
)


def landing_stream(spark: SparkSession, path, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, with a declared schema. A streaming
    DataFrame passed instead of a path (a live subscription from
    :func:`sluice.sources.topics.subscribe`, say) is used as it is."""
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, path, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic log in the broker's schema as a stream (the stand-in for a live
    subscription, which has the same columns)."""
    return landing_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def run(query, available_now: bool = True):
    """Wait for a started query to drain its input (for bounded runs and tests)."""
    query.awaitTermination() if available_now else query.processAllAvailable()
    return query
