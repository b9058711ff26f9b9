"""Text lines appended into one folder per hour bucket.

As a stream this is the file sink with a checkpoint: each micro-batch's files are
recorded in the sink's log only when the batch commits, so readers that honour the log
see every line exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_bucketed_text(df: DataFrame, path: str, line_col: str = "line", bucket_col: str = "bucket") -> None:
    """Append ``line_col`` as text under ``path/bucket=<bucket>/``."""
    df.select(line_col, bucket_col).write.mode("append").partitionBy(bucket_col).text(path)


def stream_bucketed_text(df: DataFrame, path: str, checkpoint: str, line_col: str = "line", bucket_col: str = "bucket", trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming append of lines into hour-bucket folders under ``path``."""
    writer = (
        df.select(line_col, bucket_col)
        .writeStream.format("text")
        .partitionBy(bucket_col)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)
