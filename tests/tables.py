"""Builders of small input tables in the stored tables' schemas, for hand-written rows."""

import datetime as dt
import os

MESSAGE_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def write(spark, root, name, rows, ddl):
    path = os.path.join(root, f"{name}.parquet")
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def lines(spark, root, name, texts):
    rows = [(i, "landing/part-0.txt", t) for i, t in enumerate(texts)]
    return write(spark, root, name, rows, "line_id bigint, file_name string, line string")


def readings(spark, root, rows):
    """``rows`` of (seq, arrived_at epoch seconds, line)."""
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    out = [(s, base + dt.timedelta(seconds=a), line) for s, a, line in rows]
    return write(spark, root, "reading_lines", out, "seq bigint, arrived_at timestamp, line string")


def messages(spark, root, name, rows):
    """``rows`` of (key, value text, topic, partition, offset, epoch seconds)."""
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    out = [
        (None if k is None else k.encode(), None if v is None else v.encode("utf-8"), t, p, o, base + dt.timedelta(seconds=ts), 0)
        for k, v, t, p, o, ts in rows
    ]
    return write(spark, root, name, out, MESSAGE_DDL)
