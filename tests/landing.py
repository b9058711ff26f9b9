"""Writers of small landing folders: one Parquet file per chunk of rows, with increasing
modification times so a file stream source reads them in order."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE_ARROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])
READING_ARROW = pa.schema([("seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
LINE_ARROW = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())])

_clock = [1_600_000_000]


def write_chunks(folder, chunks, schema, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
        _clock[0] += 10
        os.utime(path, (_clock[0], _clock[0]))


def ts(seconds):
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def message(value, offset, seconds, key=None, topic="t", partition=0):
    return (None if key is None else key.encode(), None if value is None else value.encode(), topic, partition, offset, ts(seconds), 0)
