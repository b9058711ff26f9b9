"""Which fields JSON messages carry, at any depth.

Field names are data here, so no schema can be declared. Each task reads its messages once and
sends on one row per field and type that it has seen.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
#: A task sends its counts on when it holds this many.
HELD_FIELDS = 200_000


def _not_json(constant: str):
    raise ValueError(constant)


def fields_of(body: bytes | None) -> Iterator[tuple[str, str]]:
    """(path, type) of every field of a JSON object, the object itself first under the empty path;
    nothing for any other body. Paths are JSON pointers. Arrays are not opened."""
    try:
        # the size of a number does not matter, and may be beyond what Python converts
        top = json.loads((body or b"").decode(), parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return
    if not isinstance(top, dict):
        return
    yield "", "object"
    open_objects = [("", top)]
    while open_objects:
        path, fields = open_objects.pop()
        for key, value in fields.items():
            # half of a surrogate pair has no UTF-8 form
            key = key.encode("utf-8", "replace").decode().replace("~", "~0").replace("/", "~1")
            yield f"{path}/{key}", TYPES[type(value)]
            if isinstance(value, dict):
                open_objects.append((f"{path}/{key}", value))


def count_fields(messages: DataFrame) -> DataFrame:
    """(topic, path, type, messages, first_seen, last_seen) over all ``messages`` (topic, value,
    timestamp). The row of the empty path counts the topic's JSON objects."""

    def run(batches):
        seen: dict[tuple, list[int]] = {}

        def flush():
            topics, paths, types = zip(*seen, strict=True) if seen else ((), (), ())
            columns = [pa.array(x, pa.string()) for x in (topics, paths, types)]
            numbers = zip(*seen.values(), strict=True) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.int64()) for x in numbers)], ["topic", "path", "type", "n", "first", "last"])
            seen.clear()

        for batch in batches:
            for topic, body, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for path, kind in fields_of(body):
                    known = seen.setdefault((topic, path, kind), [0, at, at])
                    known[0] += 1
                    known[1], known[2] = min(known[1], at), max(known[2], at)
                if len(seen) > HELD_FIELDS:
                    yield from flush()
        yield from flush()

    rows = messages.select("topic", "value", F.unix_micros("timestamp").alias("at"))
    counted = rows.mapInArrow(run, "topic string, path string, type string, n long, first long, last long")
    return counted.groupBy("topic", "path", "type").agg(
        F.sum("n").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen")
    )
