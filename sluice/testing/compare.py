"""Compare a Spark result with a DuckDB result over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = (
    "device_lines", "reading_lines", "text_lines", "device_messages",
    "app_event_messages", "action_messages", "order_messages",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each stored table registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("null", 0)
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def _sort_key(row):
    return repr(tuple((k, round(v, 6)) if k == "n" and not math.isinf(v) else (k, v) for k, v in row))


def compare_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets (floats within ``rel``), else a
    short description of the first difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for a, b in zip(ln, rn):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"first differing row: {a} vs {b}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
