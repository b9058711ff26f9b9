"""DuckDB statements of the reports over every stored topic log."""

from __future__ import annotations

ALL_MESSAGES = """
all_messages AS (
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM device_messages
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM app_event_messages
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM action_messages
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM order_messages
)"""

PARTITION_OFFSET_SUMMARY = f"""WITH {ALL_MESSAGES},
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM all_messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, min("timestamp") AS first_time,
       max("timestamp") AS last_time, count(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order
FROM p GROUP BY 1, 2"""

DUPLICATE_MESSAGE_REPORT = f"""WITH {ALL_MESSAGES},
pairs AS (
  SELECT topic, key, value, count(*) AS n, count(DISTINCT "partition") AS parts FROM all_messages GROUP BY topic, key, value
)
SELECT topic, sum(n) AS messages, count(*) AS distinct_messages, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE parts > 1) AS cross_partition
FROM pairs GROUP BY topic"""

SQL = {
    "partition_offset_summary": PARTITION_OFFSET_SUMMARY,
    "duplicate_message_report": DUPLICATE_MESSAGE_REPORT,
}
