"""DuckDB statements of what the device jobs return, over the stored tables registered
as views of their names. Tests compare each job with its statement."""

from __future__ import annotations

# The device rule on landing lines: cut at commas, drop trailing empty fields, need six
# fields and a true/false fifth field.
DEVICE_LINE_ROWS = r"""
device_line_fields AS (
  SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM device_lines
),
valid_device_lines AS (
  SELECT line_id, f[1] AS device_id, f[2] AS app_id, f[3] AS app_version, f[4] AS platform_name,
         lower(f[5]) = 'true' AS is_first_day, f[6] AS project
  FROM device_line_fields WHERE len(f) >= 6 AND lower(f[5]) IN ('true', 'false')
)"""

# The same rule on the device topic, with each message's position and time.
DEVICE_MESSAGE_ROWS = r"""
device_message_fields AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS body,
         string_split(regexp_replace(decode(value), ',+$', ''), ',') AS f
  FROM device_messages
),
valid_device_messages AS (
  SELECT topic, "partition", "offset", "timestamp", f[1] AS device_id, f[2] AS app_id, f[3] AS app_version,
         f[4] AS platform_name, lower(f[5]) = 'true' AS is_first_day, f[6] AS project
  FROM device_message_fields WHERE body IS NOT NULL AND len(f) >= 6 AND lower(f[5]) IN ('true', 'false')
)"""

RENDER = "'Sensor(' || device_id || ',' || app_id || ',' || app_version || ',' || platform_name || ',' || CASE WHEN is_first_day THEN 'true' ELSE 'false' END || ',' || project || ')'"

DEVICE_FILE_INGEST = f"""WITH {DEVICE_LINE_ROWS}
SELECT line_id, device_id, app_id, app_version, platform_name, is_first_day, project FROM valid_device_lines"""

DEVICE_LINE_REJECTS = f"""WITH {DEVICE_LINE_ROWS}
SELECT line_id, line, CASE WHEN len(f) < 6 THEN 'too_few_fields' ELSE 'bad_boolean' END AS reason
FROM device_line_fields WHERE NOT (len(f) >= 6 AND lower(f[5]) IN ('true', 'false'))"""

APP_VERSION_ADOPTION = f"""WITH {DEVICE_LINE_ROWS},
per_app AS (SELECT app_id, count(DISTINCT device_id) AS n FROM valid_device_lines GROUP BY app_id)
SELECT v.app_id, v.app_version, count(DISTINCT v.device_id) AS devices,
       count(DISTINCT v.device_id) / any_value(p.n) AS share
FROM valid_device_lines v JOIN per_app p ON v.app_id = p.app_id
GROUP BY v.app_id, v.app_version"""

DEVICES_BY_PROJECT_PLATFORM = f"""WITH {DEVICE_LINE_ROWS}
SELECT project, platform_name, count(DISTINCT device_id) AS devices,
       count(DISTINCT CASE WHEN is_first_day THEN device_id END) AS first_day_devices
FROM valid_device_lines GROUP BY project, platform_name"""

DEVICE_FAN_OUT = f"""WITH {DEVICE_LINE_ROWS}
SELECT l.label, line_id, {RENDER} AS line
FROM valid_device_lines, (VALUES ('file'), ('console')) AS l(label)"""

DEVICE_SEED_REPLAY = f"""WITH {DEVICE_LINE_ROWS},
seed AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS i, * FROM valid_device_lines),
k AS (SELECT count(*) AS k FROM seed)
SELECT c.range AS counter, s.line_id, s.device_id, s.app_id, s.app_version, s.platform_name, s.is_first_day, s.project
FROM k, range(0, 10 * k.k) AS c JOIN seed s ON s.i = c.range % k.k"""

DEVICE_SQL_LOOKUP = f"""WITH {DEVICE_LINE_ROWS}
SELECT line_id, device_id, is_first_day, project FROM valid_device_lines
WHERE device_id = (SELECT device_id FROM valid_device_lines ORDER BY line_id LIMIT 1)"""

PRODUCTION_DEVICES_TABLE = f"""WITH {DEVICE_LINE_ROWS}
SELECT line_id, device_id, project, is_first_day FROM valid_device_lines WHERE project = 'production'"""

DEVICE_TOPIC_INGEST = f"""WITH {DEVICE_MESSAGE_ROWS}
SELECT topic, "partition", "offset", device_id, app_id, app_version, platform_name, is_first_day, project
FROM valid_device_messages"""

DEVICE_TOPIC_STRINGS = """SELECT topic, "partition", "offset", decode(value) AS value FROM device_messages WHERE topic = 'device-raw'"""

DEVICE_TOPIC_RELAY = f"""WITH {DEVICE_MESSAGE_ROWS}
SELECT topic, "partition", "offset", {RENDER} AS value FROM valid_device_messages"""

DEVICE_INDEX_APPEND = f"""WITH {DEVICE_MESSAGE_ROWS}
SELECT topic, "partition", "offset", app_id AS id, CASE WHEN is_first_day THEN 'true' ELSE 'false' END AS temperature,
       platform_name AS ts
FROM valid_device_messages"""

PLATFORM_TEMP_UPSERT = rf"""WITH {DEVICE_MESSAGE_ROWS},
numbers AS (
  SELECT *, regexp_replace(platform_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM valid_device_messages
),
kept AS (
  SELECT *, CAST(p AS DOUBLE) AS temp FROM numbers
  WHERE regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(CAST(p AS DOUBLE))
),
ranked AS (
  SELECT app_id, temp, row_number() OVER (PARTITION BY app_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM kept
)
SELECT app_id AS id, temp FROM ranked WHERE rn = 1"""

PLATFORM_HASH_WRITE = f"""WITH {DEVICE_MESSAGE_ROWS},
ranked AS (
  SELECT platform_name, app_id,
         row_number() OVER (PARTITION BY platform_name ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM valid_device_messages
)
SELECT platform_name AS field, app_id AS value FROM ranked WHERE rn = 1"""

DEVICE_LATEST_STATE = f"""WITH {DEVICE_MESSAGE_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY device_id) AS messages
  FROM valid_device_messages
)
SELECT device_id, app_id, app_version, platform_name, is_first_day, project, "timestamp" AS last_seen, messages
FROM ranked WHERE rn = 1"""

NEW_DEVICES_HOURLY = f"""WITH {DEVICE_MESSAGE_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", "partition", "offset") AS rn
  FROM valid_device_messages
)
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start, app_id, count(*) AS new_devices
FROM ranked WHERE rn = 1 GROUP BY 1, 2"""

DEVICE_STREAM_TABLE_APPEND = f"""WITH {DEVICE_MESSAGE_ROWS}
SELECT topic, "partition", "offset", device_id, project, is_first_day FROM valid_device_messages WHERE project = 'production'"""

DEVICE_TOPIC_REJECTS = f"""WITH {DEVICE_MESSAGE_ROWS}
SELECT topic, "partition", "offset", body AS value,
       CASE WHEN body IS NULL THEN 'null_value' WHEN len(f) < 6 THEN 'too_few_fields' ELSE 'bad_boolean' END AS reason
FROM device_message_fields WHERE body IS NULL OR NOT (len(f) >= 6 AND lower(f[5]) IN ('true', 'false'))"""

SQL = {
    "device_topic_rejects": DEVICE_TOPIC_REJECTS,
    "production_devices_sql": PRODUCTION_DEVICES_TABLE,
    "device_file_ingest": DEVICE_FILE_INGEST,
    "device_line_rejects": DEVICE_LINE_REJECTS,
    "app_version_adoption": APP_VERSION_ADOPTION,
    "devices_by_project_platform": DEVICES_BY_PROJECT_PLATFORM,
    "device_fan_out": DEVICE_FAN_OUT,
    "device_seed_replay": DEVICE_SEED_REPLAY,
    "device_sql_lookup": DEVICE_SQL_LOOKUP,
    "production_devices_table": PRODUCTION_DEVICES_TABLE,
    "device_topic_ingest": DEVICE_TOPIC_INGEST,
    "device_topic_strings": DEVICE_TOPIC_STRINGS,
    "device_topic_relay": DEVICE_TOPIC_RELAY,
    "device_index_append": DEVICE_INDEX_APPEND,
    "platform_temp_upsert": PLATFORM_TEMP_UPSERT,
    "platform_hash_write": PLATFORM_HASH_WRITE,
    "device_latest_state": DEVICE_LATEST_STATE,
    "new_devices_hourly": NEW_DEVICES_HOURLY,
    "device_stream_table_append": DEVICE_STREAM_TABLE_APPEND,
}
