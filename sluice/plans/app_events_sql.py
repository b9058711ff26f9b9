"""DuckDB statements of what the app event jobs return, over the stored tables."""

from __future__ import annotations

# App event messages of both topics with their checks and field texts.
APP_EVENT_ROWS = r"""
app_bodies AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS body FROM app_event_messages
  WHERE topic IN ('app-events', 'app-events-eu')
),
app_valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM app_bodies),
app_objects AS (
  SELECT * EXCLUDE (vb), CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS obj FROM app_valid
),
app_checked AS (
  SELECT *,
    CASE WHEN obj IS NULL THEN 'not_json'
         WHEN json_type(obj, '$.properties') IS NULL THEN 'missing_properties'
         WHEN json_type(obj, '$.project') IS NULL THEN 'missing_project' END AS reason,
    CAST(json_extract(obj, '$.event') AS VARCHAR) AS event_json,
    CAST(json_extract(obj, '$.properties."$app_version"') AS VARCHAR) AS version_json,
    replace(CAST(json_extract(obj, '$.project') AS VARCHAR), '"', '') AS project,
    CAST(json_extract(obj, '$.projects') AS VARCHAR) AS projects_json,
    json_extract_string(obj, '$.event') AS event_text,
    json_extract_string(obj, '$.properties."$app_version"') AS version_text,
    json_extract_string(obj, '$.distinct_id') AS distinct_id,
    CASE WHEN regexp_full_match(json_extract_string(obj, '$.time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(obj, '$.time') AS BIGINT) END AS event_ms
  FROM app_objects
),
app_accepted AS (SELECT * FROM app_checked WHERE reason IS NULL)"""

APP_EVENT_FIELDS = f"""WITH {APP_EVENT_ROWS}
SELECT topic, "partition", "offset", event_json AS event, version_json AS app_version, project, projects_json AS projects
FROM app_accepted"""

APP_EVENT_REJECTS = f"""WITH {APP_EVENT_ROWS}
SELECT topic, "partition", "offset", body AS value, reason FROM app_checked WHERE reason IS NOT NULL"""

APP_EVENTS_TO_FILES = f"""WITH {APP_EVENT_ROWS}
SELECT topic, "partition", "offset",
  '(' || coalesce(event_json, 'null') || ',' || coalesce(version_json, 'null') || ',' || coalesce(project, 'null') || ','
  || coalesce(projects_json, 'null') || ',消费的主题是：' || topic || ',分区是：' || "partition" || ',当前偏移量是：' || "offset" || ')' AS line
FROM app_accepted"""

APP_EVENT_COUNTS = f"""WITH {APP_EVENT_ROWS},
d AS (SELECT DISTINCT value, project, event_text, version_text, distinct_id FROM app_accepted)
SELECT project, event_text AS event, version_text AS app_version, count(*) AS messages, count(DISTINCT distinct_id) AS devices
FROM d GROUP BY 1, 2, 3"""

TOPICS_JSON_UNION = f"""WITH {APP_EVENT_ROWS}
SELECT topic, "partition", "offset", "timestamp", body, obj IS NOT NULL AS is_object FROM app_checked"""

TOPIC_START_AT_TIMESTAMP = f"""WITH {APP_EVENT_ROWS},
starts AS (
  SELECT topic, "partition", min("offset") AS start FROM app_bodies
  WHERE "timestamp" >= TIMESTAMPTZ '2024-05-06 12:00:00+00' GROUP BY 1, 2
)
SELECT b.topic, b."partition", b."offset", b."timestamp", b.body AS value
FROM app_bodies b JOIN starts s ON b.topic = s.topic AND b."partition" = s."partition" WHERE b."offset" >= s.start"""

TOPIC_START_AT_OFFSETS = f"""WITH {APP_EVENT_ROWS}
SELECT topic, "partition", "offset", body AS value FROM app_bodies"""

APP_EVENT_DAILY_DEVICES = f"""WITH {APP_EVENT_ROWS},
d AS (SELECT DISTINCT value, project, distinct_id, event_ms FROM app_accepted)
SELECT project, CAST(to_timestamp(floor(event_ms / 86400000) * 86400) AS DATE) AS day, count(*) AS events,
       count(DISTINCT distinct_id) AS devices
FROM d GROUP BY 1, 2"""

SQL = {
    "app_event_daily_devices": APP_EVENT_DAILY_DEVICES,
    "app_event_fields": APP_EVENT_FIELDS,
    "app_event_rejects": APP_EVENT_REJECTS,
    "app_events_to_files": APP_EVENTS_TO_FILES,
    "app_event_counts": APP_EVENT_COUNTS,
    "topics_json_union": TOPICS_JSON_UNION,
    "topic_start_at_timestamp": TOPIC_START_AT_TIMESTAMP,
    "topic_start_at_offsets": TOPIC_START_AT_OFFSETS,
}
