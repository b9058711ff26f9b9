"""DuckDB statements of what the user action jobs return, over the stored tables."""

from __future__ import annotations

# Every action message with its checks: a JSON object body, the eight required fields
# present and not null, integer age and gender (bare or quoted), and a real UTC time.
ACTION_CHECKS = r"""
action_bodies AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", decode(value) AS body FROM action_messages
),
action_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM action_bodies
),
action_objects AS (
  SELECT * EXCLUDE (valid_body), coalesce(json_type(valid_body) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(valid_body) = 'OBJECT' THEN valid_body END AS obj
  FROM action_valid
),
action_fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.userid') END AS userid,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.action') END AS action,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.userinfo.name') END AS name,
    CASE WHEN is_obj THEN json_type(obj, '$.item') END AS item_type,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.item') END AS item_string,
    CASE WHEN is_obj THEN CAST(json_extract(obj, '$.item') AS VARCHAR) END AS item_json,
    CASE WHEN is_obj THEN json_type(obj, '$.userinfo.age') END AS age_type,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.userinfo.age') END AS age_text,
    CASE WHEN is_obj THEN json_type(obj, '$.userinfo.gender') END AS gender_type,
    CASE WHEN is_obj THEN json_extract_string(obj, '$.userinfo.gender') END AS gender_text,
    CASE WHEN is_obj THEN trim(json_extract_string(obj, '$.times')) END AS times_text,
    CASE WHEN is_obj THEN
      coalesce(json_type(obj, '$.userid'), 'NULL') = 'NULL' OR coalesce(json_type(obj, '$.item'), 'NULL') = 'NULL'
      OR coalesce(json_type(obj, '$.action'), 'NULL') = 'NULL' OR coalesce(json_type(obj, '$.times'), 'NULL') = 'NULL'
      OR coalesce(json_type(obj, '$.userinfo'), 'NULL') = 'NULL' OR coalesce(json_type(obj, '$.userinfo.name'), 'NULL') = 'NULL'
      OR coalesce(json_type(obj, '$.userinfo.age'), 'NULL') = 'NULL' OR coalesce(json_type(obj, '$.userinfo.gender'), 'NULL') = 'NULL'
    END AS missing
  FROM action_objects
),
action_typed AS (
  SELECT *,
    CASE WHEN age_type IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(age_text, '[+-]?[0-9]+')
         THEN TRY_CAST(age_text AS INTEGER) END AS age,
    CASE WHEN gender_type IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(gender_text, '[+-]?[0-9]+')
         THEN TRY_CAST(gender_text AS INTEGER) END AS gender,
    CASE WHEN regexp_full_match(times_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(times_text, '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM action_fields
),
action_checked AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json' WHEN missing THEN 'missing_field'
         WHEN age IS NULL OR gender IS NULL THEN 'bad_number' WHEN event_ts IS NULL THEN 'bad_time' END AS reason,
    epoch_ms(event_ts) AS ctime,
    CASE WHEN item_type = 'ARRAY' THEN replace(item_json, '"', '') ELSE item_string END AS items,
    CASE WHEN item_type = 'ARRAY' THEN CAST(from_json(item_json, '["VARCHAR"]') AS VARCHAR[]) ELSE [item_string] END AS item_list
  FROM action_typed
),
accepted AS (SELECT * FROM action_checked WHERE reason IS NULL),
distinct_accepted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn FROM accepted
  ) WHERE rn = 1
),
distinct_items AS (SELECT *, unnest(item_list) AS item FROM distinct_accepted)"""

# Accepted actions in arrival order with the watermark: the largest earlier ctime minus 3 s.
ACTION_WATERMARK = ACTION_CHECKS + r""",
with_wm AS (
  SELECT *, max(ctime) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM accepted
)"""

HOUR = "to_timestamp(floor(ctime / 3600000) * 3600)"

USER_ACTION_FLATTEN = f"""WITH {ACTION_CHECKS}
SELECT topic, "partition", "offset", userid, name, age, gender, items, action, ctime, '2024-05-07 00:00:00' AS utime
FROM accepted"""

USER_ACTION_REJECTS = f"""WITH {ACTION_CHECKS}
SELECT topic, "partition", "offset", body AS value, reason FROM action_checked WHERE reason IS NOT NULL"""

USER_ACTIONS_TO_STORE = f"""WITH {ACTION_CHECKS}
SELECT userid, name, age, gender, items, action, ctime, '2024-05-07 00:00:00' AS utime FROM accepted"""

ACTION_COUNTS_HOURLY = f"""WITH {ACTION_CHECKS}
SELECT {HOUR} AS hour_start, action, count(*) AS actions, count(DISTINCT userid) AS users
FROM distinct_accepted GROUP BY 1, 2"""

ITEM_FUNNEL = f"""WITH {ACTION_CHECKS}
SELECT item,
  count(DISTINCT userid) FILTER (WHERE action = 'view') AS viewers,
  count(DISTINCT userid) FILTER (WHERE action = 'click') AS clickers,
  count(DISTINCT userid) FILTER (WHERE action = 'cart') AS carters,
  count(DISTINCT userid) FILTER (WHERE action = 'fav') AS favers,
  count(DISTINCT userid) FILTER (WHERE action = 'buy') AS buyers
FROM distinct_items GROUP BY item"""

TOP_ITEMS_BY_BUYERS = f"""WITH {ACTION_CHECKS},
b AS (SELECT item, count(DISTINCT userid) AS buyers FROM distinct_items WHERE action = 'buy' GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY buyers DESC, encode(item)) AS INTEGER) AS rank, item, buyers
FROM b ORDER BY buyers DESC, encode(item) LIMIT 10"""

USER_DAILY_ACTIVITY = f"""WITH {ACTION_CHECKS},
d AS (SELECT *, CAST(to_timestamp(floor(ctime / 86400000) * 86400) AS DATE) AS day FROM distinct_accepted),
per AS (
  SELECT userid, day, count(*) AS actions, count(*) FILTER (WHERE action = 'buy') AS buys,
         min(ctime) AS first_ctime, max(ctime) AS last_ctime
  FROM d GROUP BY userid, day
),
it AS (SELECT userid, day, count(DISTINCT item) AS items FROM (SELECT *, unnest(item_list) AS item FROM d) GROUP BY userid, day)
SELECT per.userid, per.day, actions, coalesce(items, 0) AS items, buys, first_ctime, last_ctime
FROM per LEFT JOIN it ON per.userid = it.userid AND per.day = it.day"""

USER_SESSIONS = f"""WITH {ACTION_CHECKS},
f AS (
  SELECT *, CASE WHEN lag(ctime) OVER w IS NULL OR ctime - lag(ctime) OVER w > 1800000 THEN 1 ELSE 0 END AS ns
  FROM distinct_accepted WINDOW w AS (PARTITION BY userid ORDER BY ctime, value)
),
n AS (SELECT *, sum(ns) OVER (PARTITION BY userid ORDER BY ctime, value ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT userid, make_timestamp(min(ctime) * 1000) AS session_start, make_timestamp((max(ctime) + 1800000) * 1000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE action = 'buy') AS buys
FROM n GROUP BY userid, sid"""

BUY_TRANSITIONS = ACTION_CHECKS + r""",
buys AS (SELECT userid, ctime, item_string AS item FROM distinct_accepted WHERE action = 'buy' AND item_type <> 'ARRAY'),
pairs AS (
  SELECT userid, lag(item) OVER (PARTITION BY userid ORDER BY ctime, encode(item)) AS from_item, item AS to_item FROM buys
),
transitions AS (SELECT * FROM pairs WHERE from_item IS NOT NULL AND from_item <> to_item)"""

ITEM_TRANSITIONS = f"""WITH {BUY_TRANSITIONS}
SELECT from_item, to_item, count(*) AS transitions, count(DISTINCT userid) AS users FROM transitions GROUP BY 1, 2"""

USER_ACTION_PIVOT = f"""WITH {ACTION_CHECKS}
SELECT userid,
  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'click') AS clicks,
  count(*) FILTER (WHERE action = 'cart') AS carts, count(*) FILTER (WHERE action = 'fav') AS favs,
  count(*) FILTER (WHERE action = 'buy') AS buys,
  count(*) FILTER (WHERE action NOT IN ('view', 'click', 'cart', 'fav', 'buy')) AS other_actions,
  count(*) FILTER (WHERE action = 'buy') / count(*) AS buy_share
FROM distinct_accepted GROUP BY userid"""

ITEM_BUYS_SLIDING_HOUR = f"""WITH {ACTION_CHECKS},
w AS (
  SELECT *, unnest(range(CAST(floor(ctime / 600000) AS BIGINT) - 5, CAST(floor(ctime / 600000) AS BIGINT) + 1)) AS slot
  FROM distinct_items WHERE action = 'buy'
)
SELECT make_timestamp(slot * 600000000) AS window_start, item, count(*) AS buys, count(DISTINCT userid) AS buyers
FROM w GROUP BY slot, item"""

LATEST_USER_PROFILE = f"""WITH {ACTION_CHECKS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ctime DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM accepted
)
SELECT userid, name, age, gender, ctime AS last_ctime FROM r WHERE rn = 1"""

ACTION_LATENESS_HOURLY = f"""WITH {ACTION_WATERMARK}
SELECT {HOUR} AS hour_start, count(*) AS actions, count(*) FILTER (WHERE ctime < wm) AS late,
       coalesce(max(wm - ctime) FILTER (WHERE ctime < wm), 0) AS max_behind_ms
FROM with_wm GROUP BY 1"""

ACTION_COUNTS_PER_MINUTE_STREAM = f"""WITH {ACTION_WATERMARK}
SELECT make_timestamp(CAST(floor(ctime / 60000) AS BIGINT) * 60000000) AS window_start, action, count(*) AS actions
FROM with_wm WHERE wm IS NULL OR floor(ctime / 60000) * 60000 + 60000 > wm GROUP BY 1, 2"""

ACTION_INGEST_LAG = f"""WITH {ACTION_CHECKS},
first_seen AS (
  SELECT value, min("timestamp") AS ts FROM action_messages WHERE value IS NOT NULL GROUP BY value
),
lags AS (
  SELECT to_timestamp(floor(epoch_us(f.ts) / 3600000000) * 3600) AS hour_start,
         (epoch_us(f.ts) // 1000) - a.ctime AS lag_ms
  FROM (SELECT DISTINCT value, ctime FROM accepted) a JOIN first_seen f ON a.value = f.value
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY lag_ms) AS rn, count(*) OVER (PARTITION BY hour_start) AS n FROM lags
)
SELECT hour_start, any_value(n) AS messages,
       min(lag_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_lag_ms,
       min(lag_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_lag_ms, max(lag_ms) AS max_lag_ms
FROM numbered GROUP BY hour_start"""

ACTION_MESSAGE_DEDUP = """WITH m AS (
  SELECT topic, "partition", "offset", value, "timestamp",
         lag("timestamp") OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS prev_ts
  FROM action_messages
)
SELECT topic, "partition", "offset", decode(value) AS value FROM m
WHERE prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 600000000"""

TOPIC_RESUME_AFTER_STOP = """SELECT topic, "partition", "offset", decode(value) AS value FROM action_messages"""

SQL = {
    "user_action_rejects": USER_ACTION_REJECTS,
    "action_counts_hourly": ACTION_COUNTS_HOURLY,
    "item_funnel": ITEM_FUNNEL,
    "top_items_by_buyers": TOP_ITEMS_BY_BUYERS,
    "user_daily_activity": USER_DAILY_ACTIVITY,
    "user_sessions": USER_SESSIONS,
    "item_transitions": ITEM_TRANSITIONS,
    "user_action_pivot": USER_ACTION_PIVOT,
    "item_buys_sliding_hour": ITEM_BUYS_SLIDING_HOUR,
    "latest_user_profile": LATEST_USER_PROFILE,
    "action_lateness_hourly": ACTION_LATENESS_HOURLY,
    "action_counts_per_minute_stream": ACTION_COUNTS_PER_MINUTE_STREAM,
    "action_ingest_lag": ACTION_INGEST_LAG,
    "action_message_dedup": ACTION_MESSAGE_DEDUP,
    "topic_resume_after_stop": TOPIC_RESUME_AFTER_STOP,
}

#: Statements whose output depends on a clock; compared with the jobs run at the same fixed clock.
CLOCKED_SQL = {
    "user_action_flatten": USER_ACTION_FLATTEN,
    "user_actions_to_store": USER_ACTIONS_TO_STORE,
}
