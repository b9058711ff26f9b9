"""DuckDB statements of what the sensor reading jobs return, over the stored tables."""

from __future__ import annotations

# The reading rule: at least three comma fields; an integer time and a numeric,
# NaN or Infinity temperature after trimming spaces.
READING_ROWS = r"""
reading_fields AS (
  SELECT seq, arrived_at, line, string_split(line, ',') AS f FROM reading_lines
),
readings AS (
  SELECT seq, arrived_at, f[1] AS sensor_id, CAST(trim(f[2]) AS BIGINT) AS timestamp_s,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(ltrim(trim(f[3]), '+') AS DOUBLE) END AS temperature
  FROM reading_fields
  WHERE len(f) >= 3
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')
)"""

# Each reading with M, the largest time among rows that arrived before it, and its status.
READING_STATUS = READING_ROWS + r""",
with_m AS (
  SELECT *, max(timestamp_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         (timestamp_s - ((timestamp_s % 3) + 3) % 3) AS window_start
  FROM readings
),
status AS (
  SELECT *, m - 3 AS watermark,
         CASE WHEN m IS NULL OR m - 3 < window_start + 3 THEN 'on_time'
              WHEN m - 3 < window_start + 3 + 60 THEN 'late' ELSE 'too_late' END AS status
  FROM with_m
)"""

READING_LINE_PARSE = f"""WITH {READING_ROWS}
SELECT seq, arrived_at, sensor_id, timestamp_s, temperature FROM readings"""

READING_HOURLY_STATS = f"""WITH {READING_ROWS}
SELECT sensor_id, to_timestamp(floor(timestamp_s / 3600) * 3600) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE isnan(temperature)) AS nan_readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature
FROM readings GROUP BY 1, 2"""

READING_SENSOR_QUANTILES = f"""WITH {READING_ROWS},
numbered AS (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM readings WHERE NOT isnan(temperature)
)
SELECT sensor_id, any_value(n) AS readings,
       min(temperature) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(temperature) FILTER (WHERE rn * 100 >= 95 * n) AS p95
FROM numbered GROUP BY sensor_id"""

READING_SENSOR_GAPS = f"""WITH {READING_ROWS},
times AS (SELECT DISTINCT sensor_id, timestamp_s FROM readings),
gaps AS (
  SELECT sensor_id, timestamp_s, timestamp_s - lag(timestamp_s) OVER (PARTITION BY sensor_id ORDER BY timestamp_s) AS gap
  FROM times
)
SELECT sensor_id, min(timestamp_s) AS first_t, max(timestamp_s) AS last_t, count(*) AS distinct_times,
       coalesce(max(gap), 0) AS max_gap_s, count(*) FILTER (WHERE gap > 5) AS gaps_over_5s
FROM gaps GROUP BY sensor_id"""

READING_OUT_OF_ORDER = f"""WITH {READING_ROWS},
prior AS (
  SELECT sensor_id, timestamp_s,
         max(timestamp_s) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM readings
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE timestamp_s < pm) AS out_of_order,
       coalesce(max(pm - timestamp_s) FILTER (WHERE timestamp_s < pm), 0) AS max_lag_s
FROM prior GROUP BY sensor_id"""

READING_LATEST_PER_SENSOR = f"""WITH {READING_ROWS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) AS rn FROM readings)
SELECT sensor_id, seq, arrived_at, timestamp_s, temperature FROM ranked WHERE rn = 1"""

READING_WINDOW_ALL_ROWS = f"""WITH {READING_ROWS}
SELECT sensor_id, (timestamp_s - ((timestamp_s % 3) + 3) % 3) AS window_start,
       (timestamp_s - ((timestamp_s % 3) + 3) % 3) + 3 AS window_end, count(*) AS rows,
       min(temperature) AS min_temperature, arg_max(timestamp_s, seq) AS last_timestamp
FROM readings GROUP BY 1, 2"""

READING_LATE_STATUS = f"""WITH {READING_STATUS}
SELECT seq, sensor_id, timestamp_s, temperature, window_start, watermark, status FROM status"""

READING_TOO_LATE_ROWS = f"""WITH {READING_STATUS}
SELECT seq, sensor_id, timestamp_s, temperature FROM status WHERE status = 'too_late'"""

READING_WINDOW_FIRST_FIRING = f"""WITH {READING_STATUS}
SELECT sensor_id, window_start, window_start + 3 AS window_end, min(temperature) AS min_temperature,
       arg_max(timestamp_s, seq) AS last_timestamp
FROM status WHERE status = 'on_time' GROUP BY sensor_id, window_start"""

READING_WINDOW_MIN_LAST = f"""WITH {READING_STATUS}
SELECT sensor_id, window_start, window_start + 3 AS window_end, min(temperature) AS min_temperature,
       arg_max(timestamp_s, seq) AS last_timestamp
FROM status WHERE status <> 'too_late' GROUP BY sensor_id, window_start"""

READING_SLIDING_WINDOW = f"""WITH {READING_ROWS},
placed AS (
  SELECT *, epoch_us(arrived_at) AS us, CAST(floor(epoch_us(arrived_at) / 5000000) * 5000 AS BIGINT) AS start_ms FROM readings
)
SELECT sensor_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 3000) * 1000) AS window_end,
       min(temperature) AS min_temperature, arg_max(timestamp_s, seq) AS last_timestamp
FROM placed WHERE us - start_ms * 1000 < 3000000 GROUP BY sensor_id, start_ms"""

READING_SESSION_WINDOW = f"""WITH {READING_ROWS},
flagged AS (
  SELECT *, CASE WHEN timestamp_s - lag(timestamp_s) OVER w > 5 OR lag(timestamp_s) OVER w IS NULL THEN 1 ELSE 0 END AS new_session
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp_s, seq)
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY timestamp_s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT sensor_id, min(timestamp_s) AS session_start, max(timestamp_s) + 5 AS session_end, count(*) AS rows,
       min(temperature) AS min_temperature, arg_max(timestamp_s, seq) AS last_timestamp
FROM numbered GROUP BY sensor_id, sid"""

READING_LINE_REJECTS = f"""WITH {READING_ROWS}
SELECT seq, line,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(trim(f[2]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[2]) AS BIGINT) IS NULL THEN 'bad_time'
            ELSE 'bad_temperature' END AS reason
FROM reading_fields WHERE seq NOT IN (SELECT seq FROM readings)"""

SQL = {
    "reading_line_rejects": READING_LINE_REJECTS,
    "reading_line_parse": READING_LINE_PARSE,
    "reading_hourly_stats": READING_HOURLY_STATS,
    "reading_sensor_quantiles": READING_SENSOR_QUANTILES,
    "reading_sensor_gaps": READING_SENSOR_GAPS,
    "reading_out_of_order": READING_OUT_OF_ORDER,
    "reading_latest_per_sensor": READING_LATEST_PER_SENSOR,
    "reading_window_all_rows": READING_WINDOW_ALL_ROWS,
    "reading_late_status": READING_LATE_STATUS,
    "reading_too_late_rows": READING_TOO_LATE_ROWS,
    "reading_window_first_firing": READING_WINDOW_FIRST_FIRING,
    "reading_window_min_last": READING_WINDOW_MIN_LAST,
    "reading_sliding_window": READING_SLIDING_WINDOW,
    "reading_session_window": READING_SESSION_WINDOW,
}
