"""DuckDB statements of what the order jobs return, over the stored tables."""

from __future__ import annotations

# Order bodies that are JSON objects, with typed fields; money from a number or a quoted number.
ORDER_ROWS = r"""
order_bodies AS (
  SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS body FROM order_messages
),
order_valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM order_bodies),
order_objects AS (SELECT * EXCLUDE (vb), CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS obj FROM order_valid),
order_fields AS (
  SELECT topic, "partition", "offset", "timestamp", value, obj,
    json_extract_string(obj, '$.type') AS type, json_extract_string(obj, '$.orderNo') AS orderNo,
    json_extract_string(obj, '$.productName') AS productName,
    CASE WHEN json_type(obj, '$.money') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(trim(json_extract_string(obj, '$.money')) AS DOUBLE) END AS money,
    json_extract_string(obj, '$.name') AS name, json_extract_string(obj, '$.zoneCode') AS zoneCode,
    json_extract_string(obj, '$.zoneName') AS zoneName
  FROM order_objects WHERE obj IS NOT NULL
),
distinct_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM order_fields WHERE orderNo IS NOT NULL
  ) WHERE rn = 1
),
paid AS (
  SELECT orderNo, money, zoneCode, productName FROM (
    SELECT *, row_number() OVER (PARTITION BY orderNo ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM distinct_orders WHERE type = 'pay'
  ) WHERE rn = 1
),
refunded AS (SELECT DISTINCT orderNo FROM distinct_orders WHERE type = 'refund')"""

ORDER_LATEST_STATE = f"""WITH {ORDER_ROWS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY orderNo ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY orderNo) AS messages
  FROM distinct_orders
)
SELECT orderNo, type, money, zoneCode, "timestamp" AS last_time, messages FROM r WHERE rn = 1"""

ORDER_MONEY_BY_ZONE = f"""WITH {ORDER_ROWS}
SELECT p.zoneCode, count(*) AS paid_orders, sum(p.money) AS paid_money, count(r.orderNo) AS refunded_orders
FROM paid p LEFT JOIN refunded r ON p.orderNo = r.orderNo GROUP BY p.zoneCode"""

PRODUCT_REVENUE_RANK = f"""WITH {ORDER_ROWS},
per AS (SELECT zoneCode, productName, sum(money) AS paid_money FROM paid GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zoneCode ORDER BY paid_money DESC NULLS LAST, encode(productName) NULLS FIRST) AS INTEGER) AS rank
  FROM per
)
SELECT zoneCode, rank, productName, paid_money FROM ranked WHERE rank <= 3"""

ORDER_TABLE_TYPED = f"""WITH {ORDER_ROWS}
SELECT topic, "partition", "offset", type, orderNo, productName, CAST(money AS FLOAT) AS money, name, zoneCode, zoneName
FROM order_fields"""

SCORE_TOPIC_TABLE = f"""WITH {ORDER_ROWS}
SELECT json_extract_string(obj, '$.name') AS name FROM order_fields"""

ORDER_TABLE_REJECTS = f"""WITH {ORDER_ROWS}
SELECT topic, "partition", "offset", body AS value, 'not_json' AS reason FROM order_objects WHERE obj IS NULL"""

ORDER_STATUS_FUNNEL = f"""WITH {ORDER_ROWS},
per_order AS (
  SELECT orderNo,
         arg_max(zoneCode, struct_pack(ts := "timestamp", p := "partition", o := "offset")) AS zoneCode,
         max(CASE WHEN type = 'create' THEN 1 ELSE 0 END) AS c, max(CASE WHEN type = 'pay' THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN type = 'refund' THEN 1 ELSE 0 END) AS r
  FROM distinct_orders GROUP BY orderNo
)
SELECT zoneCode, count(*) AS orders, sum(c) AS created, sum(p) AS paid, sum(r) AS refunded, sum(p) / count(*) AS paid_share
FROM per_order GROUP BY zoneCode"""

SQL = {
    "order_status_funnel": ORDER_STATUS_FUNNEL,
    "order_table_rejects": ORDER_TABLE_REJECTS,
    "order_latest_state": ORDER_LATEST_STATE,
    "order_money_by_zone": ORDER_MONEY_BY_ZONE,
    "product_revenue_rank": PRODUCT_REVENUE_RANK,
    "order_table_typed": ORDER_TABLE_TYPED,
    "score_topic_table": SCORE_TOPIC_TABLE,
}
