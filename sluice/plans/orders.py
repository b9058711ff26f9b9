"""Order jobs over the order topic: typed table, latest state, paid money and rankings.

A paid order is an order number with a ``pay`` message; its money, zone and product come
from its last ``pay`` message in arrival order. Byte-equal bodies count once, keeping the
earliest arrival of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.jsontext import evaluate_once, is_object, marked, parse_fields, parse_object, plain_text, string_field
from sluice.functions.orders import ORDER_COLUMNS, accepted_orders, parse_orders
from sluice.operators.latest import last_by
from sluice.operators.sequence import WIDTH, bucket_of, dense_index, running_sum, with_hot_key_widths
from sluice.operators.topk import top_k_per_group
from sluice.session import stored
from sluice.sources import tables as T
from sluice.sources.tables import read_table
from sluice.sources.topics import start_from
from sluice.sources.topics import arrival_order, text_value

POSITION = ("topic", "partition", "offset")
ORDER_VIEW = "orders_topic"
SCORE_VIEW = "UserScores"

#: SQL of the declared order table.
ORDER_TABLE_SQL = (
    "SELECT topic, partition, offset, type, orderNo, productName, money, name, zoneCode, zoneName FROM orders_topic"
)
#: SQL of the declared one-column score table.
SCORE_TABLE_SQL = "SELECT * FROM UserScores"


def order_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, T.ORDER_MESSAGES)


def distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted order bodies counted once, each at its earliest arrival."""
    m = order_messages(spark, root).filter(F.col("value").isNotNull())
    first = m.groupBy("value").agg(F.min(arrival_order()).alias("_a")).select(
        "value", "_a.timestamp", "_a.partition", "_a.offset"
    )
    return accepted_orders(first, keep=("timestamp", "partition", "offset"))


def order_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per order: fields of its last message in arrival order and its distinct messages."""
    o = distinct_orders(spark, root)
    out = last_by(o, ["orderNo"], arrival_order(), ["type", "money", "zoneCode", "timestamp"], extra=[F.count(F.lit(1)).alias("messages")])
    return out.select("orderNo", "type", "money", "zoneCode", F.col("timestamp").alias("last_time"), "messages")


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per paid order: money, zone and product of its last pay message, and
    whether it was refunded."""
    o = distinct_orders(spark, root)
    pays = last_by(o.filter(F.col("type") == "pay"), ["orderNo"], arrival_order(), ["money", "zoneCode", "productName"])
    refunds = o.filter(F.col("type") == "refund").select("orderNo").distinct().withColumn("refunded", F.lit(True))
    return pays.join(refunds, "orderNo", "left").withColumn("refunded", F.coalesce("refunded", F.lit(False)))


def order_money_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: paid orders, paid money and paid orders later refunded."""
    return paid_orders(spark, root).groupBy("zoneCode").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("money").alias("paid_money"),
        F.count(F.when(F.col("refunded"), 1)).alias("refunded_orders"),
    )


def product_revenue_rank(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per zone, the ``k`` products with the most paid money, ties by product name."""
    per = paid_orders(spark, root).groupBy("zoneCode", "productName").agg(F.sum("money").alias("paid_money"))
    ranked = top_k_per_group(
        per, ["zoneCode"], k, [F.col("paid_money").desc_nulls_last(), F.col("productName").asc_nulls_first()]
    )
    return ranked.select("zoneCode", "rank", "productName", "paid_money")


def declare_order_table(spark: SparkSession, root: str, name: str = ORDER_VIEW) -> DataFrame:
    """Declare the order topic as a typed table ``name`` (money in single precision)."""
    o = parse_orders(order_messages(spark, root), keep=POSITION).filter(F.col("reject_reason").isNull())
    typed = o.select(*POSITION, *[F.col(c).cast("float").alias(c) if c == "money" else F.col(c) for c in ORDER_COLUMNS])
    typed.createOrReplaceTempView(name)
    return typed


def order_table_typed(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the declared order table."""
    declare_order_table(spark, root)
    return spark.sql(ORDER_TABLE_SQL)


def order_table_rejects(spark: SparkSession, root: str) -> DataFrame:
    o = parse_orders(order_messages(spark, root), keep=POSITION)
    return o.filter(F.col("reject_reason").isNotNull()).select(*POSITION, text_value().alias("value"), F.col("reject_reason").alias("reason"))


def declare_score_table(messages: DataFrame, name: str = SCORE_VIEW) -> DataFrame:
    """Declare a JSON topic as a one-column table (name string) for SQL."""
    body = text_value()
    j = parse_object(body, "name string")
    rows = evaluate_once(messages.select(j.alias("_j"), body.alias("_b"))).filter(is_object(F.col("_b"), F.col("_j")))
    table = rows.select(F.col("_j.name").alias("name"))
    table.createOrReplaceTempView(name)
    return table


def score_topic_table(spark: SparkSession, root: str, committed: DataFrame | None = None) -> DataFrame:
    """``select *`` over the order topic declared as a one-column JSON table, read from
    committed positions (earliest on the first run)."""

    m = order_messages(spark, root)
    if committed is not None:
        m = start_from(m, committed)
    declare_score_table(m)
    return spark.sql(SCORE_TABLE_SQL)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per zone (of each order's last message in arrival order): orders, and those created,
    paid and refunded, with the share of orders paid."""
    o = distinct_orders(spark, root)
    per_order = last_by(
        o,
        ["orderNo"],
        arrival_order(),
        ["zoneCode"],
        extra=[F.max((F.col("type") == "create").cast("int")).alias("_c"), F.max((F.col("type") == "pay").cast("int")).alias("_p"),
               F.max((F.col("type") == "refund").cast("int")).alias("_r")],
    )
    out = per_order.groupBy("zoneCode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("_c", F.lit(0))).cast("long").alias("created"),
        F.sum(F.coalesce("_p", F.lit(0))).cast("long").alias("paid"),
        F.sum(F.coalesce("_r", F.lit(0))).cast("long").alias("refunded"),
    )
    return out.withColumn("paid_share", F.col("paid") / F.col("orders"))


PAYMENT_LIMIT_S = 15 * 60


def order_facts(orders: DataFrame) -> DataFrame:
    """Per order what its payment alert depends on: its first ``create`` message, its earliest
    payment and its newest message. Facts of several batches combine by minimum and maximum."""
    created = F.when(F.col("type") == "create", F.struct("timestamp", "partition", "offset", "productName", "zoneCode"))
    return orders.groupBy("orderNo").agg(
        F.min(created).alias("created"),
        F.min(F.when(F.col("type") == "pay", F.col("timestamp"))).alias("paid_at"),
        F.max("timestamp").alias("latest"),
    )


def unpaid_orders(facts: DataFrame, clock, limit_s: int = PAYMENT_LIMIT_S) -> DataFrame:
    """Orders without a payment up to their deadline, where ``clock`` has reached it."""
    deadline = F.timestamp_micros(F.unix_micros("created.timestamp") + limit_s * 1_000_000)
    rows = facts.filter(F.col("created").isNotNull()).withColumn("deadline", deadline)
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("deadline"))
    return rows.filter(late & (F.col("deadline") <= F.lit(clock))).select(
        "orderNo", F.col("created.timestamp").alias("created_at"), "deadline", "created.productName", "created.zoneCode"
    )


def order_payment_timeouts(spark: SparkSession, root: str, limit_s: int = PAYMENT_LIMIT_S) -> DataFrame:
    """Every order that was not paid within ``limit_s`` of its creation, as of the newest
    message of any order."""
    facts = stored(order_facts(accepted_orders(order_messages(spark, root))))
    return unpaid_orders(facts, facts.select(F.max("latest")).scalar(), limit_s)


DOCUMENT_TEXTS = ("productName", "name", "zoneName")
DOCUMENT_TIMES = {"created_at": "create", "paid_at": "pay", "refunded_at": "refund"}


def _order_strings(messages: DataFrame, names: tuple[str, ...], *more: Column) -> DataFrame:
    """The ``names`` that are JSON strings, of all messages with a string orderNo."""
    body = text_value()
    parsed = messages.select("value", "timestamp", "partition", "offset", body.alias("_body"), parse_fields(body, ("money",), typed=("orderNo", *names)).alias("_j"))
    j = F.col("_j")
    rows = parsed.select(
        "value", "timestamp", "partition", "offset", is_object(F.col("_body"), j).alias("_object"),
        *[string_field(j, n).alias(n) for n in ("orderNo", *names)], *more,
    )
    return evaluate_once(rows).filter("_object and orderNo is not null").drop("_object")


def document_parts(messages: DataFrame) -> DataFrame:
    """Per order, what these messages know of its document: each text with its place in the
    arrival order, and the earliest time of each kind of message. The larger text and the
    smaller time of two parts are those of both together."""
    rows = _order_strings(messages, ("type", *DOCUMENT_TEXTS))
    place = [F.unix_micros("timestamp").alias("us"), "partition", "offset"]
    return rows.groupBy("orderNo").agg(
        *[F.max(F.when(F.col(n).isNotNull(), F.struct(*place, F.col(n).alias("text")))).alias(n) for n in DOCUMENT_TEXTS],
        *[F.min(F.when(F.col("type") == kind, F.col("timestamp"))).alias(n) for n, kind in DOCUMENT_TIMES.items()],
    )


def joined_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("orderNo").agg(*[F.max(n).alias(n) for n in DOCUMENT_TEXTS], *[F.min(n).alias(n) for n in DOCUMENT_TIMES])


def documents(parts: DataFrame) -> DataFrame:
    return parts.select("orderNo", *[F.col(n)["text"].alias(n) for n in DOCUMENT_TEXTS], *DOCUMENT_TIMES)


def order_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per order, merged from all its messages."""
    return documents(document_parts(order_messages(spark, root)))


#: A JSON number, and the size below which an amount is booked.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LARGEST_AMOUNT = 10**15
JOURNAL_BUCKET_S = 3600


def payments(messages: DataFrame) -> DataFrame:
    """Each distinct payment and refund at its first arrival, with its signed ``amount``; null
    where the message has no usable money."""
    place = arrival_order()
    first = messages.filter(F.col("value").isNotNull()).groupBy("value").agg(F.min(place).alias("_a")).select("value", "_a.*")
    j = F.col("_j")
    money = F.coalesce(plain_text(marked(j, "money")), j.getField("money")).alias("money")
    rows = _order_strings(first, ("type", "zoneCode"), money).filter(F.col("type").isin("pay", "refund"))
    small = F.abs(F.col("money").try_cast("decimal(38,18)")) < LARGEST_AMOUNT
    amount = F.when(F.col("money").rlike(JSON_NUMBER) & small, F.col("money").try_cast("decimal(18,2)"))
    return rows.withColumn("amount", F.when(F.col("type") == "pay", amount).otherwise(-amount).cast("decimal(18,2)"))


def numbered_postings(rows: DataFrame) -> DataFrame:
    """Payments numbered per zone from 1 in arrival order, with the sum of the zone's amounts so far."""
    rows = with_hot_key_widths(rows.withColumn("_us", F.unix_micros("timestamp")), ["zoneCode"], "_us", JOURNAL_BUCKET_S * 1_000_000)
    order, bucket = ["_us", "partition", "offset"], bucket_of(F.col("_us"), F.col(WIDTH))
    placed = running_sum(dense_index(rows, order, bucket, "posting", ["zoneCode"]), "amount", order, bucket, ["zoneCode"], "balance")
    return placed.withColumns({"posting": F.col("posting") + 1, "posted_at": F.col("timestamp"), "balance": F.col("balance").cast("decimal(38,2)")})


def order_payment_journal(spark: SparkSession, root: str) -> DataFrame:
    """Every payment and refund with an amount, numbered per zone in arrival order, and the
    zone's balance after it."""
    rows = payments(order_messages(spark, root)).filter(F.col("amount").isNotNull())
    rows = stored(rows.select("zoneCode", "orderNo", "type", "timestamp", "partition", "offset", "amount"))
    return numbered_postings(rows).select("zoneCode", "posting", "orderNo", "type", "posted_at", "amount", "balance")


def payment_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the journal: payments and refunds without a usable amount."""
    rows = payments(order_messages(spark, root)).filter(F.col("amount").isNull())
    return rows.select("timestamp", "partition", "offset", text_value().alias("value"))
