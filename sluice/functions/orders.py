"""Order JSON: ``type, orderNo, productName, money, name, zoneCode, zoneName``.

Text columns take a JSON string's decoded text; money takes a JSON number or a quoted
number, else null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.jsontext import evaluate_once, is_object, parse_object

ORDER_DDL = "type string, orderNo string, productName string, money string, name string, zoneCode string, zoneName string"
ORDER_COLUMNS = ("type", "orderNo", "productName", "money", "name", "zoneCode", "zoneName")
NOT_JSON = "not_json"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_orders(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Add the seven order columns (money as double) and ``reject_reason``."""
    body = F.col("value").cast("string")
    staged = messages.select(*[F.col(c) for c in keep], F.col("value"), body.alias("_body"), parse_object(body, ORDER_DDL).alias("_j"))
    j = F.col("_j")
    cols = [j.getField(c).alias(c) for c in ORDER_COLUMNS if c != "money"]
    money = F.trim(j.getField("money"))
    money = F.when(money.rlike(NUMBER), money.try_cast("double")).alias("money")
    reason = F.when(~is_object(F.col("_body"), j), F.lit(NOT_JSON))
    return evaluate_once(staged.select(*[F.col(c) for c in keep], F.col("value"), *cols, money, reason.alias("reject_reason")))


def accepted_orders(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Orders whose body is a JSON object with a non-null orderNo."""
    return (
        parse_orders(messages, keep)
        .filter(F.col("reject_reason").isNull() & F.col("orderNo").isNotNull())
        .drop("reject_reason")
    )
