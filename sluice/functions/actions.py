"""The user action rule: nested action JSON to typed user action rows.

A body is accepted when it is a JSON object with userid, item, action, times and userinfo
holding name, age and gender, none JSON null; age and gender are integers, bare or
quoted, without fraction; and times, trimmed, is a real ``yyyy-MM-dd HH:mm:ss`` in UTC.
The first failing check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.jsontext import (
    elements, evaluate_once, is_array, is_nested, is_object, marked, marked_inner, marked_texts, parse_fields, plain_text, unquote,
)
from sluice.functions.timefmt import parse_utc_datetime, utc_text

USERINFO_FIELDS = ("name", "age", "gender")

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"

INT_RE = r"^[+-]?[0-9]+\z"

ACTIONS = ("view", "click", "cart", "fav", "buy")


def _int_field(text: Column) -> Column:
    return F.when(text.rlike(INT_RE), text.try_cast("int"))


def parse_actions(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Add the user action columns and ``reject_reason`` (null when accepted).

    Columns: userid, name, age, gender, items (the item as text, or an array's elements
    joined as ``[a,b]``), item_list (the texts of the item or of the array's elements),
    item_is_array, item_is_text (a JSON string), action, ctime (epoch ms) and event_time (timestamp)."""
    body = F.col("value").cast("string")
    fields = parse_fields(body, ("userid", "action", "times"), typed=("item",), objects={"userinfo": USERINFO_FIELDS})
    # Each parse is its own column, computed once per row however often later expressions
    # use it.
    parsed = messages.select(*[F.col(c) for c in keep], F.col("value"), body.alias("_body"), fields.alias("_j"))
    j, info = F.col("_j"), F.col("_info")
    parsed = parsed.select("*", marked_inner(j, "userinfo", USERINFO_FIELDS).alias("_info"))
    own = ("userid", "item", "action", "times")
    texts = [marked(j, n) for n in own] + [marked(info, n) for n in USERINFO_FIELDS]
    parsed = parsed.select("*", marked_texts(texts, plain_text).alias("_texts"))
    plain = [j.getField(n) for n in own] + [j.getField("userinfo").getField(n) for n in USERINFO_FIELDS]
    texts = parsed.select("*", *[F.coalesce(p, F.col("_texts")[i]).alias(f"_{n}") for i, (n, p) in enumerate(zip((*own, *USERINFO_FIELDS), plain, strict=True))])
    texts = texts.select("*", parse_utc_datetime(F.trim("_times")).alias("_stamp"))
    age, gender, stamp = _int_field(F.col("_age")), _int_field(F.col("_gender")), F.col("_stamp")
    missing = F.greatest(*[F.col(f"_{n}").isNull() for n in ("userid", "item", "action", "times", *USERINFO_FIELDS)])
    reason = (
        F.when(~is_object(F.col("_body"), F.col("_j")), F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(age.isNull() | gender.isNull(), F.lit(BAD_NUMBER))
        .when(stamp.isNull(), F.lit(BAD_TIME))
    )
    item, plain_item = marked(F.col("_j"), "item"), F.col("_j").getField("item")
    array = F.coalesce(is_array(item), plain_item.startswith("["))
    out = texts.select(
        *[F.col(c) for c in keep],
        F.col("value"),
        F.col("_userid").alias("userid"),
        F.col("_name").alias("name"),
        age.alias("age"),
        gender.alias("gender"),
        F.when(array, unquote(F.col("_item"))).otherwise(F.col("_item")).alias("items"),
        F.when(array, elements(item, plain_item)).otherwise(F.array("_item")).alias("item_list"),
        array.alias("item_is_array"),
        F.coalesce(item.endswith("~"), ~is_nested(plain_item)).alias("item_is_text"),
        F.col("_action").alias("action"),
        F.unix_millis(stamp).alias("ctime"),
        stamp.alias("event_time"),
        reason.alias("reject_reason"),
    )
    return evaluate_once(out)


def accepted_actions(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    return parse_actions(messages, keep).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def distinct_accepted_actions(messages: DataFrame) -> DataFrame:
    """Accepted actions with byte-equal bodies counted once.

    Deduplication runs on the raw body before parsing, so each distinct body is parsed
    once; the shuffle is hashed on the whole body, which spreads even a hot user's
    messages across tasks."""
    distinct_values = messages.select("value").filter(F.col("value").isNotNull()).distinct()
    return accepted_actions(distinct_values, keep=())


def utime_text(clock_epoch_seconds: Column) -> Column:
    return utc_text(clock_epoch_seconds)
