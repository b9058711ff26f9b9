"""The device rule: landing lines and topic messages of app-install records to typed rows.

A line is ``device_id,app_id,app_version,platform_name,is_first_day,project``. It is cut at
every comma (quotes mean nothing, nothing is trimmed), trailing empty fields are dropped,
and it is valid with at least six fields and a fifth field of ``true`` or ``false`` in any
case. Later fields are ignored. Everything is a Column expression, so parsing stays inside
whole-stage code generation and the optimizer prunes the fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.jsontext import evaluate_once

DEVICE_FIELDS = ("device_id", "app_id", "app_version", "platform_name", "is_first_day", "project")

TOO_FEW_FIELDS = "too_few_fields"
BAD_BOOLEAN = "bad_boolean"
NULL_VALUE = "null_value"


def device_fields(text: Column) -> Column:
    """The comma-separated fields of ``text`` with trailing empty fields dropped."""
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def _field(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def device_reject_reason(text: Column) -> Column:
    """Null for a valid line, else the first rule it breaks."""
    arr = device_fields(text)
    flag = F.lower(_field(arr, 4))
    return (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(F.size(arr) < 6, F.lit(TOO_FEW_FIELDS))
        .when(~flag.isin("true", "false"), F.lit(BAD_BOOLEAN))
    )


def parse_devices(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add the six device columns and ``reject_reason`` to ``df``; ``keep`` names the input
    columns to carry along. Valid rows have a null ``reject_reason``."""
    text = F.col(text_col)
    arr = device_fields(text)
    cols = [F.col(c) for c in keep]
    cols += [
        _field(arr, 0).alias("device_id"),
        _field(arr, 1).alias("app_id"),
        _field(arr, 2).alias("app_version"),
        _field(arr, 3).alias("platform_name"),
        (F.lower(_field(arr, 4)) == F.lit("true")).alias("is_first_day"),
        _field(arr, 5).alias("project"),
        device_reject_reason(text).alias("reject_reason"),
    ]
    return evaluate_once(df.select(*cols))


def valid_devices(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Only the valid rows, without the reason column."""
    return parse_devices(df, text_col, keep).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def render_device(prefix: str = "Sensor") -> Column:
    """``Sensor(f1,...,f6)`` of the device columns, the boolean as ``true``/``false``."""
    return F.concat(
        F.lit(prefix + "("),
        F.concat_ws(
            ",",
            F.col("device_id"),
            F.col("app_id"),
            F.col("app_version"),
            F.col("platform_name"),
            F.when(F.col("is_first_day"), F.lit("true")).otherwise(F.lit("false")),
            F.col("project"),
        ),
        F.lit(")"),
    )
