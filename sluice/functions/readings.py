"""The reading rule: ``sensor_id,epoch_seconds,temperature`` lines to typed readings.

The line is cut at commas with no quoting; at least three fields, extras ignored. The
sensor ID is field 1 as is; field 2, trimmed of spaces, is a 64-bit integer with an
optional sign; field 3, trimmed, is a decimal number, ``NaN`` or ``Infinity`` with an
optional sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_RE = r"^[+-]?[0-9]+\z"
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_TEMPERATURE = "bad_temperature"


def _parts(line: Column):
    arr = F.split(line, ",", -1)
    t_text = F.trim(F.get(arr, 1))
    temp_text = F.trim(F.get(arr, 2))
    return arr, t_text, temp_text


def _temperature(temp_text: Column) -> Column:
    unsigned = F.regexp_replace(temp_text, r"^\+", "")
    return F.when(temp_text.rlike(r"^[+-]?NaN\z"), F.lit(float("nan"))).otherwise(unsigned.try_cast("double"))


def parse_readings(df: DataFrame, line_col: str = "line", keep=("seq", "arrived_at")) -> DataFrame:
    """Add sensor_id, timestamp_s, temperature and reject_reason (null when valid)."""
    line = F.col(line_col)
    arr, t_text, temp_text = _parts(line)
    t_val = F.when(t_text.rlike(INTEGER_RE), t_text.try_cast("long"))
    reason = (
        F.when(line.isNull() | (F.size(arr) < 3), F.lit(TOO_FEW_FIELDS))
        .when(t_val.isNull(), F.lit(BAD_TIME))
        .when(~temp_text.rlike(NUMBER_RE), F.lit(BAD_TEMPERATURE))
    )
    return df.select(
        *[F.col(c) for c in keep],
        F.get(arr, 0).alias("sensor_id"),
        t_val.alias("timestamp_s"),
        _temperature(temp_text).alias("temperature"),
        reason.alias("reject_reason"),
    )


def valid_readings(df: DataFrame, line_col: str = "line", keep=("seq", "arrived_at")) -> DataFrame:
    return parse_readings(df, line_col, keep).filter(F.col("reject_reason").isNull()).drop("reject_reason")
