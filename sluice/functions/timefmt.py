"""Time expressions that do not depend on the session time zone.

All job times are UTC. Spark's date formatting and truncation follow the session zone,
so these helpers work from epoch numbers instead and give the same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Largest epoch second a timestamp (microseconds in a long) can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Timestamp of an epoch second; null outside the timestamp range instead of an
    overflow error (a parsed time may be any 64-bit integer)."""
    ok = epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(F.when(ok, epoch_seconds)))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` that holds timestamp ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def hour_start(ts: Column) -> Column:
    return floor_to(ts, 3600)


def utc_text(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch second, in UTC."""
    days = F.floor(epoch_seconds / 86400).cast("int")
    sod = epoch_seconds - days.cast("long") * 86400
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def utc_hour_bucket(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd--HH`` of an epoch second in UTC: the folder name of an hour bucket."""
    days = F.floor(epoch_seconds / 86400).cast("int")
    sod = epoch_seconds - days.cast("long") * 86400
    return F.format_string(
        "%s--%02d", F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), F.floor(sod / 3600).cast("int")
    )


def utc_day(epoch_millis: Column) -> Column:
    """UTC calendar date of an epoch millisecond."""
    return F.date_from_unix_date(F.floor(epoch_millis / 86400000).cast("int"))


def parse_utc_datetime(text: Column) -> Column:
    """A strict ``yyyy-MM-dd HH:mm:ss`` in UTC to a timestamp; null when the text has
    another shape or names an impossible date (30 February) or time."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    stamp = F.call_function("try_make_timestamp", part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC"))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"), stamp)
