"""App event jobs over the two app event topics: field extraction, quarantine, rendered
lines, counts, and reading from chosen start positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.app_events import parse_app_events, render_app_event
from sluice.functions.jsonfields import count_fields
from sluice.functions.jsontext import bare_field, evaluate_once, is_object, parse_fields, parse_object, string_field
from sluice.functions.timefmt import parse_utc_datetime
from sluice.functions.timefmt import utc_day
from sluice.session import stored
from sluice.sources import tables as T
from sluice.sources.tables import read_table
from sluice.sources.topics import offsets_at_time, read_topics, start_from, text_value

APP_EVENT_TOPICS = ("app-events", "app-events-eu")
POSITION = ("topic", "partition", "offset")
DEFAULT_START_TIME = "2024-05-06 12:00:00"
FUNNEL = ("start", "page_view", "click", "purchase")
RELAYED_PROJECT = "production"


def app_event_messages(spark: SparkSession, root: str, topics=APP_EVENT_TOPICS) -> DataFrame:
    """One subscription to both topics: the stored log restricted to them."""
    return read_topics(spark, root, T.APP_EVENT_MESSAGES, topics)


def parsed_app_events(spark: SparkSession, root: str) -> DataFrame:
    return parse_app_events(app_event_messages(spark, root), keep=("topic", "partition", "offset", "timestamp"))


def app_event_fields(spark: SparkSession, root: str) -> DataFrame:
    """Event, app version, project and projects of every accepted message, with position."""
    return (
        parsed_app_events(spark, root)
        .filter(F.col("reject_reason").isNull())
        .select(*POSITION, "event", "app_version", "project", "projects")
    )


def app_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: bodies that are not objects or lack properties or project."""
    return (
        parsed_app_events(spark, root)
        .filter(F.col("reject_reason").isNotNull())
        .select(*POSITION, text_value().alias("value"), F.col("reject_reason").alias("reason"))
    )


def app_events_to_files(spark: SparkSession, root: str) -> DataFrame:
    """The rendered line of every accepted message, as appended to the text files."""
    return (
        parsed_app_events(spark, root)
        .filter(F.col("reject_reason").isNull())
        .select(*POSITION, render_app_event().alias("line"))
    )


def app_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bodies and distinct devices per project, event and app version."""
    distinct_bodies = app_event_messages(spark, root).select("value").filter(F.col("value").isNotNull()).distinct()
    a = parse_app_events(distinct_bodies, keep=()).filter(F.col("reject_reason").isNull())
    return a.groupBy("project", F.col("event_str").alias("event"), F.col("app_version_str").alias("app_version")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("distinct_id").alias("devices")
    )


def topics_json_union(spark: SparkSession, root: str) -> DataFrame:
    """Every message of both topics with its body and whether it is one JSON object."""
    m = app_event_messages(spark, root)
    body = text_value()
    return m.select(
        *POSITION, "timestamp", body.alias("body"), is_object(body, parse_object(body, "a string")).alias("is_object")
    )


def topic_start_at_timestamp(spark: SparkSession, root: str, start_time: str = DEFAULT_START_TIME) -> DataFrame:
    """Messages from each partition's first message at or after ``start_time`` (UTC)."""
    m = app_event_messages(spark, root)
    at = parse_utc_datetime(F.lit(start_time))
    starts = offsets_at_time(m, at)
    return start_from(m, starts, default_earliest=False).select(*POSITION, "timestamp", text_value().alias("value"))


def topic_start_at_offsets(spark: SparkSession, root: str, starts: DataFrame | None = None) -> DataFrame:
    """Messages at or after given per-partition start offsets (topic, partition, offset);
    partitions without one start at their earliest, so without ``starts`` every message is
    read."""
    m = app_event_messages(spark, root)
    if starts is not None:
        m = start_from(m, starts)
    return m.select(*POSITION, text_value().alias("value"))


def app_event_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices: per project and UTC day of the event's own time (epoch ms),
    distinct accepted bodies and distinct device IDs. Events without an integer time
    count under a null day."""

    distinct_bodies = app_event_messages(spark, root).select("value").filter(F.col("value").isNotNull()).distinct()
    a = parse_app_events(distinct_bodies, keep=()).filter(F.col("reject_reason").isNull())
    return a.groupBy("project", utc_day(F.col("event_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("distinct_id").alias("devices")
    )


def timed_events(messages: DataFrame) -> DataFrame:
    """(project, distinct_id, event, time) of every message that holds the first three as JSON
    strings and the time as a bare 64-bit integer."""
    body = text_value()
    parsed = messages.select(body.alias("_body"), parse_fields(body, (), ("event", "project", "distinct_id"), ["time"]).alias("_j"))
    time = bare_field(F.col("_j"), "time")
    rows = parsed.select(
        *[string_field(F.col("_j"), n).alias(n) for n in ("project", "distinct_id", "event")],
        F.when(time.rlike(r"^-?[0-9]+\z"), time.try_cast("long")).alias("time"),
        is_object(F.col("_body"), F.col("_j")).alias("_object"),
    )
    return evaluate_once(rows).filter("_object").drop("_object").dropna()


#: The first second of 2100, where device clocks are taken to be wrong.
LAST_TIME_S = 4_102_444_800


def device_times(messages: DataFrame) -> DataFrame:
    """(project, distinct_id, time) of every message that holds the first two as JSON strings and
    the time as a bare integer, epoch milliseconds before 2100."""
    body = text_value()
    parsed = messages.select(body.alias("_body"), parse_fields(body, (), ("project", "distinct_id"), ["time"]).alias("_j"))
    j, time = F.col("_j"), bare_field(F.col("_j"), "time")
    rows = evaluate_once(
        parsed.select(
            string_field(j, "project").alias("project"), string_field(j, "distinct_id").alias("distinct_id"),
            F.when(is_object(F.col("_body"), j) & time.rlike(r"^-?[0-9]+\z"), time.try_cast("long")).alias("time"),
        )
    )
    return rows.filter(F.col("time").between(0, LAST_TIME_S * 1000 - 1)).dropna()


def app_device_retention(spark: SparkSession, root: str, period_s: int = 3600) -> DataFrame:
    """Per project and period of first use, how many of its devices have an event in each later
    period. Only distinct (device, period) rows are shuffled, so copies change nothing."""
    used = device_times(app_event_messages(spark, root))
    seen = stored(used.select("project", "distinct_id", F.floor(F.col("time") / (period_s * 1000)).alias("period")).distinct())
    first = seen.groupBy("project", "distinct_id").agg(F.min("period").alias("cohort"))
    back = seen.join(first, ["project", "distinct_id"]).groupBy("project", "cohort", (F.col("period") - F.col("cohort")).cast("int").alias("periods_later"))
    size = F.first("devices").over(Window.partitionBy("project", "cohort").orderBy("periods_later"))
    return back.agg(F.count(F.lit(1)).alias("devices")).select(
        "project", F.timestamp_seconds(F.col("cohort") * period_s).alias("cohort_start"), "periods_later", "devices", (F.col("devices") / size).alias("share")
    )


HOUR_MS = 3_600_000


def app_online_peak(spark: SparkSession, root: str, online_ms: int = 300_000) -> DataFrame:
    """Per project and UTC hour, the most devices online at one moment, and the first such moment.
    A device is online for ``online_ms`` after each of its messages.

    Messages of one device in one slice of that length always overlap, so a task sends on only
    the first and last of them, however many a device has."""
    device = ["project", "distinct_id"]
    slices = device_times(app_event_messages(spark, root)).groupBy(*device, F.floor(F.col("time") / online_ms).alias("slice")).agg(
        F.min("time").alias("first"), (F.max("time") + online_ms).alias("end")
    )
    by_slice = Window.partitionBy(*device).orderBy("slice")
    spans = slices.select("project", "first", "end", F.lag("end").over(by_slice).alias("before"), F.lead("first").over(by_slice).alias("after"))
    comes = F.when(F.coalesce(F.col("first") > F.col("before"), F.lit(True)), F.struct(F.col("first").alias("at"), F.lit(1).alias("change")))
    goes = F.when(F.coalesce(F.col("after") > F.col("end"), F.lit(True)), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = spans.select("project", F.inline(F.array_compact(F.array(comes, goes)))).groupBy("project", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MS))

    by_hour = Window.partitionBy("project").orderBy("hour")
    hours = changes.groupBy("project", "hour").agg(F.sum("change").alias("change")).select(
        "project", F.col("hour").alias("_hour"), "change", F.sum("change").over(by_hour).alias("left"), F.lead("hour").over(by_hour).alias("next")
    )
    # an hour begins with the devices that the one before left online, also where none comes or goes
    until = F.when(F.col("left") > 0, F.col("next") - 1).otherwise(F.col("_hour"))
    opening = hours.select("*", F.explode(F.sequence("_hour", until)).alias("hour")).select(
        "project", (F.col("hour") * HOUR_MS).alias("at"),
        F.when(F.col("hour") == F.col("_hour"), F.col("left") - F.col("change")).otherwise(F.col("left")).alias("change"), "hour",
    )
    # changes of the same moment count together: the window's frame takes in equal times
    online = F.sum("change").over(Window.partitionBy("project", "hour").orderBy("at"))
    peaks = opening.unionByName(changes).select("project", "hour", F.struct(online.alias("devices"), (-F.col("at")).alias("at")).alias("moment"))
    return peaks.groupBy("project", "hour").agg(F.max("moment").alias("peak")).filter("peak.devices > 0").select(
        "project", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        F.col("peak.devices").alias("peak_devices"), F.timestamp_millis(-F.col("peak.at")).alias("peak_at"),
    )


def app_event_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the app events of a topic carry, by path and JSON type: how many messages
    hold it, their share of the topic's JSON objects, and when it was first and last seen."""
    fields = stored(count_fields(read_table(spark, root, T.APP_EVENT_MESSAGES)))
    objects = fields.filter(F.col("path") == "").select("topic", F.col("messages").alias("_objects"))
    return fields.filter(F.col("path") != "").join(objects, "topic").select(
        "topic", "path", "type", "messages", (F.col("messages") / F.col("_objects")).alias("share"), "first_seen", "last_seen"
    )


def app_event_funnel(spark: SparkSession, root: str, events: Sequence[str] = FUNNEL) -> DataFrame:
    """Per project and step, the devices that went through the first ``events`` in order, each
    strictly later than the one before, and their share of the devices at step 1.

    A device takes each step at the earliest time it can, so only that time goes on to the
    next step, and repeated messages change nothing."""
    rows = stored(timed_events(app_event_messages(spark, root)).distinct())
    device = ["project", "distinct_id"]
    reached = rows.groupBy(*device).agg(F.min(F.when(F.col("event") == events[0], F.col("time"))).alias("_t1"))
    for k, event in enumerate(events[1:], 2):
        later = rows.filter(F.col("event") == event).select(*[F.col(c).alias(f"_{c}") for c in device], F.col("time").alias("_time"))
        same = (reached["project"] == later["_project"]) & (reached["distinct_id"] == later["_distinct_id"]) & (later["_time"] > reached[f"_t{k - 1}"])
        reached = reached.join(later, same, "left").groupBy(*device, *[f"_t{i}" for i in range(1, k)]).agg(F.min("_time").alias(f"_t{k}"))
    counted = reached.groupBy("project").agg(*[F.count(f"_t{k}").alias(f"_n{k}") for k in range(1, len(events) + 1)])
    steps = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(e).alias("event"), F.col(f"_n{k}").alias("devices")) for k, e in enumerate(events, 1)])
    share = F.when(F.col("_n1") > 0, F.col("devices") / F.col("_n1")).alias("share")
    return counted.select("project", "_n1", F.inline(steps)).select("project", "step", "event", "devices", share)


def of_project(messages: DataFrame, project: str = RELAYED_PROJECT) -> DataFrame:
    """Position and unchanged body of every message whose ``project`` is exactly this string."""
    m = messages.withColumn("_text", text_value()).withColumn("_j", parse_fields(F.col("_text"), (), typed=("project",)))
    wanted = F.coalesce(is_object(F.col("_text"), F.col("_j")) & (string_field(F.col("_j"), "project") == project), F.lit(False))
    return evaluate_once(m.select(*POSITION, F.col("_text").alias("value"), wanted.alias("_wanted"))).filter("_wanted").drop("_wanted")


def production_event_relay(spark: SparkSession, root: str, starts: DataFrame | None = None, start_time: str | None = None) -> DataFrame:
    """The production events that the relay publishes, from the given per-partition offsets
    (``starts``), from a UTC time, or from the earliest message."""
    m = app_event_messages(spark, root)
    if start_time is not None:
        m = start_from(m, offsets_at_time(m, parse_utc_datetime(F.lit(start_time))), default_earliest=False)
    elif starts is not None:
        m = start_from(m, starts)
    return of_project(m)
