"""App event JSON: field extraction and the quarantine rule.

A body is accepted when it is one JSON object holding the keys ``properties`` and
``project`` (JSON null passes). From it come event, ``properties.$app_version`` and
projects as compact JSON text, and project as its JSON text with every double quote
removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.jsontext import (
    evaluate_once, has_object, is_object, json_text, marked, marked_inner, marked_texts, parse_fields, plain_text, quoted, unquote,
)

VERSION = "$app_version"

NOT_JSON = "not_json"
MISSING_PROPERTIES = "missing_properties"
MISSING_PROJECT = "missing_project"

#: The rendered line's labels ("consumed topic is", "partition is", "current offset is").
TOPIC_LABEL = "消费的主题是："
PARTITION_LABEL = "分区是："
OFFSET_LABEL = "当前偏移量是："


def parse_app_events(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Add event, app_version, project, projects (JSON texts), their decoded forms
    (event_str, app_version_str, distinct_id) and ``reject_reason``."""
    body = F.col("value").cast("string")
    fields = parse_fields(body, ("distinct_id", "time"), typed=("event", "project", "projects"), objects={"properties": [VERSION]})
    parsed = messages.select(*[F.col(c) for c in keep], F.col("value"), body.alias("_body"), fields.alias("_j"))
    j = F.col("_j")
    parsed = parsed.select("*", marked_inner(j, "properties", [VERSION]).alias("_inner"))
    typed = [marked(j, n) for n in ("event", "project", "projects")] + [marked(F.col("_inner"), VERSION)]
    texts = [typed[0], typed[3], marked(j, "distinct_id"), marked(j, "time")]
    staged = parsed.select("*", marked_texts(typed, json_text).alias("_json"), marked_texts(texts, plain_text).alias("_texts"))
    version = j.getField("properties").getField(VERSION)
    event, project, projects, app_version = (
        F.coalesce(F.col("_json")[i], quoted(p)) for i, p in enumerate([*[j.getField(n) for n in ("event", "project", "projects")], version])
    )
    event_str, version_str, device, time = (
        F.coalesce(F.col("_texts")[i], p) for i, p in enumerate([j.getField("event"), version, j.getField("distinct_id"), j.getField("time")])
    )
    reason = (
        F.when(~is_object(F.col("_body"), j), F.lit(NOT_JSON))
        .when(~has_object(j, "properties"), F.lit(MISSING_PROPERTIES))
        .when(project.isNull(), F.lit(MISSING_PROJECT))
    )
    out = staged.select(
        *[F.col(c) for c in keep],
        F.col("value"),
        event.alias("event"),
        app_version.alias("app_version"),
        unquote(project).alias("project"),
        projects.alias("projects"),
        event_str.alias("event_str"),
        version_str.alias("app_version_str"),
        device.alias("distinct_id"),
        F.when(time.rlike(r"^-?[0-9]+\z"), time.try_cast("long")).alias("event_ms"),
        reason.alias("reject_reason"),
    )
    return evaluate_once(out)


def render_app_event() -> Column:
    """``(event,version,project,projects,<topic label>T,<partition label>P,<offset label>O)``;
    SQL null prints as ``null``."""

    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    return F.concat(
        F.lit("("),
        F.concat_ws(
            ",",
            txt(F.col("event")),
            txt(F.col("app_version")),
            txt(F.col("project")),
            txt(F.col("projects")),
            F.concat(F.lit(TOPIC_LABEL), txt(F.col("topic"))),
            F.concat(F.lit(PARTITION_LABEL), txt(F.col("partition"))),
            F.concat(F.lit(OFFSET_LABEL), txt(F.col("offset"))),
        ),
        F.lit(")"),
    )
