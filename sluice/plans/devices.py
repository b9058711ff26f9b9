"""Device jobs: landing lines and the device topic to typed rows, tables, state and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.devices import DEVICE_FIELDS, parse_devices, render_device
from sluice.functions.timefmt import hour_start, utc_hour_bucket
from sluice.operators.latest import first_by, last_by
from sluice.operators.sequence import WIDTH, bucket_of, dense_index, previous_row, with_hot_key_widths
from sluice.plans import common
from sluice.session import stored
from sluice.sources.landing import csv_field_count, csv_fields, read_lines
from sluice.sources.topics import arrival_order, text_value

DEFAULT_LABELS = ("file", "console")
DEVICE_VIEW = "devices"

#: SQL over the device view: one device's rows, the ID bound as a named parameter.
DEVICE_LOOKUP_SQL = "SELECT line_id, device_id, is_first_day, project FROM devices WHERE device_id = :device_id"

#: SQL over the device view: rows of project production.
PRODUCTION_SQL = "SELECT line_id, device_id, project, is_first_day FROM devices WHERE project = 'production'"


def device_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed device rows of every valid landing line, repeated lines included."""
    return common.valid_device_lines(spark, root).select("line_id", *DEVICE_FIELDS)


def device_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: each landing line that fails the device rule, with its reason."""
    return (
        common.parsed_device_lines(spark, root)
        .filter(F.col("reject_reason").isNotNull())
        .select("line_id", "line", F.col("reject_reason").alias("reason"))
    )


def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per app and version, and the version's share of the app's devices."""
    rows = common.valid_device_lines(spark, root).select("app_id", "app_version", "device_id").distinct()
    per_version = rows.groupBy("app_id", "app_version").agg(F.count(F.lit(1)).alias("devices"))
    per_app = rows.select("app_id", "device_id").distinct().groupBy("app_id").agg(F.count(F.lit(1)).alias("_app_devices"))
    return per_version.join(per_app, "app_id").select(
        "app_id", "app_version", "devices", (F.col("devices") / F.col("_app_devices")).alias("share")
    )


def devices_by_project_platform(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices, and those with a first-day row, per project and platform."""
    per_device = (
        common.valid_device_lines(spark, root)
        .groupBy("project", "platform_name", "device_id")
        .agg(F.max(F.col("is_first_day").cast("int")).alias("_first"))
    )
    return per_device.groupBy("project", "platform_name").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_first").cast("long").alias("first_day_devices")
    )


def approx_distinct_devices_per_app(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per app; the sketches merge map-side."""
    return (
        common.valid_device_lines(spark, root)
        .groupBy("app_id")
        .agg(F.approx_count_distinct("device_id", rsd).alias("devices_approx"))
    )


def fan_out_rows(devices: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One labelled copy of each rendered row per output."""
    return devices.select(
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"), "line_id", render_device().alias("line")
    )


def device_fan_out(spark: SparkSession, root: str, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """Every valid device row rendered once and labelled for each output; the input is
    scanned once and copied per label."""
    return fan_out_rows(common.valid_device_lines(spark, root), labels)


def device_lines_to_files(spark: SparkSession, root: str, clock_epoch_s: int | None = None) -> DataFrame:
    """Rendered valid rows with the hour bucket of the processing clock (UTC)."""
    clock = F.unix_seconds(F.current_timestamp()) if clock_epoch_s is None else F.lit(clock_epoch_s).cast("long")
    return common.valid_device_lines(spark, root).select(
        "line_id", render_device().alias("line"), utc_hour_bucket(clock).alias("bucket")
    )


def device_seed_replay(spark: SparkSession, root: str, n: int | None = None, bucket_width: int = 1 << 20) -> DataFrame:
    """Replay the valid device rows (numbered in line order) cyclically for ``n`` counters.

    Each seed row numbered i emits the counters i, i + k, i + 2k, ... below n, so the
    replay is a per-row explode with no shuffle and no driver-side data."""
    seed = common.valid_device_lines(spark, root)
    seed = dense_index(seed, "line_id", bucket_of(F.col("line_id"), bucket_width), out="_i")
    k = seed.count()
    if n is None:
        n = 10 * k
    if k == 0 or n <= 0:
        return seed.limit(0).select(F.lit(0).cast("long").alias("counter"), "line_id", *DEVICE_FIELDS)
    counters = F.explode(F.sequence(F.col("_i"), F.lit(n - 1).cast("long"), F.lit(k).cast("long")))
    return (
        seed.filter(F.col("_i") < n)
        .select(counters.alias("counter"), "line_id", *DEVICE_FIELDS)
    )


def register_device_view(spark: SparkSession, root: str, name: str = DEVICE_VIEW) -> DataFrame:
    devices = device_file_ingest(spark, root)
    devices.createOrReplaceTempView(name)
    return devices


def device_sql_lookup(spark: SparkSession, root: str, device_id: str | None = None) -> DataFrame:
    """Rows of one device by SQL over the device view, with the ID as a bound parameter.

    Without ``device_id`` the device of the first valid line is looked up."""
    devices = register_device_view(spark, root)
    if device_id is None:
        first = devices.orderBy("line_id").select("device_id").first()
        device_id = first[0] if first else ""
    return spark.sql(DEVICE_LOOKUP_SQL, args={"device_id": device_id})


def production_devices_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of project production (exact match) by the query API; the same rows come from
    :data:`PRODUCTION_SQL` over the registered view."""
    devices = register_device_view(spark, root)
    return devices.filter(F.col("project") == "production").select("line_id", "device_id", "project", "is_first_day")


def production_devices_sql(spark: SparkSession, root: str) -> DataFrame:
    register_device_view(spark, root)
    return spark.sql(PRODUCTION_SQL)


# Device topic jobs ------------------------------------------------------------------


def _parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = common.device_messages(spark, root).select(
        "topic", "partition", "offset", "timestamp", text_value().alias("value")
    )
    return parse_devices(msgs, "value", keep=("topic", "partition", "offset", "timestamp", "value"))


def device_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed device rows of every valid message with its position, retries included."""
    return common.valid_device_messages(spark, root).select(*common.MESSAGE_POSITION, *DEVICE_FIELDS)


def device_topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the topic ingest: position, body and reason."""
    return (
        _parsed_messages(spark, root)
        .filter(F.col("reject_reason").isNotNull())
        .select(*common.MESSAGE_POSITION, "value", F.col("reject_reason").alias("reason"))
    )


def device_topic_strings(spark: SparkSession, root: str, topic: str = "device-raw") -> DataFrame:
    """Every message body of the topic as UTF-8 text with its position."""
    return (
        common.device_messages(spark, root)
        .filter(F.col("topic") == topic)
        .select(*common.MESSAGE_POSITION, text_value().alias("value"))
    )


def device_topic_relay(spark: SparkSession, root: str) -> DataFrame:
    """The rendered value published for each valid message."""
    return common.valid_device_messages(spark, root).select(*common.MESSAGE_POSITION, render_device().alias("value"))


def device_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """One all-string search document per valid message: id from app_id, temperature from
    is_first_day, ts from platform_name."""
    return common.valid_device_messages(spark, root).select(
        *common.MESSAGE_POSITION,
        F.col("app_id").alias("id"),
        F.when(F.col("is_first_day"), F.lit("true")).otherwise(F.lit("false")).alias("temperature"),
        F.col("platform_name").alias("ts"),
    )


FINITE_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def platform_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages whose platform_name, trimmed, is a finite decimal number."""
    trimmed = F.regexp_replace(F.col("platform_name"), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    num = F.when(trimmed.rlike(FINITE_DECIMAL_RE), trimmed.try_cast("double"))
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return common.valid_device_messages(spark, root).withColumn("_temp", num).filter(finite)


def platform_temp_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The final ``sensor_temp(id, temp)`` table: per app, the number of its last message."""
    rows = platform_numbers(spark, root)
    return last_by(rows, ["app_id"], arrival_order(), ["_temp"]).select(F.col("app_id").alias("id"), F.col("_temp").alias("temp"))


def platform_hash_write(spark: SparkSession, root: str) -> DataFrame:
    """The final ``sensor_tmp`` hash: per platform name, the app ID of its last message."""
    rows = common.valid_device_messages(spark, root)
    return last_by(rows, ["platform_name"], arrival_order(), ["app_id"]).select(
        F.col("platform_name").alias("field"), F.col("app_id").alias("value")
    )


def device_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per device: fields of its last valid message in arrival order, that message's time
    and its count of valid messages."""
    rows = common.valid_device_messages(spark, root)
    fields = ["app_id", "app_version", "platform_name", "is_first_day", "project", "timestamp"]
    out = last_by(rows, ["device_id"], arrival_order(), fields, extra=[F.count(F.lit(1)).alias("messages")])
    return out.select(
        "device_id", "app_id", "app_version", "platform_name", "is_first_day", "project",
        F.col("timestamp").alias("last_seen"), "messages",
    )


def new_devices_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Devices first seen per hour (of the first message's time) and app."""
    rows = common.valid_device_messages(spark, root)
    first = first_by(rows, ["device_id"], arrival_order(), ["app_id", "timestamp"])
    return first.groupBy(hour_start(F.col("timestamp")).alias("hour_start"), "app_id").agg(
        F.count(F.lit(1)).alias("new_devices")
    )


def device_stream_table_rows(devices: DataFrame) -> DataFrame:
    """The streaming-table query over parsed topic rows: production rows only."""
    return devices.filter(F.col("project") == "production").select(
        *common.MESSAGE_POSITION, "device_id", "project", "is_first_day"
    )


def device_stream_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Final result of the append-only streaming table over the device topic."""
    return device_stream_table_rows(common.valid_device_messages(spark, root))


CSV_VIEW = "device_csv"

#: SQL over the declared CSV table.
CSV_PRODUCTION_SQL = (
    "SELECT line_id, device_id, app_id, app_version, platform_name, is_first_day, project "
    "FROM device_csv WHERE project = 'production'"
)


def csv_device_rows(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Lines (column ``line``) read with standard CSV quoting and the device schema, with a
    reason for lines that are not valid rows (fewer than six fields or a non-boolean fifth
    field). The CSV reader gives null for an empty field, so the field count is taken
    separately and present empty fields become the empty string."""
    f = csv_fields(F.col("line"))

    def field(name: str):
        return F.coalesce(f.getField(name), F.lit(""))

    flag = F.lower(field("is_first_day"))
    reason = (
        F.when(F.col("line").isNull() | (csv_field_count(F.col("line")) < 6), F.lit("too_few_fields"))
        .when(~flag.isin("true", "false"), F.lit("bad_boolean"))
    )
    return lines.select(
        *keep,
        "line",
        field("device_id").alias("device_id"),
        field("app_id").alias("app_id"),
        field("app_version").alias("app_version"),
        field("platform_name").alias("platform_name"),
        (flag == "true").alias("is_first_day"),
        field("project").alias("project"),
        reason.alias("reject_reason"),
    )


def device_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored landing lines as CSV device rows with reject reasons."""
    return csv_device_rows(common.device_lines(spark, root), ["line_id"])


def device_csv_files(spark: SparkSession, landing: str, name: str = CSV_VIEW) -> DataFrame:
    """Declare the landing CSV files under ``landing`` as the device table ``name`` (valid
    rows, with the file each came from) and return it."""
    lines = read_lines(spark, landing).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    rows = csv_device_rows(lines, ["file_name"]).filter(F.col("reject_reason").isNull()).drop("line", "reject_reason")
    rows.createOrReplaceTempView(name)
    return rows


def device_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """``select * where project = 'production'`` over the declared CSV device table."""
    rows = device_csv_rows(spark, root)
    rows.filter(F.col("reject_reason").isNull()).drop("line", "reject_reason").createOrReplaceTempView(CSV_VIEW)
    return spark.sql(CSV_PRODUCTION_SQL)


def device_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    return device_csv_rows(spark, root).filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "line", F.col("reject_reason").alias("reason")
    )


STATE_FIELDS = ("app_id", "app_version", "platform_name", "is_first_day", "project")
HISTORY_BUCKET_S = 3600


def state_periods(records: DataFrame) -> DataFrame:
    """One row per device and period in which none of its other fields changed, from valid
    records with their message time, partition and offset.

    Each record gets its number in the device's arrival order. Only the records that start a
    period go on; a period's end and its count of messages come from the next one's start."""
    order = ["_ts", "partition", "offset"]
    rows = records.select("device_id", "timestamp", F.unix_micros("timestamp").alias("_ts"), "partition", "offset", F.struct(*STATE_FIELDS).alias("_state"))
    rows = with_hot_key_widths(rows, ["device_id"], "_ts", HISTORY_BUCKET_S * 1_000_000)
    bucket = bucket_of(F.col("_ts"), F.col(WIDTH))
    seen = dense_index(previous_row(rows, ["device_id"], order, ["_state"], bucket), order, bucket, keys=["device_id"])
    same = F.col("prev_exists") & F.col("_state").eqNullSafe(F.col("prev__state"))
    starts = dense_index(seen.filter(~same).withColumnRenamed("index", "_from"), order, bucket, out="period", keys=["device_id"])
    starts = stored(starts.select("device_id", "period", "timestamp", "_from", "_state"))
    following = starts.select("device_id", (F.col("period") - 1).alias("period"), F.col("timestamp").alias("valid_to"), F.col("_from").alias("_to"))
    totals = records.groupBy("device_id").agg(F.count(F.lit(1)).alias("_all"))
    return starts.join(following, ["device_id", "period"], "left").join(totals, "device_id").select(
        "device_id",
        (F.col("period") + 1).cast("int").alias("period"),
        *[F.col("_state")[c].alias(c) for c in STATE_FIELDS],
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        (F.coalesce("_to", "_all") - F.col("_from")).alias("messages"),
    )


def device_state_history(spark: SparkSession, root: str) -> DataFrame:
    """The full history of every device's record; periods without an end are current."""
    return state_periods(common.valid_device_messages(spark, root))
