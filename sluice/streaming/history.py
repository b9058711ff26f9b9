"""The history table of device records, kept up to date as messages arrive.

The table holds one row per period in which a device's record did not change. A micro-batch
touches only the periods of its own devices, and each of these goes into the merge as one row
with a count: a message with the same fields adds to it, a message before or after it may join
it with its neighbours. Only where a late message with other fields falls inside a period must
that period be split, and only then are its messages read again, from a log of the batches.

Every batch writes the periods of its devices as its own version. A batch that comes again is
merged with the versions before it, so the table stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.sequence import WIDTH, bucket_of, previous_row, running_max, with_hot_key_widths
from sluice.plans.devices import HISTORY_BUCKET_S, STATE_FIELDS
from sluice.sinks.keyed import read_versions, write_batch
from sluice.streaming.devices import start_foreach_batch

PERIOD = ["device_id", "first", "last", "state", "messages"]


def _place() -> Column:
    """A message's place in the arrival order."""
    return F.struct(F.unix_micros("timestamp").alias("us"), "partition", "offset")


def _bucketed(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("_us", F.col("first.us"))
    return with_hot_key_widths(rows, ["device_id"], "_us", HISTORY_BUCKET_S * 1_000_000)


def _newest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The periods that each device's last batch wrote, of the batches before one if given."""
    versions = read_versions(spark, table)
    if versions is None:
        return None
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    last = versions.groupBy("device_id").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, ["device_id", "batch_id"]).select(*PERIOD)


def _split(new: DataFrame, periods: DataFrame) -> DataFrame:
    """The periods that a new message with other fields falls into: (device_id, first, last)."""
    marks = periods.withColumn("period", F.struct("first", "last", "state"))
    rows = _bucketed(marks.unionByName(new, allowMissingColumns=True))
    around = running_max(rows, "period", ["first"], bucket_of(F.col("_us"), F.col(WIDTH)), ["device_id"], out="around")
    inside = F.col("period").isNull() & (F.col("first") < F.col("around.last")) & (F.col("state") != F.col("around.state"))
    return around.filter(inside).select("device_id", "around.first", "around.last").distinct()


def merge_periods(runs: DataFrame) -> DataFrame:
    """Join neighbouring runs of equal fields: (device_id, first, last, state, messages)."""
    rows = _bucketed(runs)
    bucket = bucket_of(F.col("_us"), F.col(WIDTH))
    seen = previous_row(rows, ["device_id"], ["first"], ["state"], bucket)
    same = F.col("prev_exists") & F.col("state").eqNullSafe(F.col("prev_state"))
    begun = running_max(seen.withColumn("_begins", F.when(~same, F.col("first"))), "_begins", ["first"], bucket, ["device_id"], out="begin", inclusive=True)
    return begun.groupBy("device_id", F.col("begin").alias("first")).agg(
        F.max("last").alias("last"), F.min_by("state", "first").alias("state"), F.sum("messages").alias("messages")
    ).select(*PERIOD)


def merge_batch(records: DataFrame, batch_id: int, base: str) -> None:
    """Merge the valid device rows of one micro-batch into the table under ``base``."""
    spark, log, table = records.sparkSession, f"{base.rstrip('/')}/log", f"{base.rstrip('/')}/periods"
    new = records.select("device_id", _place().alias("first"), _place().alias("last"), F.struct(*STATE_FIELDS).alias("state"), F.lit(1).cast("long").alias("messages"))
    write_batch(new, log, batch_id)
    new = spark.read.schema(new.schema).parquet(f"{log}/batch_id={batch_id}")
    runs, held = new, _newest(spark, table, batch_id)
    if held is not None:
        held = held.join(new.select("device_id").distinct(), "device_id", "left_semi").persist()
        split = _split(new, held).persist()
        try:
            if not split.isEmpty():
                spans = split.select(F.col("device_id").alias("_device"), F.col("first").alias("_from"), F.col("last").alias("_to"))
                inside = (F.col("device_id") == F.col("_device")) & F.col("first").between(F.col("_from"), F.col("_to"))
                again = read_versions(spark, log).filter(F.col("batch_id") < batch_id).join(spans, inside, "left_semi")
                runs = runs.unionByName(again.select(*PERIOD))
            runs = runs.unionByName(held.join(split, ["device_id", "first", "last"], "left_anti").select(*PERIOD))
            write_batch(merge_periods(runs), table, batch_id)
        finally:
            split.unpersist()
            held.unpersist()
    else:
        write_batch(merge_periods(runs), table, batch_id)


def start_history(spark: SparkSession, messages: str, base: str, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Keep the history table under ``base`` up to date from the device topic."""
    return start_foreach_batch(spark, messages, f"{base.rstrip('/')}/checkpoint", lambda df, batch_id: merge_batch(df, batch_id, base), max_files_per_trigger)


def current_history(spark: SparkSession, base: str) -> DataFrame | None:
    """The table as it stands, numbered by device; a period without an end is current."""
    periods = _newest(spark, f"{base.rstrip('/')}/periods")
    if periods is None:
        return None
    order = Window.partitionBy("device_id").orderBy("first")
    return periods.select(
        "device_id", F.row_number().over(order).alias("period"), *[F.col("state")[c].alias(c) for c in STATE_FIELDS],
        F.timestamp_micros("first.us").alias("valid_from"), F.timestamp_micros(F.lead("first.us").over(order)).alias("valid_to"), "messages",
    )
