"""The payment journal as a SQL table that a stream appends to: every payment and refund once, with
its number in the zone and the zone's balance after it.

The journal knows each posted message by the digest of its body, so a copy, a batch that comes again
or a job that reads the topic anew posts nothing twice. Postings, zone balances and the note of
the batch are written in one transaction. How far a job has read is kept beside its quarantine; a
job of another name, with a new checkpoint, goes on from there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.orders import numbered_postings, payments
from sluice.sinks import jdbc
from sluice.sinks.keyed import write_batch_once
from sluice.sources import positions
from sluice.sources.topics import start_from, text_value
from sluice.streaming.common import topic_stream

COLUMNS = ("zoneCode", "posting", "orderNo", "type", "posted_at", "amount", "balance", "body")
#: Types of the staged columns that are never null; a missing zone needs the default text type.
STAGED_TYPES = "orderNo VARCHAR(255), type VARCHAR(10), body CHAR(64)"


def journal_tables(table: str) -> list[str]:
    """The statements that create the journal and its table of zone balances."""
    return [
        f"CREATE TABLE {table} (zoneCode VARCHAR(255), posting BIGINT NOT NULL, orderNo VARCHAR(255) NOT NULL, type VARCHAR(10) NOT NULL, "
        "posted_at TIMESTAMP NOT NULL, amount DECIMAL(18,2) NOT NULL, balance DECIMAL(31,2) NOT NULL, body CHAR(64) NOT NULL PRIMARY KEY)",
        f"CREATE TABLE {table}_zones (zone_key VARCHAR(255) NOT NULL PRIMARY KEY, balance DECIMAL(31,2) NOT NULL, posting BIGINT NOT NULL)",
    ]


def post_batch(
    found: DataFrame, url: str, table: str, job: str, batch_id: int, properties: Mapping[str, str] | None = None, dialect: str = "standard"
) -> None:
    """Append the payments ``found`` (with their ``body`` digests) that the journal does not hold yet."""
    spark, quote = found.sparkSession, "`" if dialect == "mysql" else '"'
    # the database looks up the batch's digests in its index, so the cost does not grow with the journal
    jdbc.stage(found.select("body"), url, f"{table}_bodies", properties, "body CHAR(64)")
    held = jdbc.query(spark, url, f"SELECT j.body FROM {table}_bodies s JOIN {table} j ON j.body = s.{quote}body{quote}", properties)
    zones = jdbc.query(spark, url, f"SELECT zone_key, posting, balance FROM {table}_zones", properties).toDF("zone_key", "last", "carried")
    # a zone without a code is a zone too, and keys cannot be null
    key = F.coalesce(F.concat(F.lit("="), "zoneCode"), F.lit("none")).alias("zone_key")
    new = numbered_postings(found.join(held.toDF("body"), "body", "left_anti")).select("*", key).join(zones, "zone_key", "left")
    new = new.withColumns({
        "posting": F.col("posting") + F.coalesce("last", F.lit(0)), "balance": (F.col("balance") + F.coalesce("carried", F.lit(0))).cast("decimal(31,2)"),
    }).select("zone_key", *COLUMNS).persist()
    try:
        newest = new.groupBy("zone_key").agg(F.max_by("balance", "posting").alias("balance"), F.max("posting").alias("posting"))
        jdbc.stage(newest, url, f"{table}_zones_staging", properties, "zone_key VARCHAR(255)")
        merge = jdbc.merge_statement(
            f"{table}_zones", f"{table}_zones_staging", "zone_key", ["balance"], "posting", "mysql" if dialect == "mysql" else "merge"
        )
        jdbc.append_once(new, url, table, COLUMNS, job, batch_id, properties, STAGED_TYPES, dialect, then=[merge])
    finally:
        new.unpersist()


def start_payment_journal(
    spark: SparkSession, log: str, url: str, table: str, base: str, job: str = "payment_journal", properties: Mapping[str, str] | None = None,
    dialect: str = "standard", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Post the order topic's payments and refunds to ``table`` (see :func:`journal_tables`), in
    arrival order. Those without a usable amount go to ``<base>/rejects``.

    To replace a running job, stop it and start one with the same ``base`` and another ``job``: it has
    its own checkpoint and goes on where the last one stopped. One job at a time may post."""
    base = base.rstrip("/")
    read_so_far = f"{base}/positions"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        found = payments(batch).withColumn("body", F.sha2("value", 256)).persist()
        try:
            rejects = found.filter(F.col("amount").isNull()).select("timestamp", "partition", "offset", text_value().alias("value"))
            write_batch_once(rejects, f"{base}/rejects/job={job}", batch_id)
            post_batch(found.filter(F.col("amount").isNotNull()), url, table, job, batch_id, properties, dialect)
        finally:
            found.unpersist()
        positions.commit(spark, batch, read_so_far)

    messages = start_from(topic_stream(spark, log, max_files_per_trigger), positions.committed(spark, read_so_far))
    return messages.writeStream.option("checkpointLocation", f"{base}/checkpoint/{job}").foreachBatch(deliver).trigger(availableNow=True).start()
