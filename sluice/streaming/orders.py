"""Payment alerts: a stream that reports every order not paid within its time limit.

Each order keeps a few numbers of state. An event-time timer fires at its deadline and raises
the alert; a payment that is dated in time but arrives later withdraws it. State is dropped
``keep_s`` after the deadline, so a payment can be late by that much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.orders import accepted_orders
from sluice.plans.orders import PAYMENT_LIMIT_S, document_parts, documents, joined_parts
from sluice.sinks.keyed import read_versions, write_batch
from sluice.sinks.keyvalue import index_documents
from sluice.streaming.common import topic_stream

ALERT = "orderNo string, created_us bigint, deadline_us bigint, productName string, zoneCode string, withdrawn boolean"
STATE = "created_us bigint, partition int, offset bigint, productName string, zoneCode string, paid_us bigint, raised boolean"
NEVER = 2**63 - 1


def payment_alerts(orders: DataFrame, limit_s: int = PAYMENT_LIMIT_S, keep_s: int = 86400) -> DataFrame:
    """(orderNo, created_at, deadline, productName, zoneCode, withdrawn): one row when an alert
    is raised, and one more with ``withdrawn`` if a payment turns up that was in time."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        created, partition, offset, product, zone, paid, raised = state.get if state.exists else (NEVER, 0, 0, None, None, NEVER, False)
        for b in batches:
            for r in b.itertuples(index=False):
                if r.type == "create" and (r.us, r.partition, r.offset) < (created, partition, offset):
                    created, partition, offset, product, zone = int(r.us), int(r.partition), int(r.offset), r.productName, r.zoneCode
                elif r.type == "pay":
                    paid = min(paid, int(r.us))
        clock, deadline = state.getCurrentWatermarkMs() * 1000, created + limit_s * 1_000_000
        due = created != NEVER and paid > deadline and clock >= deadline
        if due != raised:
            yield pd.DataFrame([(key[0], created, deadline, product, zone, raised)], columns=["orderNo", "created_us", "deadline_us", "productName", "zoneCode", "withdrawn"])
        end = deadline if created != NEVER and clock < deadline else max(clock, 0 if created == NEVER else deadline) + keep_s * 1_000_000
        if state.hasTimedOut and created != NEVER and clock >= deadline + keep_s * 1_000_000:
            state.remove()
        else:
            state.update((created, partition, offset, product, zone, paid, due))
            state.setTimeoutTimestamp(-(-end // 1000))

    # Spark drops rows behind the watermark, but a late payment still counts. So each message
    # comes twice: its content without a time, and its time without content.
    times = F.explode(F.array(F.lit(None).cast("timestamp"), F.col("timestamp")))
    rows = orders.withColumn("clock", times).withColumn("type", F.when(F.col("clock").isNull(), F.col("type")))
    rows = rows.withColumn("us", F.unix_micros("timestamp")).withWatermark("clock", "0 seconds")
    alerts = rows.groupBy("orderNo").applyInPandasWithState(follow, ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select(
        "orderNo", F.timestamp_micros("created_us").alias("created_at"), F.timestamp_micros("deadline_us").alias("deadline"), "productName", "zoneCode", "withdrawn"
    )


def start_payment_alerts(spark: SparkSession, log: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the alerts of the order topic to the Parquet table at ``path``."""
    orders = accepted_orders(topic_stream(spark, log, max_files_per_trigger))
    return (
        payment_alerts(orders).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    )


def start_search_documents(
    spark: SparkSession, log: str, base: str, client_factory: Callable[[], object], index: str = "orders", max_files_per_trigger: int | None = None,
    **settings,
) -> StreamingQuery:
    """Keep one document per order in a search index, under its order number. A micro-batch sends
    the documents of its own orders, merged with what earlier batches knew of them, so late and
    repeated messages leave the same documents. Documents that the index keeps refusing go to
    ``<base>/refused``. ``settings`` are those of :func:`sluice.sinks.keyvalue.index_documents`."""
    known = f"{base.rstrip('/')}/parts"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        parts = document_parts(batch)
        earlier = read_versions(spark, known)
        if earlier is not None:
            before = earlier.filter(F.col("batch_id") < batch_id).drop("batch_id")
            parts = joined_parts(parts.unionByName(before.join(parts.select("orderNo"), "orderNo", "left_semi")))
        write_batch(parts, known, batch_id)
        rows = documents(spark.read.schema(parts.schema).parquet(f"{known}/batch_id={batch_id}"))
        fields = [c for c in rows.columns if c != "orderNo"]
        index_documents(
            rows, index, ["orderNo", *fields], client_factory, id_col="orderNo",
            quarantine=lambda refused: write_batch(refused, f"{base.rstrip('/')}/refused", batch_id), **settings,
        )

    stream = topic_stream(spark, log, max_files_per_trigger)
    return stream.writeStream.option("checkpointLocation", f"{base.rstrip('/')}/checkpoint").foreachBatch(deliver).trigger(availableNow=True).start()
