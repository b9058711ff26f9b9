"""Order journal and search documents, the reading grid and device retention on rows made up
for the test."""

import json
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.plans import app_events, orders, readings
from sluice.sinks.keyvalue import RefusedDocuments, index_documents
from sluice.streaming.orders import start_search_documents
from tests import landing, tables

T0 = 1_714_953_600


def at(second):
    return datetime.fromtimestamp(T0 + second, timezone.utc).replace(tzinfo=None)


class Index:
    """A stand-in for a search client that refuses every document once, and some always."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, operations):
        items = []
        for action, source in zip(operations[::2], operations[1::2], strict=True):
            path = os.path.join(self.folder, action["index"]["_id"])
            tried = os.path.exists(path)
            open(path, "a").close()
            if source["productName"] == "bad" or not tried:
                items.append({"index": {"status": 429, "error": {"type": "busy"}}})
                continue
            with open(path, "w") as f:
                json.dump(source, f)
            items.append({"index": {"status": 200}})
        return {"errors": True, "items": items}


def order(i, number, kind, second, **more):
    return landing.message(json.dumps({"orderNo": number, "type": kind, **more}), i, T0 + second, topic="orders")


def test_refused_documents_are_sent_again_or_set_aside(spark, tmp_path):
    log, base, folder = (str(tmp_path / n) for n in ("log", "job", "index"))
    os.makedirs(folder)
    first = [order(0, "a", "create", 9, productName="p", zoneName=None), order(1, "b", "create", 1, productName="bad"), order(2, 7, "create", 1)]
    landing.write_chunks(log, [first, [order(3, "a", "pay", 20, name="N"), order(4, "a", "create", 3, productName="older")]], landing.MESSAGE_ARROW)
    start_search_documents(spark, log, base, lambda: Index(folder), max_files_per_trigger=1, pause_s=0.01).awaitTermination()
    with open(os.path.join(folder, "a")) as f:
        held = json.load(f)
    assert (held["orderNo"], held["productName"], held["name"], held["zoneName"], held["refunded_at"]) == ("a", "p", "N", None, None)
    assert held["created_at"].endswith("00:00:03") and held["paid_at"].endswith("00:00:20")
    refused = spark.read.parquet(f"{base}/refused").collect()
    assert [(json.loads(r.document)["orderNo"], r.reason) for r in refused] == [("b", '{"type": "busy"}')]
    spark.read.parquet(log).write.parquet(str(tmp_path / "order_messages.parquet"))
    report = {r.orderNo: tuple(r)[1:] for r in orders.order_search_documents(spark, str(tmp_path)).collect()}
    assert report == {"a": ("p", "N", None, at(3), at(20), None), "b": ("bad", None, None, at(1), None, None)}
    with pytest.raises(Exception, match=RefusedDocuments.__name__):
        index_documents(spark.createDataFrame([("x", "bad")], "id string, productName string"), "i", ["productName"], lambda: Index(folder), id_col="id", attempts=2, pause_s=0.01)


def test_payment_journal(spark, tmp_path):
    bodies = [
        ('{"orderNo":"a","type":"pay","money":10.005,"zoneCode":"z"}', 5), ('{"orderNo":"a","type":"pay","money":10.005,"zoneCode":"z"}', 6),
        ('{"orderNo":"a","type":"refund","money":"0.5","zoneCode":"z"}', 4000), ('{"orderNo":"b","type":"pay","money":1e2,"zoneCode":null}', 1),
        ('{"orderNo":"c","type":"pay","money":3,"zoneCode":"z"}', 2), ('{"orderNo":"d","type":"pay","money":" 3","zoneCode":"z"}', 2),
        ('{"orderNo":"e","type":"pay","money":1000000000000000}', 2), ('{"orderNo":"f","type":"create","money":1}', 2), ('{"orderNo":1,"type":"pay","money":1}', 2),
    ]
    tables.messages(spark, str(tmp_path), "order_messages", [(None, b, "orders", 0, i, T0 + s) for i, (b, s) in enumerate(bodies)])
    got = sorted((str(r.zoneCode), r.posting, r.orderNo, r.posted_at, r.amount, r.balance) for r in orders.order_payment_journal(spark, str(tmp_path)).collect())
    assert got == [
        ("None", 1, "b", at(1), Decimal("100.00"), Decimal("100.00")), ("z", 1, "c", at(2), Decimal("3.00"), Decimal("3.00")),
        ("z", 2, "a", at(5), Decimal("10.01"), Decimal("13.01")), ("z", 3, "a", at(4000), Decimal("-0.50"), Decimal("12.51")),
    ]
    assert {json.loads(r.value)["orderNo"] for r in orders.payment_rejects(spark, str(tmp_path)).collect()} == {"d", "e"}


def test_readings_on_a_grid(spark, tmp_path):
    lines = ["s,1,5", "s,10,6", "s,10,7", "s,9,8", "s,21,NaN", "s,95,1", f"t,{2**63 - 1},1", "u,-15,2"]
    tables.readings(spark, str(tmp_path), [(i, i, line) for i, line in enumerate(lines)])
    got = {(r.sensor_id, r.grid_s): (r.timestamp_s, r.temperature) for r in readings.reading_regular_series(spark, str(tmp_path)).collect()}
    want = {("s", g): (10, 7.0) for g in range(10, 70, 10)} | {("s", g): (95, 1.0) for g in range(100, 155, 10)} | {("u", g): (-15, 2.0) for g in range(-10, 45, 10)}
    assert got == want


def test_device_retention(spark, tmp_path):
    def event(device, time, project="p"):
        return json.dumps({"project": project, "distinct_id": device, "time": time})

    hour = 3_600_000
    bodies = [event("a", 5), event("a", 5), event("a", 2 * hour), event("b", hour - 1), event("c", hour), event("a", 9, "q"), event("d", "7"), event(4, 7), event("e", -1), "{"]
    tables.messages(spark, str(tmp_path), "app_event_messages", [(None, b, "app-events", 0, i, T0) for i, b in enumerate(bodies)])
    out = app_events.app_device_retention(spark, str(tmp_path)).withColumn("h", F.unix_seconds("cohort_start") / 3600)
    got = sorted((r.project, r.h, r.periods_later, r.devices, r.share) for r in out.collect())
    assert got == [("p", 0, 0, 2, 1.0), ("p", 0, 2, 1, 0.5), ("p", 1, 0, 1, 1.0), ("q", 0, 0, 1, 1.0)]
