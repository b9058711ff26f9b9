"""Sinks: read back what was delivered, and deliver a batch twice to check each guarantee."""

import glob
import json
import os

from pyspark.sql import functions as F

from sluice.plans import actions, devices
from sluice.sinks import files, jdbc, keyvalue
from sluice.sinks.topics import append_to_log
from sluice.sources import positions
from sluice.streaming import devices as stream_devices
from tests import landing, tables

# Device messages made up for the test, including a deliberately broken one.
DEVICE_VALUES = [
    "d1,app.a,1,30.5,true,p", "d2,app.a,1,ios,false,p", "d3,app.b,2, 12 ,TRUE,p", "bad",
    "d4,app.a,1,31.0,false,p", "d5,app.b,2,NaN,false,p", "d6,app.c,1,网页版,true,p",
]


def _device_log(spark, tmp_path):
    log = str(tmp_path / "log")
    msgs = [landing.message(v, i, 1_714_953_600 + i) for i, v in enumerate(DEVICE_VALUES)]
    landing.write_chunks(log, [msgs[:3], msgs[3:]], landing.MESSAGE_ARROW)
    root = str(tmp_path / "tables")
    tables.messages(spark, root, "device_messages", [(None, v, "t", 0, i, 1_714_953_600 + i) for i, v in enumerate(DEVICE_VALUES)])
    return log, root


class FileClient:
    """A stand-in for a key-value or search client that appends what it receives to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")

    def pipeline(self):
        return self

    def hmget(self, name, fields):
        held = {f: v for _, n, f, v in (c for c in _calls(os.path.dirname(self.path)) if c[0] == "hset") if n == name}
        return [held.get(f) for f in fields]

    def hset(self, name, field, value):
        with open(self.path, "a") as f:
            f.write(json.dumps(["hset", name, field, value]) + "\n")

    def execute(self):
        pass

    def bulk(self, operations):
        pairs = list(zip(operations[::2], operations[1::2], strict=True))
        with open(self.path, "a") as f:
            for action, source in pairs:
                f.write(json.dumps(["doc", action["index"] | {"_source": source}]) + "\n")
        return {"errors": False, "items": [{"index": {"status": 201}} for _ in pairs]}


def _calls(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        with open(p) as f:
            out += [json.loads(x) for x in f]
    return out


def test_jdbc_upsert_is_idempotent(spark, tmp_path):
    log, root = _device_log(spark, tmp_path)
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    jdbc.execute(spark.range(1), url, "CREATE TABLE sensor_temp (id VARCHAR(200) PRIMARY KEY, temp DOUBLE, arrived VARCHAR(64))")
    handler = stream_devices.jdbc_upsert_handler(url, "sensor_temp")
    stream_devices.start_foreach_batch(spark, log, str(tmp_path / "ckpt"), handler).awaitTermination()
    got = {r.ID: r.TEMP for r in spark.read.jdbc(url, "sensor_temp").collect()}
    want = {r.id: r.temp for r in devices.platform_temp_upsert(spark, root).collect()}
    assert got == want == {"app.a": 31.0, "app.b": 12.0}
    # deliver the whole input again as one batch: the table does not change
    batch = stream_devices.parsed_device_stream(spark.read.parquet(log))
    handler(batch, 99)
    # nor when only the first batch comes again, which holds older values
    handler(batch.filter("offset < 3"), 100)
    assert {r.ID: r.TEMP for r in spark.read.jdbc(url, "sensor_temp").collect()} == want


def test_jdbc_append_in_table_order(spark, tmp_path, odd):
    url = f"jdbc:derby:{tmp_path}/db2;create=true"
    jdbc.execute(
        spark.range(1), url,
        "CREATE TABLE userinfo (userid VARCHAR(100), name VARCHAR(400), age INT, gender INT, items VARCHAR(400), "
        "action VARCHAR(100), ctime BIGINT, utime VARCHAR(40))",
    )
    rows = actions.user_actions_to_store(spark, odd, clock_epoch_s=0)
    jdbc.append(rows, url, "userinfo", list(actions.STORE_COLUMNS), batch_size=500, connections=2)
    back = spark.read.jdbc(url, "userinfo")
    assert back.count() == rows.count()
    assert [c.lower() for c in back.columns] == list(actions.STORE_COLUMNS)


def test_hash_and_index(spark, tmp_path):
    log, root = _device_log(spark, tmp_path)
    out = str(tmp_path / "calls")
    os.makedirs(out)

    def factory():
        return FileClient(out)

    stream_devices.start_foreach_batch(spark, log, str(tmp_path / "c1"), stream_devices.hash_handler(factory)).awaitTermination()
    want = {r.field: r.value for r in devices.platform_hash_write(spark, root).collect()}
    assert dict(zip(want, factory().hmget("sensor_tmp", list(want)), strict=True)) == want
    # an older message in a later batch leaves the newer value
    late = stream_devices.parsed_device_stream(spark.read.parquet(log)).filter("offset = 1")
    late = late.withColumns({"app_id": F.lit("old"), "offset": F.lit(0).cast("long"), "timestamp": F.timestamp_seconds(F.lit(1))})
    stream_devices.hash_handler(factory)(late, 7)
    assert dict(zip(want, factory().hmget("sensor_tmp", list(want)), strict=True)) == want
    docs_dir = str(tmp_path / "docs")
    os.makedirs(docs_dir)

    def dfactory():
        return FileClient(docs_dir)

    stream_devices.start_foreach_batch(spark, log, str(tmp_path / "c2"), stream_devices.index_handler(dfactory, with_ids=True)).awaitTermination()
    docs = [c[1] for c in _calls(docs_dir)]
    assert all(d["_index"] == "sensor" and d["_type"] == "test" for d in docs)
    got = sorted((d["_id"], d["_source"]["id"], d["_source"]["temperature"], d["_source"]["ts"]) for d in docs)
    want_docs = sorted((f"t-0-{r.offset}", r.id, r.temperature, r.ts) for r in devices.device_index_documents(spark, root).collect())
    assert got == want_docs


def test_bucketed_text_files_read_back(spark, tmp_path):
    log, root = _device_log(spark, tmp_path)
    path = str(tmp_path / "files")
    stream_devices.start_bucketed_files(spark, log, path, str(tmp_path / "ckpt"), clock_epoch_s=1_714_960_800).awaitTermination()
    back = spark.read.text(path)
    assert {r.bucket for r in back.select("bucket").distinct().collect()} == {"2024-05-06--02"}
    tables.lines(spark, root, "device_lines", DEVICE_VALUES)
    want = sorted(r.line for r in devices.device_lines_to_files(spark, root, clock_epoch_s=0).collect())
    assert sorted(r.value for r in back.collect()) == want
    files.write_bucketed_text(devices.device_lines_to_files(spark, root, clock_epoch_s=0), str(tmp_path / "batch"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "batch")).collect()) == want


def test_relay_to_topic_log(spark, tmp_path):
    log, root = _device_log(spark, tmp_path)
    out = str(tmp_path / "out_log")
    stream_devices.start_foreach_batch(spark, log, str(tmp_path / "ckpt"), stream_devices.relay_handler(out)).awaitTermination()
    back = spark.read.parquet(out)
    assert back.filter(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"kafkasink"}
    got = sorted(r.v for r in back.select(F.col("value").cast("string").alias("v")).collect())
    assert got == sorted(r.value for r in devices.device_topic_relay(spark, root).collect())
    per = back.groupBy("partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.a == 0 and r.b == r.n - 1 for r in per)
    append_to_log(spark.createDataFrame([("x",)], "value string"), out, "kafkasink", partitions=1)
    assert spark.read.parquet(out).count() == back.count() + 1


def test_resume_from_committed_positions(spark, tmp_path, small):
    store = str(tmp_path / "positions")
    msgs = spark.read.parquet(os.path.join(small, "action_messages.parquet"))
    # the first run stops part way: it delivers only the lower half of each partition
    mid = msgs.groupBy("topic", "partition").agg(((F.min("offset") + F.max("offset")) / 2).cast("long").alias("mid"))
    first = positions.read_from_committed(spark, msgs, store).join(mid, ["topic", "partition"]).filter(F.col("offset") <= F.col("mid")).drop("mid")
    first_rows = first.select("topic", "partition", "offset").collect()
    positions.commit(spark, first, store)
    second = positions.read_from_committed(spark, msgs, store)
    second_rows = second.select("topic", "partition", "offset").collect()
    positions.commit(spark, second, store)
    all_rows = msgs.select("topic", "partition", "offset").collect()
    assert sorted(first_rows + second_rows) == sorted(all_rows)
    assert positions.read_from_committed(spark, msgs, store).count() == 0
    committed = spark.createDataFrame([(r.topic, r.partition, r.offset) for r in positions.committed(spark, store).collect()], "topic string, partition int, offset bigint")
    assert actions.topic_resume_after_stop(spark, small, committed).count() == 0


def test_merge_statements():
    merge = jdbc.merge_statement("sensor_temp", "stage", "id", ["temp"], "arrived")
    assert merge == (
        'MERGE INTO sensor_temp t USING stage s ON t.id = s."id" WHEN MATCHED AND s."arrived" > t.arrived '
        'THEN UPDATE SET temp = s."temp", arrived = s."arrived" '
        'WHEN NOT MATCHED THEN INSERT (id, temp, arrived) VALUES (s."id", s."temp", s."arrived")'
    )
    mysql = jdbc.merge_statement("sensor_temp", "stage", "id", ["temp"], "arrived", dialect="mysql")
    assert mysql == (
        "INSERT INTO sensor_temp (id, temp, arrived) SELECT `id`, `temp`, `arrived` FROM stage ON DUPLICATE KEY UPDATE "
        "temp = IF(VALUES(arrived) > arrived, VALUES(temp), temp), arrived = IF(VALUES(arrived) > arrived, VALUES(arrived), arrived)"
    )
