"""Streaming jobs reach the batch jobs' results, across restarts and micro-batch splits."""

import os

from pyspark.sql import functions as F

from sluice.plans import words
from sluice.streaming import actions as stream_actions
from sluice.streaming import devices as stream_devices
from sluice.streaming import readings as stream_readings
from sluice.streaming import words as stream_words
from tests import landing, tables


def test_running_word_count_restarts(spark, tmp_path):
    land, table, ckpt = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    lines = ["a  b ", " a", "", " ", "a\tb", "Hello hello", "b b b"]
    rows = [(i, "f", l) for i, l in enumerate(lines)]
    landing.write_chunks(land, [rows[:3], rows[3:5]], landing.LINE_ARROW)
    stream_words.start_running_word_count(spark, land, table, ckpt).awaitTermination()
    first = {r.word: r["count"] for r in stream_words.current_counts(spark, table).collect()}
    assert first == {"a": 2, "b": 1, "a\tb": 1}
    landing.write_chunks(land, [rows[5:]], landing.LINE_ARROW, start=2)
    stream_words.start_running_word_count(spark, land, table, ckpt).awaitTermination()
    got = {r.word: r["count"] for r in stream_words.current_counts(spark, table).collect()}
    tables.lines(spark, str(tmp_path), "text_lines", lines)
    want = {r.word: r["count"] for r in words.word_count_running(spark, str(tmp_path)).collect()}
    assert got == want


# Reading lines made up for the test; the last one is deliberately unparseable.
TRACE = ["a,300,35.8", "a,302,33.0", "a,301,34.0", "b,306,15.4", "a,300,30.0", "b,366,16.0", "a,301,1.0", "a,302,0.5", "bad"]


def test_windowed_readings_with_late_side_output(spark, tmp_path):
    land, base = str(tmp_path / "in"), str(tmp_path / "job")
    rows = [(i + 1, landing.ts(1000 + i), line) for i, line in enumerate(TRACE)]
    # the first run sees rows 1-4 one per batch; after a restart rows 5-9 come in two batches
    landing.write_chunks(land, [[r] for r in rows[:4]], landing.READING_ARROW)
    stream_readings.start_tagging(spark, land, base).awaitTermination()
    stream_readings.start_windows(spark, base, max_files_per_trigger=1).awaitTermination()
    early = sorted((r.sensor_id, r.window_start, r.min_temperature, r.last_timestamp) for r in stream_readings.current_windows(spark, base).collect())
    assert early == [("a", 300, 33.0, 301), ("b", 306, 15.4, 306)]
    landing.write_chunks(land, [rows[4:6], rows[6:]], landing.READING_ARROW, start=4)
    stream_readings.start_tagging(spark, land, base, max_files_per_trigger=None).awaitTermination()
    stream_readings.start_windows(spark, base).awaitTermination()
    final = sorted((r.sensor_id, r.window_start, r.min_temperature, r.last_timestamp) for r in stream_readings.current_windows(spark, base).collect())
    assert final == [("a", 300, 30.0, 300), ("b", 306, 15.4, 306), ("b", 366, 16.0, 366)]
    assert sorted(r.seq for r in stream_readings.side_output(spark, base).collect()) == [7, 8]
    rejects = spark.read.parquet(stream_readings.outputs(base)["rejects"]).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(9, "too_few_fields")]


def test_per_minute_counts_drop_rows_behind_watermark(spark, tmp_path):
    log, base = str(tmp_path / "log"), str(tmp_path / "job")

    # user actions made up for the test
    def body(t, action):
        return ('{"userid":"u","item":"i","action":"%s","times":"1970-01-01 00:%s","userinfo":{"name":"n","age":1,"gender":1}}' % (action, t))

    msgs = [body("00:10", "view"), body("00:50", "buy"), body("01:30", "view"), body("00:20", "view"), body("02:05", "view"), body("03:10", "view")]
    landing.write_chunks(log, [[landing.message(b, i, i)] for i, b in enumerate(msgs)], landing.MESSAGE_ARROW)
    stream_actions.start_per_minute_counts(spark, log, base)
    out = stream_actions.per_minute_outputs(base)["counts"]
    got = sorted((r.window_start.timestamp(), r.action, r.actions) for r in spark.read.parquet(out).collect())
    # 00:20 arrives after the watermark reached 01:27, when its window [0, 60) had closed;
    # the window of 03:10 is still open when the input ends, so append mode holds it back
    assert got == [(0.0, "buy", 1), (0.0, "view", 1), (60.0, "view", 1), (120.0, "view", 1)]

    def emitted():
        rows = stream_actions.emitted_per_minute_counts(spark, base).collect()
        return sorted((r.window_start.timestamp(), r.action, r.actions) for r in rows)

    assert emitted() == got
    stream_actions.finish_per_minute_counts(spark, base)
    assert emitted() == [*got, (180.0, "view", 1)]
    # the stream goes on: the window that was open takes one more action, then closes
    landing.write_chunks(log, [[landing.message(body(t, "view"), 9 + i, 9 + i)] for i, t in enumerate(["03:50", "04:30"])], landing.MESSAGE_ARROW, start=20)
    stream_actions.start_per_minute_counts(spark, log, base)
    assert emitted() == [*got, (180.0, "view", 2)]
    stream_actions.finish_per_minute_counts(spark, base)
    assert emitted() == [*got, (180.0, "view", 2), (240.0, "view", 1)]


def test_stream_dedup_matches_batch(spark, tmp_path):
    log, table, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t0 = 1_714_953_600
    msgs = [
        landing.message("x", 0, t0, key="k"), landing.message("x", 1, t0 + 300, key="k"),
        landing.message("x", 2, t0 + 1000, key="k"), landing.message("x", 3, t0 + 1001), landing.message("y", 4, t0 + 1002),
        landing.message("x", 5, t0 + 1300), landing.message("x", 6, t0 + 2500, key="k"),
    ]
    landing.write_chunks(log, [msgs[:3], msgs[3:5], msgs[5:]], landing.MESSAGE_ARROW)
    stream_actions.start_dedup(spark, log, table, ckpt).awaitTermination()
    got = sorted(r.offset for r in spark.read.parquet(table).collect())
    assert got == [0, 2, 3, 4, 6]


def test_stream_table_append_resumes_without_duplicates(spark, tmp_path):
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    vals = ["d1,a,1,ios,true,production", "d2,a,1,ios,false,default", "d3,a,1,ios,TRUE,production", "bad", "d4,b,2,web,false,production "]
    msgs = [landing.message(v, i, i) for i, v in enumerate(vals)]
    landing.write_chunks(log, [msgs[:2]], landing.MESSAGE_ARROW)
    stream_devices.start_stream_table(spark, log, out, ckpt).awaitTermination()
    landing.write_chunks(log, [msgs[2:]], landing.MESSAGE_ARROW, start=1)
    stream_devices.start_stream_table(spark, log, out, ckpt).awaitTermination()
    rows = sorted((r.offset, r.device_id, r.is_first_day) for r in spark.read.parquet(out).collect())
    assert rows == [(0, "d1", True), (2, "d3", True)]


def test_fan_out_reads_each_batch_once(spark, tmp_path):
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    outs = {"file": str(tmp_path / "file"), "console": str(tmp_path / "console")}
    msgs = [landing.message(v, i, i) for i, v in enumerate(["d1,a,1,ios,true,p", "x", "d2,b,2,web,false,q"])]
    landing.write_chunks(log, [msgs[:2], msgs[2:]], landing.MESSAGE_ARROW)
    stream_devices.start_foreach_batch(spark, log, ckpt, stream_devices.fan_out_handler(outs)).awaitTermination()
    for label, path in outs.items():
        got = sorted((r.offset, r.line, r.label) for r in spark.read.parquet(path).collect())
        assert got == [(0, "Sensor(d1,a,1,ios,true,p)", label), (2, "Sensor(d2,b,2,web,false,q)", label)]


def test_last_wins_table_does_not_depend_on_batches(spark, tmp_path):
    from sluice.plans import readings
    from sluice.streaming.common import READING_LINE_SCHEMA, landing_stream
    from sluice.functions.readings import valid_readings
    from sluice.streaming.upserts import read_last_wins, start_last_wins_table

    land, table = str(tmp_path / "in"), str(tmp_path / "t")
    lines = [(i, landing.ts(100 + i), f"s{i % 3},{1000 + i},{float(i)}") for i in range(12)] + [(12, landing.ts(200), "bad")]
    # later files carry older rows too: the table still ends at the largest seq per sensor
    landing.write_chunks(land, [lines[6:], lines[:6]], landing.READING_ARROW)
    stream = valid_readings(landing_stream(spark, land, READING_LINE_SCHEMA, 1))
    q = start_last_wins_table(stream, ["sensor_id"], ["seq"], ["arrived_at", "timestamp_s", "temperature"], table, str(tmp_path / "ck"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in read_last_wins(spark, table, ["sensor_id"], ["seq"]).select("sensor_id", "seq", "timestamp_s").collect())
    tables.readings(spark, str(tmp_path), [(s, 100 + s, l) for s, _, l in lines])
    want = sorted(tuple(r) for r in readings.reading_latest_per_sensor(spark, str(tmp_path)).select("sensor_id", "seq", "timestamp_s").collect())
    assert got == want


def test_replay_emits_smallest_counters_first(spark, tmp_path, small):
    from sluice.plans import devices
    from sluice.streaming.replay import replay_stream

    seed = devices.device_file_ingest(spark, small)
    k = seed.count()
    q = (
        replay_stream(spark, seed, "line_id", rows_per_batch=k + 7)
        .writeStream.format("memory").queryName("replay_out").trigger(processingTime="0 seconds").start()
    )
    try:
        while q.lastProgress is None or q.lastProgress["batchId"] < 2:
            q.awaitTermination(0.5)
    finally:
        q.stop()
    rows = spark.table("replay_out").collect()
    n = len(rows)
    assert n >= 2 * (k + 7)
    assert sorted(r.counter for r in rows) == list(range(n))
    want = {r.counter: r.line_id for r in devices.device_seed_replay(spark, small, n=n).collect()}
    assert all(want[r.counter] == r.line_id for r in rows)


def test_actions_to_store_appends_and_quarantines(spark, tmp_path):
    from sluice.streaming.actions import start_actions_to_store
    from sluice.sinks import jdbc as jdbc_sink

    log = str(tmp_path / "log")
    # a user action made up for the test, and a deliberately truncated body
    good = '{"userid":"u1","item":["a","b"],"action":"buy","times":"2024-05-06 00:00:01","userinfo":{"name":"N","age":"3","gender":1}}'
    msgs = [landing.message(good, 0, 1_714_953_601), landing.message("{bad", 1, 1_714_953_602)]
    landing.write_chunks(log, [msgs], landing.MESSAGE_ARROW)
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    jdbc_sink.execute(
        spark.range(1), url,
        "CREATE TABLE userinfo (userid VARCHAR(100), name VARCHAR(400), age INT, gender INT, items VARCHAR(400), "
        "action VARCHAR(100), ctime BIGINT, utime VARCHAR(40))",
    )
    start_actions_to_store(spark, log, url, "userinfo", str(tmp_path / "rejects"), str(tmp_path / "ck"), clock_epoch_s=0).awaitTermination()
    rows = [tuple(r) for r in spark.read.jdbc(url, "userinfo").collect()]
    assert rows == [("u1", "N", 3, 1, "[a,b]", "buy", 1714953601000, "1970-01-01 00:00:00")]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["not_json"]


def test_sliding_and_session_windows_as_streams(spark, tmp_path):
    from sluice.functions.readings import valid_readings
    from sluice.streaming.common import READING_LINE_SCHEMA, landing_stream

    land = str(tmp_path / "in")
    times = [0, 2, 3, 4, 5, 10, 16, 40]
    t0 = 1_714_953_600
    rows = [(i, landing.ts(t0 + t), f"k,{t0 + t},{20.0 - i}") for i, t in enumerate(times)]
    landing.write_chunks(land, [[r] for r in rows], landing.READING_ARROW)
    readings_stream = valid_readings(landing_stream(spark, land, READING_LINE_SCHEMA, 1))
    sliding = str(tmp_path / "sliding")
    stream_readings.start_append(stream_readings.sliding_processing_windows(readings_stream), sliding, str(tmp_path / "c1")).awaitTermination()
    got = sorted((int(r.window_start.timestamp()) - t0, int(r.window_end.timestamp()) - t0, r.last_timestamp - t0) for r in spark.read.parquet(sliding).collect())
    # the window holding t=40 is still open when the input ends
    assert got == [(0, 3, 2), (5, 8, 5), (10, 13, 10), (15, 18, 16)]
    accepted = readings_stream.withColumn("event_time", F.timestamp_seconds("timestamp_s"))
    sessions = str(tmp_path / "sessions")
    stream_readings.start_append(stream_readings.session_windows(accepted), sessions, str(tmp_path / "c2")).awaitTermination()
    got = sorted((r.session_start - t0, r.session_end - t0, r.rows) for r in spark.read.parquet(sessions).collect())
    assert got == [(0, 15, 6), (16, 21, 1)]


def test_app_events_to_files_stream(spark, tmp_path):
    from sluice.plans import app_events
    from sluice.streaming.app_events import start_app_events_to_files

    log, root = str(tmp_path / "log"), str(tmp_path / "tables")
    # app events made up for the test, one deliberately truncated
    bodies = [
        ("app-events", '{"event":"start","properties":{"$app_version":"1.1.0"},"project":"production"}'),
        ("app-events-eu", '{"event":"登录","properties":{"$app_version":2.0},"project":"default","projects":["a","b"]}'),
        ("app-events", '{"event":"x"'),
        ("other", '{"event":"y","properties":{},"project":"p"}'),
    ]
    msgs = [landing.message(b, i, 1_714_953_600 + i, topic=t) for i, (t, b) in enumerate(bodies)]
    landing.write_chunks(log, [msgs[:2], msgs[2:]], landing.MESSAGE_ARROW)
    files, rejects = str(tmp_path / "files"), str(tmp_path / "rejects")
    for _ in range(2):  # a second run after the end resumes and adds nothing
        start_app_events_to_files(spark, log, files, rejects, str(tmp_path / "ck"), clock_epoch_s=0, max_files_per_trigger=1).awaitTermination()
    back = spark.read.text(files)
    tables.messages(spark, root, "app_event_messages", [(None, b, t, 0, i, 1_714_953_600 + i) for i, (t, b) in enumerate(bodies)])
    want = sorted(r.line for r in app_events.app_events_to_files(spark, root).collect())
    assert sorted(r.value for r in back.collect()) == want
    assert {r.bucket for r in back.collect()} == {"1970-01-01--00"}
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["not_json"]


def test_replayed_tag_batch_is_not_counted_twice(spark, tmp_path):
    from sluice.sinks.keyed import write_batch_once

    path = str(tmp_path / "kept")
    write_batch_once(spark.createDataFrame([(1,)], "x int"), path, 0)
    first = sorted(os.listdir(os.path.join(path, "batch_id=0")))
    write_batch_once(spark.createDataFrame([(1,)], "x int"), path, 0)
    assert sorted(os.listdir(os.path.join(path, "batch_id=0"))) == first


def test_tagging_batch_replayed_after_failure(spark, tmp_path):
    base = str(tmp_path / "job")
    out = stream_readings.outputs(base)
    rows = [(i + 1, landing.ts(1000 + i), line) for i, line in enumerate(TRACE)]
    batch = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string")
    stream_readings.tag_batch(spark, batch.filter("seq <= 4"), 0, out)
    stream_readings.tag_batch(spark, batch.filter("seq > 4"), 1, out)
    first = {n: sorted(tuple(r) for r in spark.read.parquet(out[n]).collect()) for n in ("accepted", "too_late", "rejects", "state")}
    files = sorted(os.listdir(os.path.join(out["accepted"], "batch_id=1")))
    stream_readings.tag_batch(spark, batch.filter("seq > 4"), 1, out)  # the same batch delivered again
    again = {n: sorted(tuple(r) for r in spark.read.parquet(out[n]).collect()) for n in ("accepted", "too_late", "rejects", "state")}
    assert again == first
    assert sorted(os.listdir(os.path.join(out["accepted"], "batch_id=1"))) == files
    assert [r[0] for r in first["too_late"]] == [7, 8]


def test_running_word_count_from_text_files(spark, tmp_path):
    land, table = str(tmp_path / "text"), str(tmp_path / "counts")
    os.makedirs(land)
    # made-up landing text files
    for i, body in enumerate(["a b a\n\n b\n", "Hello hello a\n"]):
        path = os.path.join(land, f"part-{i}.txt")
        with open(path, "w") as f:
            f.write(body)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    stream_words.start_running_word_count(spark, land, table, str(tmp_path / "ck"), text_files=True).awaitTermination()
    got = {r.word: r["count"] for r in stream_words.current_counts(spark, table).collect()}
    assert got == {"a": 3, "b": 2, "Hello": 1, "hello": 1}


def test_retry_removal_keeps_messages_of_a_lagging_partition(spark, tmp_path):
    hour = 3600
    first = [(None, "a", "t", 0, 0, 10 * hour), (None, "b", "t", 0, 1, 10 * hour + 1)]
    late = [(None, "c", "t", 1, 0, hour), (None, "d", "t", 1, 1, hour + 1), (None, "d", "t", 1, 2, hour + 2)]
    log = str(tmp_path / "log")
    for rows in (first, late):
        part = tables.messages(spark, str(tmp_path), "part", rows)
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(log)
        stream_actions.start_dedup(spark, log, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination(60)
    got = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "out"))
    assert sorted(r["value"] for r in got.collect()) == ["a", "b", "c", "d"]
