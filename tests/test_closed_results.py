"""Streams whose results equal the batch reports for any cut into micro-batches: late rows,
restarts, redelivered batches and the end of the input included. All rows are made up."""

import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sluice.plans import actions, devices, readings
from sluice.sinks import jdbc
from sluice.streaming import devices as stream_devices
from sluice.streaming import history
from sluice.streaming import readings as stream
from tests import landing, tables

T0 = 1_714_953_600


def cut(rows, rng, pieces):
    at = sorted(rng.sample(range(1, len(rows)), pieces - 1))
    return [rows[a:b] for a, b in zip([0, *at], [*at, len(rows)], strict=True)]


def same_rows(a, b):
    return sorted(map(repr, map(tuple, a.collect()))) == sorted(map(repr, map(tuple, b.collect())))


@pytest.fixture
def reading_rows():
    """Readings whose event times lag and whose arrival clock sometimes runs backwards."""
    rng = random.Random(6)
    lines = [f"{rng.choice('abc')},{T0 + i // 2 + rng.choice([0, 0, 0, -4, -20, -90, 7])},{rng.choice(['NaN', i % 9, -i % 7])}" for i in range(160)]
    lines[50], lines[159] = "broken", f"a,{T0 + 500},1"
    return [(i, landing.ts(T0 + i // 2 - rng.choice([0, 0, 9])), line) for i, line in enumerate(lines)]


def test_sessions_and_sliding_windows_to_the_end(spark, tmp_path, reading_rows):
    root, land, base = (str(tmp_path / n) for n in ("tables", "in", "job"))
    tables.readings(spark, root, [(i, at.timestamp(), line) for i, at, line in reading_rows])
    chunks = cut(reading_rows, random.Random(2), 5)
    landing.write_chunks(land, chunks[:3], landing.READING_ARROW)
    stream.start_sliding_windows(spark, land, base, 1).awaitTermination()
    stream.finish_sliding_windows(spark, base)  # the input seemed to end, and then went on
    landing.write_chunks(land, chunks[3:], landing.READING_ARROW, start=3)
    stream.start_sliding_windows(spark, land, base, 1).awaitTermination()
    stream.finish_sliding_windows(spark, base)
    assert same_rows(stream.emitted_sliding_windows(spark, base), readings.reading_sliding_window(spark, root))
    assert [r.line for r in spark.read.parquet(f"{base}/sliding_rejects").collect()] == ["broken"]


def test_batches_are_appended_once(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")

    def deliver(batch_id, job="j"):
        return jdbc.append_once(rows, url, "kept", ["name", "n"], job, batch_id, column_types="name VARCHAR(20)")

    with pytest.raises(Exception, match="(?i)kept"):
        deliver(0)  # no such table yet: the batch is not noted either
    jdbc.execute(rows, url, "CREATE TABLE kept (name VARCHAR(20), n INT)")
    assert [deliver(0), deliver(0), deliver(1), deliver(1), deliver(0, "other")] == [True, False, True, False, True]
    assert spark.read.jdbc(url, "kept").count() == 6


@pytest.mark.parametrize("pieces", [1, 6])
def test_history_table_equals_the_report(spark, tmp_path, pieces):
    rng = random.Random(pieces)
    root, log, base = (str(tmp_path / n) for n in ("tables", "log", "job"))
    body = "{},app,{},iOS,true,p".format
    # sent in another order than they are dated, so that periods are split and joined
    rows = [landing.message(body(rng.choice(["d1", "d2", "d3"]), rng.choice([1, 1, 2])), i, T0 + rng.randrange(40)) for i in range(60)]
    rows.append(landing.message("no device", 60, T0))
    landing.write_chunks(log, cut(rows, rng, pieces) if pieces > 1 else [rows], landing.MESSAGE_ARROW)
    spark.read.parquet(log).write.parquet(f"{root}/device_messages.parquet")
    want = devices.device_state_history(spark, root)
    history.start_history(spark, log, base).awaitTermination()
    assert same_rows(history.current_history(spark, base), want)
    last = spark.read.parquet(f"{log}/part-{pieces - 1:05d}.parquet")
    history.merge_batch(stream_devices.parsed_device_stream(last), pieces - 1, base)
    assert same_rows(history.current_history(spark, base), want)


def test_late_rule_near_the_largest_time(spark, tmp_path):
    big = 2**63 - 2
    tables.readings(spark, str(tmp_path), [(0, 0, "s,5,1"), (1, 1, f"s,{big},1"), (2, 2, "s,9,1")])
    got = {r.seq: r.status for r in readings.reading_late_status(spark, str(tmp_path)).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "too_late"}


def test_transitions_need_string_items(spark, tmp_path):
    body = '{{"userid":"u","item":{},"action":"buy","times":"2024-05-06 00:00:0{}","userinfo":{{"name":"n","age":1,"gender":1}}}}'.format
    tables.messages(spark, str(tmp_path), "action_messages", [(None, body(x, i), "t", 0, i, T0 + i) for i, x in enumerate(['"a"', "7", '"b"'])])
    assert [tuple(r) for r in actions.item_transitions(spark, str(tmp_path)).collect()] == [("a", "b", 1, 1)]


def test_local_session_finds_a_checkpoint_folder():
    """In a process of its own, whose Spark has no settings."""
    code = (
        "from sluice.session import checkpoint_root, local_session, stored\n"
        "s = local_session(2, 2)\n"
        "assert stored(s.range(3)).count() == 3 and checkpoint_root(s) == checkpoint_root(s)\n"
    )
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK") and k != "PYSPARK_GATEWAY_PORT"} | {"PYTHONPATH": here, "SPARK_CONF_DIR": here}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=300)
