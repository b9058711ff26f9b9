"""The streaming jobs, fed the stored tables as a sequence of landing files, end with the
same results as the batch jobs over the whole tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import actions, devices, readings, words
from sluice.streaming import actions as stream_actions
from sluice.streaming import devices as stream_devices
from sluice.streaming import readings as stream_readings
from sluice.streaming import words as stream_words
from sluice.testing.compare import compare_rows


def split_into_files(spark, root, table, order, folder, files=5):
    """Write ``table`` as ``files`` Parquet files in ``order`` ranges, oldest first."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    parts = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    for i, p in enumerate(parts):
        os.utime(p, (1_600_000_000 + 10 * i, 1_600_000_000 + 10 * i))
    return folder


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _same(got, want):
    diff = compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert diff is None, diff


def test_running_word_count(spark, root, tmp_path):
    land = split_into_files(spark, root, "text_lines", ["line_id"], str(tmp_path / "in"))
    table = str(tmp_path / "counts")
    stream_words.start_running_word_count(spark, land, table, str(tmp_path / "ck"), max_files_per_trigger=2).awaitTermination()
    _same(stream_words.current_counts(spark, table), words.word_count_running(spark, root))


def test_windowed_readings(spark, root, tmp_path):
    land = split_into_files(spark, root, "reading_lines", ["seq"], str(tmp_path / "in"))
    base = str(tmp_path / "job")
    stream_readings.start_tagging(spark, land, base).awaitTermination()
    stream_readings.start_windows(spark, base).awaitTermination()
    cols = ["sensor_id", "window_start", "window_end", "min_temperature", "last_timestamp"]
    _same(stream_readings.current_windows(spark, base).select(*cols), readings.reading_window_min_last(spark, root))
    _same(stream_readings.side_output(spark, base).select("seq", "sensor_id", "timestamp_s", "temperature"), readings.reading_too_late_rows(spark, root))
    rejects = spark.read.parquet(stream_readings.outputs(base)["rejects"]).select("seq", "line", "reason")
    _same(rejects, readings.reading_line_rejects(spark, root))


def test_stream_table_append(spark, root, tmp_path):
    land = split_into_files(spark, root, "device_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    out = str(tmp_path / "out")
    stream_devices.start_stream_table(spark, land, out, str(tmp_path / "ck"), max_files_per_trigger=2).awaitTermination()
    _same(spark.read.parquet(out), devices.device_stream_table_append(spark, root))


def test_retry_removal(spark, root, tmp_path):
    land = split_into_files(spark, root, "action_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    table = str(tmp_path / "out")
    stream_actions.start_dedup(spark, land, table, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(table).select("topic", "partition", "offset", "value")
    _same(got, actions.action_message_dedup(spark, root))


def test_per_minute_counts_closed_windows(spark, root, tmp_path):
    land = split_into_files(spark, root, "action_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    base = str(tmp_path / "job")
    stream_actions.start_per_minute_counts(spark, land, base)
    out = stream_actions.per_minute_outputs(base)
    got = spark.read.parquet(out["counts"])
    # append mode emits a window once the watermark passes its end; compare those windows
    last_wm = spark.read.parquet(out["state"]).agg(F.max("m")).first()[0] - 3000
    want = actions.action_counts_per_minute_stream(spark, root).filter(
        F.unix_millis("window_start") + 60000 <= F.lit(last_wm)
    )
    assert got.count() > 0
    _same(got.filter(F.unix_millis("window_start") + 60000 <= F.lit(last_wm)), want)


def test_declared_json_tables_resume(spark, root, tmp_path):
    from sluice.plans import orders
    from sluice.streaming.tables import start_declared_table_query

    land = split_into_files(spark, root, "order_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    out, rej, ck = str(tmp_path / "out"), str(tmp_path / "rej"), str(tmp_path / "ck")
    # the score table: one column, read twice; the second run continues from the checkpoint
    for _ in range(2):
        start_declared_table_query(spark, land, "name string", "UserScores", "SELECT * FROM UserScores", out, rej, ck, max_files_per_trigger=2)
    _same(spark.read.parquet(out).select("name"), orders.score_topic_table(spark, root))
    _same(spark.read.parquet(rej).select("topic", "partition", "offset", "value", "reason"), orders.order_table_rejects(spark, root))
    typed_out = str(tmp_path / "typed")
    ddl = "type string, orderNo string, productName string, money string, name string, zoneCode string, zoneName string"
    sql = (
        "SELECT topic, partition, offset, type, orderNo, productName, CAST(try_cast(trim(money) AS DOUBLE) AS FLOAT) AS money, "
        "name, zoneCode, zoneName FROM orders_stream"
    )
    start_declared_table_query(spark, land, ddl, "orders_stream", sql, typed_out, str(tmp_path / "rej2"), str(tmp_path / "ck2"))
    _same(spark.read.parquet(typed_out).drop("batch_id"), orders.order_table_typed(spark, root))


def test_device_state_table(spark, root, tmp_path):
    from sluice.streaming.common import topic_stream
    from sluice.streaming.upserts import read_last_wins, start_last_wins_table

    land = split_into_files(spark, root, "device_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    table = str(tmp_path / "state")
    stream = stream_devices.parsed_device_stream(topic_stream(spark, land, 2))
    order = ["timestamp", "partition", "offset"]
    values = ["app_id", "app_version", "platform_name", "is_first_day", "project"]
    start_last_wins_table(stream, ["device_id"], order, values, table, str(tmp_path / "ck"), count_col="messages").awaitTermination()
    got = read_last_wins(spark, table, ["device_id"], order, count_col="messages").select(
        "device_id", *values, F.col("timestamp").alias("last_seen"), "messages"
    )
    _same(got, devices.device_latest_state(spark, root))


def test_user_profile_table(spark, root, tmp_path):
    from sluice.functions.actions import accepted_actions
    from sluice.streaming.common import topic_stream
    from sluice.streaming.upserts import read_last_wins, start_last_wins_table

    land = split_into_files(spark, root, "action_messages", ["timestamp", "partition", "offset"], str(tmp_path / "in"))
    table = str(tmp_path / "profiles")
    stream = accepted_actions(topic_stream(spark, land, 2))
    order = ["ctime", "timestamp", "partition", "offset"]
    start_last_wins_table(stream, ["userid"], order, ["name", "age", "gender"], table, str(tmp_path / "ck")).awaitTermination()
    got = read_last_wins(spark, table, ["userid"], order).select("userid", "name", "age", "gender", F.col("ctime").alias("last_ctime"))
    _same(got, actions.latest_user_profile(spark, root))


def test_per_minute_counts_across_a_restart(spark, root, tmp_path):
    import shutil

    src = split_into_files(spark, root, "action_messages", ["timestamp", "partition", "offset"], str(tmp_path / "src"))
    parts = sorted(glob.glob(os.path.join(src, "part-*.parquet")))
    land, base = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(land)

    def deliver(files):
        for p in files:
            target = os.path.join(land, os.path.basename(p))
            shutil.copyfile(p, target)
            os.utime(target, (os.path.getmtime(p), os.path.getmtime(p)))

    deliver(parts[:2])
    stream_actions.start_per_minute_counts(spark, land, base)
    deliver(parts[2:])
    stream_actions.start_per_minute_counts(spark, land, base)
    out = stream_actions.per_minute_outputs(base)
    last_wm = spark.read.parquet(out["state"]).agg(F.max("m")).first()[0] - 3000
    closed = F.unix_millis("window_start") + 60000 <= F.lit(last_wm)
    _same(spark.read.parquet(out["counts"]).filter(closed), actions.action_counts_per_minute_stream(spark, root).filter(closed))
