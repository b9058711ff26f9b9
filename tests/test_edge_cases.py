"""Hand-written rows that pin down the parsing rules, the late-data trace and the windows."""

import pytest

from sluice.plans import actions, app_events, devices, readings, words
from tests import tables


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


# Device lines made up for the test, including deliberately broken ones.
DEVICE_LINES = [
    "d1,app.a,1.1.0,网页版,false,production",
    "d2,app.a,1.1.0,ios,TRUE,default",
    "d3,app.b,1.2.0,ios,true,production,extra",
    "d4,app.b,,web,true,production",
    "d5,app.b,1.2.0,ios,yes,production",
    "d6,app.b,1.2.0,ios,true,",
    'd7,"app,c",1.2.0,ios,true,production',
    "",
    "d8,app.c,1.0.0,web,False,production ",
]


def test_device_rule(spark, root):
    tables.lines(spark, root, "device_lines", DEVICE_LINES)
    rows = {r.line_id: r for r in devices.device_file_ingest(spark, root).collect()}
    assert set(rows) == {0, 1, 2, 3, 8}
    assert rows[1].is_first_day is True
    assert rows[3].app_version == ""
    assert rows[8].project == "production " and rows[8].is_first_day is False
    rejects = {r.line_id: r.reason for r in devices.device_line_rejects(spark, root).collect()}
    assert rejects == {4: "bad_boolean", 5: "too_few_fields", 6: "bad_boolean", 7: "too_few_fields"}
    rendered = {r.line_id: r.line for r in devices.device_lines_to_files(spark, root, clock_epoch_s=0).collect()}
    assert rendered[0] == "Sensor(d1,app.a,1.1.0,网页版,false,production)"
    assert {r.bucket for r in devices.device_lines_to_files(spark, root, clock_epoch_s=3600 * 25).collect()} == {"1970-01-02--01"}
    prod = sorted(r.line_id for r in devices.production_devices_table(spark, root).collect())
    assert prod == [0, 2, 3]
    assert sorted(r.line_id for r in devices.production_devices_sql(spark, root).collect()) == prod
    assert [r.line_id for r in devices.device_sql_lookup(spark, root, "d3").collect()] == [2]
    assert devices.device_sql_lookup(spark, root, "D3").count() == 0


def test_declared_csv_table_honours_quotes(spark, root):
    tables.lines(spark, root, "device_lines", DEVICE_LINES + ['d9,"app,""q""",1.0,web,true,production'])
    rows = {r.line_id: r for r in devices.device_csv_table(spark, root).collect()}
    # d7's quoted comma stays in app_id; d6's empty last field is an empty project, not production
    assert set(rows) == {0, 2, 3, 6, 9}
    assert rows[6].app_id == "app,c"
    assert rows[9].app_id == 'app,"q"'
    rejects = {r.line_id: r.reason for r in devices.device_csv_rejects(spark, root).collect()}
    assert rejects == {4: "bad_boolean", 7: "too_few_fields"}


# The late-data trace: window 3 s, delay 3 s, lateness 60 s, one row per arrival.
TRACE = [
    (1, "a,300,35.8", "on_time"),
    (2, "a,302,33.0", "on_time"),
    (3, "a,301,34.0", "on_time"),
    (4, "b,306,15.4", "on_time"),
    (5, "a,300,30.0", "late"),
    (6, "b,366,16.0", "on_time"),
    (7, "a,301,1.0", "too_late"),
    (8, "a,302,0.5", "too_late"),
]


def test_late_data_trace(spark, root):
    # arrivals 50 s apart, so the trace crosses arrival buckets
    tables.readings(spark, root, [(seq, 1000 + 50 * seq, line) for seq, line, _ in TRACE])
    status = {r.seq: r.status for r in readings.reading_late_status(spark, root).collect()}
    assert status == {seq: s for seq, _, s in TRACE}
    final = sorted(
        (r.sensor_id, r.window_start, r.min_temperature, r.last_timestamp)
        for r in readings.reading_window_min_last(spark, root).collect()
    )
    assert final == [("a", 300, 30.0, 300), ("b", 306, 15.4, 306), ("b", 366, 16.0, 366)]
    first = sorted((r.sensor_id, r.window_start, r.min_temperature, r.last_timestamp) for r in readings.reading_window_first_firing(spark, root).collect())
    assert first == [("a", 300, 33.0, 301), ("b", 306, 15.4, 306), ("b", 366, 16.0, 366)]
    assert sorted(r.seq for r in readings.reading_too_late_rows(spark, root).collect()) == [7, 8]


def test_sliding_and_session_windows(spark, root):
    times = [0, 2, 3, 4, 5, 10, 16]
    rows = [(i, t, f"k,{t},{20.0 - i}") for i, t in enumerate(times)]
    tables.readings(spark, root, rows)
    sliding = sorted((r.window_start.timestamp(), r.last_timestamp) for r in readings.reading_sliding_window(spark, root).collect())
    assert sliding == [(0.0, 2), (5.0, 5), (10.0, 10), (15.0, 16)]
    sessions = sorted((r.session_start, r.session_end, r.rows) for r in readings.reading_session_window(spark, root).collect())
    assert sessions == [(0, 15, 6), (16, 21, 1)]


def test_reading_rule(spark, root):
    # reading lines made up for the test, with deliberately bad fields
    lines = ["a,10,1.5", "a, 11 ,NaN", "a,12,err", "a,13", "", "a,14.5,2", "a,15,-Infinity,x", "a,16, +2.5 "]
    tables.readings(spark, root, [(i, i, l) for i, l in enumerate(lines)])
    got = {r.seq: (r.timestamp_s, r.temperature) for r in readings.reading_line_parse(spark, root).collect()}
    assert set(got) == {0, 1, 6, 7}
    assert got[1][0] == 11 and got[1][1] != got[1][1]
    assert got[6][1] == float("-inf") and got[7][1] == 2.5
    reasons = {r.seq: r.reason for r in readings.reading_line_rejects(spark, root).collect()}
    assert reasons == {2: "bad_temperature", 3: "too_few_fields", 4: "too_few_fields", 5: "bad_time"}


def test_tokens(spark, root):
    tables.lines(spark, root, "text_lines", ["a  b ", " a", "", " ", "a\tb", "Hello hello"])
    toks = sorted((r.line_id, r.pos, r.token) for r in words.text_tokens(spark, root).collect())
    assert toks == [
        (0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (1, 1, "a"), (2, 0, ""), (4, 0, "a\tb"), (5, 0, "Hello"), (5, 1, "hello"),
    ]
    batch = {r.word: r["count"] for r in words.word_count_batch(spark, root).collect()}
    assert batch == {"a": 2, "": 3, "b": 1, "a\tb": 1, "Hello": 1, "hello": 1}
    running = {r.word: r["count"] for r in words.word_count_running(spark, root).collect()}
    assert running == {k: v for k, v in batch.items() if k}


def test_app_event_example(spark, root):
    # message bodies made up for the test; some are deliberately broken JSON
    body = '{"event":"start","properties":{"$app_version":"1.1.0"},"project":"production"}'
    others = [
        '{"event":null,"properties":{"$app_version":2.0},"project":["a","中"],"projects":["x", "y"]}',
        '{"properties":{},"project":"p"}',
        '{"event":"e","project":"p"}',
        '{"event":"e","properties":{}}',
        '{"event":"e"',
        "[1,2]",
        "{'event':'e','properties':{},'project':'p'}",
        '{"event":"e","properties":{},"project":"p"} trailing',
        '{"event":"e","properties":"not an object","project":"p"}',
    ]
    rows = [(None, body, "app-events", 0, 7, 1)] + [(None, b, "app-events-eu", 1, i, 2) for i, b in enumerate(others)]
    tables.messages(spark, root, "app_event_messages", rows)
    line = {r.offset: r.line for r in app_events.app_events_to_files(spark, root).collect() if r.topic == "app-events"}
    assert line[7] == '("start","1.1.0",production,null,消费的主题是：app-events,分区是：0,当前偏移量是：7)'
    f = {(r.topic, r.offset): r for r in app_events.app_event_fields(spark, root).collect()}
    odd = f[("app-events-eu", 0)]
    assert (odd.event, odd.app_version, odd.project, odd.projects) == ("null", "2.0", "[a,中]", '["x","y"]')
    assert f[("app-events-eu", 1)].event is None
    assert f[("app-events-eu", 8)].app_version is None
    rejects = {r.offset: r.reason for r in app_events.app_event_rejects(spark, root).collect()}
    assert rejects == {2: "missing_properties", 3: "missing_project", 4: "not_json", 5: "not_json", 6: "not_json", 7: "not_json"}


def test_user_action_example(spark, root):
    # user actions made up for the test; the rejected ones are deliberately malformed
    good = '{"userid":"u1","item":"i9","action":"buy","times":" 2021-04-22 10:00:00 ","userinfo":{"name":"Lin","age":"18","gender":1}}'
    arr = '{"userid":7,"item":["a","b"],"action":"view","times":"2021-04-22 10:00:01","userinfo":{"name":"X","age":30,"gender":"0"}}'
    bad = [
        '{"userid":"u1","item":"i9","action":"buy","times":"2021-02-30 10:00:00","userinfo":{"name":"Lin","age":"18","gender":1}}',
        '{"userid":"u1","item":"i9","action":"buy","times":"2021-04-22 10:00:00","userinfo":{"name":"Lin","age":"33.5","gender":1}}',
        '{"userid":"u1","item":"i9","action":"buy","times":"2021-04-22 10:00:00","userinfo":{"name":"Lin","gender":1}}',
        '{"userid":null,"item":"i9","action":"buy","times":"2021-04-22 10:00:00","userinfo":{"name":"Lin","age":1,"gender":1}}',
        '{"userid":"u1","item":"i9","action":"buy","times":"2021/04/22 10:00:00","userinfo":{"name":"Lin","age":18.0,"gender":1}}',
        '{"userid":"u1"',
        '{"userid":"u1","item":"i9","action":"buy","times":"2021-04-22 10:00:00","userinfo":"not an object"}',
    ]
    rows = [("k", good, "user-actions", 0, 0, 1), (None, arr, "user-actions", 0, 1, 2)]
    rows += [(None, b, "user-actions", 1, i, 3) for i, b in enumerate(bad)]
    tables.messages(spark, root, "action_messages", rows)
    flat = {r.offset: r for r in actions.user_action_flatten(spark, root, clock_epoch_s=0).collect() if r.partition == 0}
    g = flat[0]
    assert (g.userid, g.name, g.age, g.gender, g.items, g.action, g.ctime, g.utime) == (
        "u1", "Lin", 18, 1, "i9", "buy", 1619085600000, "1970-01-01 00:00:00")
    assert (flat[1].userid, flat[1].items, flat[1].gender) == ("7", "[a,b]", 0)
    reasons = {r.offset: r.reason for r in actions.user_action_rejects(spark, root).collect()}
    assert reasons == {0: "bad_time", 1: "bad_number", 2: "missing_field", 3: "missing_field", 4: "bad_number", 5: "not_json", 6: "missing_field"}
    funnel = {r.item: r for r in actions.item_funnel(spark, root).collect()}
    assert set(funnel) == {"i9", "a", "b"} and funnel["a"].viewers == 1 and funnel["i9"].buyers == 1


def test_extreme_reading_times_do_not_fail(spark, root):
    # made-up lines with times at the ends of the 64-bit range
    lines = ["a,9223372036854775807,1.0", "a,-9223372036854775808,2.0", "a,10,3.0"]
    tables.readings(spark, root, [(i, i, l) for i, l in enumerate(lines)])
    for job in (readings.reading_hourly_stats, readings.reading_window_all_rows, readings.reading_late_status,
                readings.reading_window_min_last, readings.reading_session_window, readings.reading_sensor_gaps):
        job(spark, root).collect()
    status = {r.seq: r.status for r in readings.reading_late_status(spark, root).collect()}
    assert status[0] == "on_time" and status[2] == "too_late"
