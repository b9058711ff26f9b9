"""Funnels, histories, recommendations and alerts on small rows, made up for these tests."""

import json

import pytest

from sluice.plans import actions, app_events, devices, orders, readings
from tests import landing, tables


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def log(spark, root, name, topic, bodies):
    tables.messages(spark, root, name, [(None, b, topic, 0, i, i) for i, b in enumerate(bodies)])


def event(device, name, time, project="p"):
    return json.dumps({"event": name, "project": project, "distinct_id": device, "time": time})


def test_funnel_steps_are_strictly_later(spark, root):
    bodies = [
        event("a", "start", 1), event("a", "page_view", 2), event("a", "click", 3), event("a", "purchase", 4), event("a", "start", 9),
        event("b", "page_view", 1), event("b", "start", 2), event("b", "page_view", 2), event("b", "click", 3),
        event("c", "start", 5), event("c", "start", 1), event("c", "page_view", 3), event("c", "page_view", 3),
        event("d", "click", 1, "q"), event("e", "start", "7"), event(5, "start", 7), event("f", "start", 1.0), "[]", None,
        '{"event":"x","event":"start","project":"p","distinct_id":"g","time":3}',
    ]
    log(spark, root, "app_event_messages", "app-events", bodies)
    got = {(r.project, r.step): (r.event, r.devices, r.share) for r in app_events.app_event_funnel(spark, root).collect()}
    assert got == {
        ("p", 1): ("start", 4, 1.0), ("p", 2): ("page_view", 2, 0.5), ("p", 3): ("click", 1, 0.25), ("p", 4): ("purchase", 1, 0.25),
        ("q", 1): ("start", 0, None), ("q", 2): ("page_view", 0, None), ("q", 3): ("click", 0, None), ("q", 4): ("purchase", 0, None),
    }
    again = app_events.app_event_funnel(spark, root, ["start", "start"]).filter("project = 'p' and step = 2").first()
    assert again.devices == 2


def test_relay_takes_the_exact_project(spark, root):
    bodies = ['{"project": "production", "n": 1.10}', '{"project":"Production"}', '{"project":"production "}', '{"project":["production"]}',
              '{"project":"x","project":"production"}', '{"project":"production"', None, '{"project":"production"}']
    log(spark, root, "app_event_messages", "app-events", bodies)
    got = {r.offset: r.value for r in app_events.production_event_relay(spark, root).collect()}
    assert got == {i: bodies[i] for i in (0, 4, 7)}
    starts = spark.createDataFrame([("app-events", 0, 4)], "topic string, partition int, offset bigint")
    assert {r.offset for r in app_events.production_event_relay(spark, root, starts).collect()} == {4, 7}


def test_device_history(spark, root):
    states = ["a,1,ios,true,p", "a,1,ios,TRUE,p", "a,2,ios,true,p", "a,1,ios,true,p", "a,1,ios,true,p,extra"]
    bodies = [f"d1,{s}" for s in states] + ["d2,a,1,ios,true,p", "d1,broken", None]
    log(spark, root, "device_messages", "device-raw", bodies)
    got = sorted(devices.device_state_history(spark, root).collect(), key=lambda r: (r.device_id, r.period))
    assert [(r.device_id, r.period, r.app_version, r.messages, r.valid_to is None) for r in got] == [
        ("d1", 1, "1", 2, False), ("d1", 2, "2", 1, False), ("d1", 3, "1", 2, True), ("d2", 1, "1", 1, True),
    ]
    assert got[0].valid_to == got[1].valid_from and got[1].valid_to == got[2].valid_from


def buy(user, item, second):
    info = {"name": "n", "age": 1, "gender": 1}
    return json.dumps({"userid": user, "item": item, "action": "buy", "times": f"2024-05-06 00:00:{second:02}", "userinfo": info})


def test_next_items(spark, root):
    bodies = [buy("u1", "a", 1), buy("u1", "b", 2), buy("u1", "a", 3), buy("u1", "c", 4), buy("u1", "c", 5), buy("u1", "a", 6),
              buy("u2", "a", 1), buy("u2", "c", 2), buy("u2", "c", 2), buy("u3", "z", 1), buy("u2", 7, 9), buy("u2", ["a", "b"], 9)]
    log(spark, root, "action_messages", "user-actions", bodies)
    got = sorted(map(tuple, actions.next_item_recommendations(spark, root).collect()))
    assert got == [("u1", 1, "a", "c", 2), ("u1", 2, "a", "b", 1), ("u2", 1, "c", "a", 1)]


def test_unpaid_orders(spark):
    at = "timestamp_seconds({})".format
    rows = [("late", "create", 0), ("late", "pay", 901), ("paid", "create", 0), ("paid", "pay", 900), ("open", "create", 500),
            ("first", "create", 60), ("first", "create", 5), ("first", "refund", 1200), ("none", "pay", 3)]
    o = spark.createDataFrame([(n, t, s, i) for i, (n, t, s) in enumerate(rows)], "orderNo string, type string, s int, offset int")
    o = o.selectExpr("orderNo", "type", f"{at('s')} AS timestamp", "0 AS partition", "offset", "'x' AS productName", "string(s) AS zoneCode")
    facts = orders.order_facts(o)
    got = orders.unpaid_orders(facts, facts.selectExpr("max(latest)").scalar()).selectExpr("orderNo", "unix_seconds(deadline)", "zoneCode")
    assert sorted(map(tuple, got.collect())) == [("first", 905, "5"), ("late", 900, "0")]


def test_reading_jumps(spark, root):
    tables.readings(spark, root, [(i, i, line) for i, line in enumerate(["s,9,1", "s,5,NaN", "s,4,6.5", "r,1,50", "s,3,1.5", "s,2,-9,x", "s,1,Infinity", "s,1,Infinity", "bad"])])
    got = sorted(map(tuple, readings.reading_jump_alerts(spark, root).collect()))
    assert got == [(2, "s", 4, 1.0, 6.5), (5, "s", 2, 1.5, -9.0), (6, "s", 1, -9.0, float("inf"))]


def test_sessions_set_too_late_rows_aside(spark, root):
    tables.readings(spark, root, [(i, i, line) for i, line in enumerate(["s,100,1", "s,105,2", "s,111,3", "r,200,9", "s,132,4", "s,133,5", "s,137,0"])])
    got = sorted(map(tuple, readings.reading_session_window_stream(spark, root).collect()))
    assert got == [("r", 200, 205, 1, 9.0, 200), ("s", 100, 110, 2, 1.0, 105), ("s", 111, 116, 1, 3.0, 111), ("s", 133, 142, 2, 0.0, 137)]


def test_payment_alerts_are_raised_and_withdrawn(spark, tmp_path):
    from sluice.streaming.orders import start_payment_alerts

    def message(i, order, kind, second):
        return landing.message(json.dumps({"orderNo": order, "type": kind, "zoneCode": "z"}), i, 1_714_953_600 + second, topic="orders")

    log, out, state = (str(tmp_path / n) for n in ("log", "out", "state"))
    first = [message(0, "a", "create", 0), message(1, "b", "create", 0), message(2, "b", "pay", 10), message(3, "d", "create", 1)]
    landing.write_chunks(log, [first, [message(4, "c", "create", 2000)]], landing.MESSAGE_ARROW)
    start_payment_alerts(spark, log, out, state, 1).awaitTermination()
    # a payment that is dated in time arrives after the alert, and after a restart
    landing.write_chunks(log, [[message(5, "a", "pay", 900)], [message(6, "c", "pay", 2001)]], landing.MESSAGE_ARROW, start=2)
    start_payment_alerts(spark, log, out, state, 1).awaitTermination()
    got = sorted((r.orderNo, r.withdrawn, r.zoneCode) for r in spark.read.parquet(out).collect())
    assert got == [("a", False, "z"), ("a", True, "z"), ("d", False, "z")]


def test_jump_and_session_streams_match_the_reports(spark, tmp_path, root):
    from sluice.streaming import readings as stream

    t0 = 1_714_953_600
    temps = [("s", 0, 1), ("s", 5, 9), ("r", 3, 2), ("s", 11, 9.5), ("r", 90, 8), ("s", 20, 1), ("s", 23, 7), ("s", 300, 0), ("r", 400, 0), ("r", 401, 1)]
    rows = [(i, landing.ts(t0 + i), f"{s},{t0 + t},{x}") for i, (s, t, x) in enumerate(temps)]
    tables.readings(spark, root, [(i, t0 + i, line) for i, _, line in rows])
    land, base = str(tmp_path / "in"), str(tmp_path / "job")
    landing.write_chunks(land, [rows[:3], rows[3:4], rows[4:8], rows[8:]], landing.READING_ARROW)
    stream.start_jump_alerts(spark, land, base, max_files_per_trigger=1).awaitTermination()
    alerts = spark.read.parquet(f"{base}/alerts").drop("batch_id")
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, readings.reading_jump_alerts(spark, root).collect()))
    stream.start_session_tagging(spark, land, base, 1).awaitTermination()
    stream.start_sessions(spark, base).awaitTermination()
    got = set(map(tuple, stream.emitted_sessions(spark, base).collect()))
    expected = set(map(tuple, readings.reading_session_window_stream(spark, root).collect()))
    # sessions that can still grow wait in the state until the input ends
    assert got == {s for s in expected if s[2] <= t0 + 401 - 68} and len(got) > 2
    stream.finish_sessions(spark, base)
    assert sorted(map(tuple, stream.emitted_sessions(spark, base).collect())) == sorted(expected)


def test_relay_stream(spark, tmp_path):
    from sluice.streaming.app_events import start_production_relay

    log, seen = str(tmp_path / "log"), []
    bodies = ['{"project":"production","n":1}', '{"project":"default"}', '{"project":"production","n":2}']
    landing.write_chunks(log, [[landing.message(b, i, 1_714_953_600, topic="app-events")] for i, b in enumerate(bodies)], landing.MESSAGE_ARROW)
    for _ in range(2):  # the second run resumes after the first and finds nothing new
        start_production_relay(spark, log, str(tmp_path / "ck"), lambda df: seen.extend(r.value for r in df.collect()), 1).awaitTermination()
    assert sorted(seen) == [bodies[0], bodies[2]]


def test_live_relay_options():
    """No broker here: only the options of the subscription and of the sink are checked."""
    from unittest.mock import MagicMock

    from sluice.streaming.app_events import live_app_events, to_topic

    def options(start):
        session = MagicMock()
        reader = session.readStream.format.return_value
        reader.option.return_value = reader
        live_app_events(session, "broker:9092", **start)
        return {c.args[0]: c.args[1] for c in reader.option.call_args_list}

    assert options({})["startingOffsets"] == "earliest" and options({})["subscribe"] == "app-events,app-events-eu"
    assert options({"offsets": '{"app-events":{"0":5}}'})["startingOffsets"] == '{"app-events":{"0":5}}'
    assert options({"start_ms": 7})["startingTimestamp"] == "7"
    rows = MagicMock()
    writer = rows.select.return_value.write.format.return_value
    writer.option.return_value = writer
    to_topic("broker:9092")(rows)
    assert ("topic", "kafkasink") in [c.args for c in writer.option.call_args_list] and writer.save.called
